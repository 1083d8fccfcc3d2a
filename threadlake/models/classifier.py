"""Sentiment classifiers trained on rated comments.

Both are labellers that also add `p_pos`, the probability that a comment is positive. If either
class is missing from the training data, no model is fitted and `p_pos` is 0.5.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    lower,
    replace,
    size,
    when,
    zip_with,
)

from threadlake.functions.arrays import array_sum
from threadlake.functions.text import extract_ascii_words, words
from threadlake.operators.embeddings import (
    DIMENSIONS,
    MeanEncoder,
    filter_valid_vectors,
)
from threadlake.operators.sentiment import NEGATIVE, POSITIVE
from threadlake.operators.word_maps import WordMap
from threadlake.sources.scratch import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**18
# A negation is merged with the next word, so "not useful" does not count as "useful".
NEGATIONS = ("n't ", " not ", " never ", " no ")


@dataclass(frozen=True)
class TermClassifier:
    """Naive Bayes over a comment's terms. `fitted` has that single stage, or none if untrained."""

    fitted: PipelineModel

    def __call__(self, comments: DataFrame) -> DataFrame:
        if not self.fitted.stages:
            return _with_predictions(comments, comments.columns, lit(0.5))
        scored = self.fitted.transform(_with_term_features(comments))
        return _with_predictions(
            scored, comments.columns, vector_to_array(col("probability"))[1]
        )

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self.fitted.save(path)

    @classmethod
    def load(cls, path: str) -> "TermClassifier":
        return cls(PipelineModel.load(path))


class VectorClassifier:
    """Logistic regression over a comment's mean word vector.

    By linearity, the score of the mean vector equals the mean of the word scores. Each word vector
    is therefore scored once, and inference needs one scalar per word instead of a hundred.
    """

    def __init__(self, vectors: DataFrame, coefficients: list[float], intercept: float):
        products = zip_with(
            "embedding", lit(coefficients), lambda value, coef: value * coef
        )
        self._word_scores = WordMap(
            filter_valid_vectors(vectors).select("word", array_sum(products))
        )
        self._intercept = intercept

    def __call__(self, comments: DataFrame) -> DataFrame:
        scored = self._word_scores.add_array(
            comments, "scores", words(col("text_clean")), lambda _, score: score
        )
        mean = array_sum(col("scores")) / greatest(size("scores"), lit(1))
        return _with_predictions(
            scored, comments.columns, 1 / (1 + exp(-self._intercept - mean))
        )


def join_ratings(comments: DataFrame, ratings: DataFrame, holdout: bool) -> DataFrame:
    """Return `id`, `text_clean` and `sentiment` for the training or holdout comments."""
    is_eligible = (col("holdout") == holdout) & col("sentiment").isin(
        POSITIVE, NEGATIVE
    )
    return comments.join(ratings.filter(is_eligible), "id").select(
        "id", "text_clean", "sentiment"
    )


def fit_term_classifier(comments: DataFrame, ratings: DataFrame) -> TermClassifier:
    """Fit naive Bayes on the terms of the training comments, in a single aggregation."""
    examples = _class_weighted_examples(comments, ratings)
    if examples is None:
        return TermClassifier(PipelineModel([]))
    model = NaiveBayes(weightCol="weight").fit(_with_term_features(examples))
    return TermClassifier(PipelineModel([model]))


def fit_vector_classifier(
    comments: DataFrame, ratings: DataFrame, vectors: DataFrame
) -> VectorClassifier:
    """Fit on the mean word vectors of the training comments, using zeros for missing vectors."""
    examples = _class_weighted_examples(comments, ratings)
    if examples is None:
        return VectorClassifier(vectors, [0.0] * DIMENSIONS, 0.0)
    mean = coalesce("embedding", array_repeat(lit(0.0), DIMENSIONS))
    encoded = MeanEncoder(vectors)(examples).withColumn(
        "features", array_to_vector(mean)
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.03, maxIter=20, tol=1e-3
    )
    model = regression.fit(encoded)
    return VectorClassifier(
        vectors, model.coefficients.toArray().tolist(), model.intercept
    )


def _class_weighted_examples(
    comments: DataFrame, ratings: DataFrame
) -> DataFrame | None:
    """Return the training comments with a `label` and a `weight` that balances the classes."""
    is_positive = col("sentiment") == POSITIVE
    examples = materialize(join_ratings(comments, ratings, holdout=False))
    labelled = examples.withColumn("label", is_positive.cast("int"))
    pos_rate = labelled.agg(avg("label")).first()[0]
    if pos_rate in (None, 0, 1):
        return None
    return labelled.withColumn(
        "weight", 0.5 / when(is_positive, pos_rate).otherwise(1 - pos_rate)
    )


def _with_term_features(comments: DataFrame) -> DataFrame:
    text = concat(lit(" "), lower("text_clean"))
    for negation in NEGATIONS:
        text = replace(text, lit(negation), lit(" NOT"))
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(comments.withColumn("terms", extract_ascii_words(text)))


def _with_predictions(
    scored: DataFrame, input_cols: list[str], p_pos: Column
) -> DataFrame:
    label = when(col("p_pos") > 0.5, POSITIVE).otherwise(NEGATIVE)
    return scored.select(*input_cols, p_pos.alias("p_pos")).withColumn(
        "sentiment_result", label
    )
