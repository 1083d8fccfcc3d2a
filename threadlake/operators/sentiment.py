"""Lexicon-based sentiment labelling and sentiment aggregations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, signum

from threadlake.functions.arrays import array_sum
from threadlake.functions.numbers import percent
from threadlake.functions.text import words
from threadlake.operators.ranking import get_top_n_with_ties
from threadlake.operators.word_maps import MAX_INLINE_ENTRIES, WordMap

POSITIVE = "pos"
NEGATIVE = "neg"
NEUTRAL = "neutral"

# Adds `sentiment_result` to a DataFrame with `id` and `text_clean`. Every labelling job accepts
# one, so the lexicon and the trained models are interchangeable.
Labeller = Callable[[DataFrame], DataFrame]

SENTIMENT_COUNT_COLUMNS = ("comment_count", "positive", "negative")

# Maps `aggregate_sentiment` columns to their names in the per-author and per-window reports.
RATIO_COLUMNS = {
    "comment_count": "total_comments",
    "positive": "positive_count",
    "negative": "negative_count",
    "positive_pct": "positive_ratio",
}


class LexiconLabeller:
    """Labels a comment by the sign of the summed weights of its words."""

    def __init__(self, lexicon: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self._weights = WordMap(lexicon.select("word", "weight"), max_inline)
        self.is_inline = self._weights.is_inline

    def __call__(self, comments: DataFrame) -> DataFrame:
        with_weights = self._weights.add_array(
            comments, "weights", words(col("text_clean")), lambda _, weight: weight
        )
        score = array_sum(col("weights"), "bigint")
        labels_by_sign = array(lit(NEGATIVE), lit(NEUTRAL), lit(POSITIVE))
        label = labels_by_sign[signum(score).cast("int") + 1]
        return with_weights.withColumn("sentiment_result", label).drop("weights")


def aggregate_sentiment(
    labelled_comments: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute total, positive and negative comment counts and the positive percentage per group."""
    label = col("sentiment_result")
    return _with_positive_pct(
        labelled_comments.groupBy(*group_cols).agg(
            count("*").alias("comment_count"),
            count_if(label == POSITIVE).alias("positive"),
            count_if(label == NEGATIVE).alias("negative"),
        )
    )


def roll_up_sentiment(
    sentiment_counts: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Re-aggregate sentiment counts to a coarser grain."""
    sums = (F.sum(name).alias(name) for name in SENTIMENT_COUNT_COLUMNS)
    return _with_positive_pct(sentiment_counts.groupBy(*group_cols).agg(*sums))


def _with_positive_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "positive_pct", percent(col("positive"), col("comment_count"))
    )


def count_labels(labelled_comments: DataFrame) -> DataFrame:
    """Count comments for each sentiment label present in the data."""
    return labelled_comments.groupBy("sentiment_result").agg(
        count("*").alias("comment_count")
    )


def aggregate_author_sentiment(
    labelled_comments: DataFrame, min_comments: int = 3
) -> DataFrame:
    """Aggregate sentiment per author with at least `min_comments`; null authors form one group."""
    author_stats = aggregate_sentiment(labelled_comments, "author").filter(
        col("comment_count") >= min_comments
    )
    return author_stats.withColumnsRenamed(RATIO_COLUMNS)


def get_most_positive_authors(author_stats: DataFrame, max_rank: int = 20) -> DataFrame:
    """Return the top authors by positive ratio, then comment count, including ties."""
    return get_top_n_with_ties(
        author_stats, ["positive_ratio", "total_comments"], max_rank, "author_rank"
    )
