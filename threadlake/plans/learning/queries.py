"""Queries that train and apply models. Holdout examples are excluded from training."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.jobs.gold import rebuild_sentiment
from threadlake.models import classifier, evaluation
from threadlake.models.tagger import fit_tagger, filter_valid_sentences
from threadlake.models.word_vectors import learn_word_vectors
from threadlake.operators.entities import count_mentions
from threadlake.plans.inputs import Inputs
from threadlake.sources.lake import create_scratch_lake
from threadlake.streaming.gold import start_live_sentiment
from threadlake.streaming.running import await_streams

PREDICTION_COLUMNS = ("id", "p_pos", "sentiment_result")


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a term-based sentiment classifier, then score all comments."""
    inputs = Inputs(spark, data_dir)
    comments = inputs.comments()
    model = classifier.fit_term_classifier(comments, inputs.language.ratings.read())
    model.save(f"{create_scratch_lake(spark).folder}/sentiment_model")
    return model(comments).select(*PREDICTION_COLUMNS)


def embedding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on mean word embeddings, then score all comments."""
    inputs = Inputs(spark, data_dir)
    comments = inputs.comments()
    vectors = inputs.language.vectors.read()
    model = classifier.fit_vector_classifier(
        comments, inputs.language.ratings.read(), vectors
    )
    return model(comments).select(*PREDICTION_COLUMNS)


def sentiment_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon and classifier predictions on the holdout set, by true label."""
    inputs = Inputs(spark, data_dir)
    comments = inputs.comments()
    ratings = inputs.language.ratings.read()
    model = classifier.fit_term_classifier(comments, ratings)
    return evaluation.compare_labellers(comments, ratings, inputs.labeller(), model)


def learned_sentiment_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trained classifier's labels and the resulting sentiment-by-domain report."""
    inputs = Inputs(spark, data_dir)
    comments = inputs.comments()
    model = classifier.fit_term_classifier(comments, inputs.language.ratings.read())
    return rebuild_sentiment(
        comments, inputs.stories(), create_scratch_lake(spark).gold, model
    )


def learned_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream with a batch-trained classifier and return the closed sentiment windows."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    comments = inputs.comments_stored_in(lake)
    model = classifier.fit_term_classifier(
        comments.read(), inputs.language.ratings.read()
    )
    await_streams(*start_live_sentiment(comments, lake.gold, model))
    return lake.gold.sentiment_real_time.read()


def entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a named entity tagger, then tag the holdout sentences."""
    tagged_sentences = Inputs(spark, data_dir).language.tagged.read()
    tagger = fit_tagger(tagged_sentences)
    tagger.save(f"{create_scratch_lake(spark).folder}/name_tagger")
    return tagger.tag(
        filter_valid_sentences(tagged_sentences, holdout=True).select(
            "sentence_id", "tokens"
        )
    )


def entity_tagger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained tagger's holdout precision, recall and F1 per entity type."""
    tagged_sentences = Inputs(spark, data_dir).language.tagged.read()
    return evaluation.score_tagger(tagged_sentences, fit_tagger(tagged_sentences))


def learned_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract comment entities with the trained tagger, including those not in the gazetteer."""
    inputs = Inputs(spark, data_dir)
    return fit_tagger(inputs.language.tagged.read())(inputs.comments())


def learned_gold_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mention counts for the entities extracted by the trained tagger."""
    inputs = Inputs(spark, data_dir)
    counts = count_mentions(
        inputs.comments(), fit_tagger(inputs.language.tagged.read())
    )
    return create_scratch_lake(spark).gold.entities.replace(counts)


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings for frequent words in the comments and write them to a lookup table."""
    vectors = learn_word_vectors(Inputs(spark, data_dir).comments())
    return create_scratch_lake(spark).gold.learned_vectors.replace(vectors)
