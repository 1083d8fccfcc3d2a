"""Text analysis queries over the clean comments."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import embeddings, entities, keywords
from threadlake.operators.domains import get_top_keywords_per_domain
from threadlake.operators.estimates import frequent_keywords
from threadlake.plans.inputs import Inputs


def comment_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each comment into numbered sentences."""
    return keywords.split_sentences(Inputs(spark, data_dir).comments())


def comment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment token with its lowercase form, stop word flag and keyword."""
    inputs = Inputs(spark, data_dir)
    return inputs.analyse(keywords.annotate_tokens, inputs.keyword_rules())


def comment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the list of keywords from each comment."""
    inputs = Inputs(spark, data_dir)
    keywords_df = inputs.analyse(keywords.with_keywords, inputs.keyword_rules())
    return keywords_df.select("id", "posted_at", "keywords")


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and comment count for each keyword."""
    inputs = Inputs(spark, data_dir)
    return inputs.analyse(keywords.count_keywords, inputs.keyword_rules())


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 50 keywords, with count error at most 0.02% of total occurrences."""
    inputs = Inputs(spark, data_dir)
    return inputs.analyse(frequent_keywords, inputs.keyword_rules())


def keywords_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords in direct replies for each story domain."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.keyword_rules()
    return get_top_keywords_per_domain(
        inputs.comments_for(rules), inputs.stories(), rules
    )


def comment_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gazetteer matches with positions; a comment with none gets one row with no entity."""
    inputs = Inputs(spark, data_dir)
    gazetteer = inputs.gazetteer()
    mentions = gazetteer(inputs.comments_for(gazetteer))
    return mentions.select("id", "author", "start_pos", *entities.ENTITY_KEY)


def unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count capitalised multi-word names that are missing from the gazetteer."""
    inputs = Inputs(spark, data_dir)
    return inputs.analyse(entities.count_unlisted, inputs.gazetteer())


def corpus_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word in the corpus with its count and stored embedding, if any."""
    inputs = Inputs(spark, data_dir)
    return embeddings.build_vocabulary_vectors(
        inputs.comments(), inputs.language.vectors.read()
    )


def comment_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each comment as the mean of its words' stored embeddings."""
    inputs = Inputs(spark, data_dir)
    encoder = embeddings.MeanEncoder(inputs.language.vectors.read())
    return encoder(inputs.comments()).select("id", "known_words", "embedding")
