"""Queries that build the silver tables or merge changes into them."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.jobs import silver as jobs
from threadlake.operators.audit import count_cleaning_outcomes
from threadlake.operators.changes import with_merge_action
from threadlake.operators.items import parse_items
from threadlake.plans.inputs import MERGEABLE_STORAGE, Inputs
from threadlake.schemas import COMMENTS, STORIES
from threadlake.sources.lake import create_scratch_lake


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both clean tables and return row and id counts per bronze and silver table."""
    return jobs.run_cleaning(
        Inputs(spark, data_dir).bronze, create_scratch_lake(spark).silver
    )


def silver_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per story, with plain text and its URL domain."""
    return create_scratch_lake(spark).silver.stories.replace(
        Inputs(spark, data_dir).stories()
    )


def silver_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per active, non-empty comment, converted to plain text."""
    return create_scratch_lake(spark).silver.comments.replace(
        Inputs(spark, data_dir).comments()
    )


def silver_story_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the story feature table, with raw and clean text and presence flags."""
    features = Inputs(spark, data_dir).story_features()
    return create_scratch_lake(spark).silver.story_features.replace(features)


def silver_comment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comment feature table, with story id, text lengths, flags and quality score."""
    features = jobs.threaded_comment_features(Inputs(spark, data_dir).bronze)
    return create_scratch_lake(spark).silver.comment_features.replace(features)


def silver_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows retained in silver and the dropped rows by reason."""
    inputs = Inputs(spark, data_dir)
    return count_cleaning_outcomes(inputs.raw_stories(), inputs.raw_comments())


def upsert_silver_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the story topic into silver and return the table with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    return _merge_topic(spark, inputs, STORIES, inputs.stories())


def upsert_silver_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the comment topic into silver, including updates and deletes."""
    inputs = Inputs(spark, data_dir)
    return _merge_topic(spark, inputs, COMMENTS, inputs.comments())


def _merge_topic(
    spark: SparkSession, inputs: Inputs, topic: str, base_df: DataFrame
) -> DataFrame:
    silver = create_scratch_lake(spark, MERGEABLE_STORAGE).silver
    table = silver.by_topic[topic]
    table.replace(base_df)
    updates = parse_items(inputs.topics.read(), topic)
    change_feed = jobs.merge_items(
        silver, topic, updates, "from_topic", arrival="sent_at"
    )
    return with_merge_action(table.read().drop("ingested_at"), change_feed)
