"""Queries that populate the raw tables or report on them."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import audit
from threadlake.operators.items import count_rejects
from threadlake.operators.rows import union_with_label
from threadlake.plans.inputs import Inputs
from threadlake.schemas import COMMENTS, ITEM_FIELDS, STORIES, column_of
from threadlake.sources.lake import create_scratch_lake
from threadlake.streaming.bronze import start_quarantine, start_topic_ingest
from threadlake.streaming.running import await_streams


def ingest_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the story topic into a raw table, writing one row per record, valid or not."""
    return _ingest(spark, data_dir, STORIES)


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the comment topic into a raw table, writing one row per record, valid or not."""
    return _ingest(spark, data_dir, COMMENTS)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records without a parseable id, print their counts, and return the records."""
    bronze = create_scratch_lake(spark).bronze
    await_streams(start_quarantine(Inputs(spark, data_dir).topics, bronze))
    rejects = bronze.rejects.read().drop("batch_no")
    count_rejects(rejects).show()
    return rejects


def ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, new records and ingestion lag per batch for both raw tables."""
    tables = Inputs(spark, data_dir).bronze.by_topic
    health_by_table = {
        name: audit.batch_health(table.read()) for name, table in tables.items()
    }
    return union_with_label("table_name", health_by_table)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of the raw stories table, with timestamps and sizes."""
    return audit.commit_history(Inputs(spark, data_dir).raw_stories())


def snapshot_as_of(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Load the raw stories batch by batch and read the table snapshot as of `version`."""
    table = create_scratch_lake(spark).bronze.stories
    table.load(Inputs(spark, data_dir).raw_stories())
    story_cols = ("id", "author", "title", "url", "score", "descendants")
    ingestion_cols = ("src_partition", "src_offset", "batch_no", "ingested_at")
    return table.as_of(version).select(*story_cols, *ingestion_cols)


def _ingest(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    bronze = create_scratch_lake(spark).bronze
    await_streams(start_topic_ingest(Inputs(spark, data_dir).topics, bronze, topic))
    item_cols = map(column_of, ITEM_FIELDS[topic])
    return (
        bronze.by_topic[topic]
        .read()
        .select("src_partition", "src_offset", *item_cols, "posted_at")
    )
