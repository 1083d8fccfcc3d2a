"""Audit reports on bronze ingestion and bronze-to-silver cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    struct,
    when,
)

from threadlake.functions.times import valid_epoch_seconds, seconds_from_utc
from threadlake.operators.cleaning import is_flag_set, has_text, is_live
from threadlake.operators.copies import get_arrival_order
from threadlake.operators.ranking import with_running_total
from threadlake.operators.rows import union_with_label
from threadlake.schemas import COMMENTS, STORIES

VERSIONS_PER_BLOCK = 10_000


def count_rows_and_ids(items: DataFrame) -> DataFrame:
    """Return a single row with the row count and the distinct id count."""
    return items.agg(
        count("*").alias("row_count"), count_distinct("id").alias("distinct_ids")
    )


def offset_coverage(raw: DataFrame) -> DataFrame:
    """Report row counts and offset ranges per source partition to reveal gaps and duplicates."""
    return raw.groupBy("src_partition").agg(
        count("*").alias("stored_rows"),
        count_distinct("src_offset").alias("distinct_offsets"),
        F.min("src_offset").alias("first_offset"),
        F.max("src_offset").alias("last_offset"),
        count_if(col("id").isNull()).alias("rows_without_id"),
    )


def commit_history(raw: DataFrame) -> DataFrame:
    """Return the commit time, rows added and running total per batch of an append-only table."""
    commits = raw.groupBy(col("batch_no").alias("version_no")).agg(
        F.min("ingested_at").alias("committed_at"),
        lit("APPEND").alias("operation"),
        count("*").alias("rows_added"),
    )
    block = floor(col("version_no") / VERSIONS_PER_BLOCK)
    return with_running_total(
        commits, "version_no", block, col("rows_added"), "total_rows"
    )


def batch_health(raw: DataFrame) -> DataFrame:
    """Report rows, distinct records, unparsed rows, new ids and maximum delay per ingest batch."""
    delay = seconds_from_utc(col("ingested_at")) - valid_epoch_seconds(col("unix_time"))
    batch_stats = raw.groupBy("batch_no").agg(
        count("*").alias("stored_rows"),
        count_distinct("src_partition", "src_offset").alias("distinct_records"),
        count_if(col("id").isNull()).alias("rows_without_id"),
        F.max(delay).alias("max_delay_seconds"),
    )
    new_id_counts = (
        raw.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("batch_no").alias("batch_no"))
        .groupBy("batch_no")
        .count()
    )
    return batch_stats.join(new_id_counts, "batch_no", "left").select(
        "batch_no",
        "stored_rows",
        "distinct_records",
        "rows_without_id",
        coalesce("count", lit(0)).alias("new_ids"),
        "max_delay_seconds",
    )


def count_cleaning_outcomes(
    raw_stories: DataFrame, raw_comments: DataFrame
) -> DataFrame:
    """Count the raw rows that cleaning keeps or drops, by table and drop reason."""
    return union_with_label(
        "table_name",
        {
            STORIES: _count_story_outcomes(raw_stories),
            COMMENTS: _count_comment_outcomes(raw_comments),
        },
    )


def _count_story_outcomes(raw: DataFrame) -> DataFrame:
    return _aggregate_outcomes(
        raw,
        no_id=count_if(col("id").isNull()),
        superseded=count("id") - count_distinct("id"),
        kept=count_distinct("id"),
    )


def _count_comment_outcomes(raw: DataFrame) -> DataFrame:
    # Partial aggregation reduces each id to a few counters, so no text is shuffled.
    has_id = col("id").isNotNull()
    is_live_record = has_id & is_live()
    live_version = when(
        is_live_record, struct(*get_arrival_order(), has_text().alias("has_text"))
    )
    per_id = raw.groupBy("id").agg(
        count_if(~has_id).alias("no_id"),
        count_if(has_id & is_flag_set("deleted")).alias("deleted"),
        count_if(has_id & ~is_flag_set("deleted") & is_flag_set("dead")).alias("dead"),
        count_if(is_live_record).alias("live"),
        F.max(live_version)["has_text"].alias("newest_has_text"),
    )
    return _aggregate_outcomes(
        per_id,
        no_id=F.sum("no_id"),
        deleted=F.sum("deleted"),
        dead=F.sum("dead"),
        superseded=F.sum("live") - count("newest_has_text"),
        empty_text=count_if(~col("newest_has_text")),
        kept=count_if("newest_has_text"),
    )


def _aggregate_outcomes(df: DataFrame, **totals: Column) -> DataFrame:
    wide = df.agg(*(total.alias(outcome) for outcome, total in totals.items()))
    return wide.unpivot([], list(totals), "outcome", "row_count").filter(
        col("row_count") > 0
    )
