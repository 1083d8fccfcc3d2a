"""Deduplicate items that have multiple records due to at-least-once delivery and edits.

Spark applies the `row_number() = 1` filter both before and after the shuffle. Each map task thus
emits one row per id, so even a hot key with a third of the rows does not overload its reducer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, row_number, struct, when

# A column or column name that holds a record's arrival time.
Arrival = Column | str


def get_send_time() -> Column:
    """Return a sort key independent of batching: the time the record was sent to its topic.

    Rows that did not come from a topic sort before all others and are ordered by ingestion time.
    """
    return struct("sent_at", when(F.col("sent_at").isNull(), F.col("ingested_at")))


def get_arrival_order(arrival_col: Arrival = "ingested_at") -> list[Arrival]:
    """Return the sort columns for records with the same id: arrival time, then tiebreakers."""
    return [arrival_col, "src_offset", "src_partition"]


def get_latest_records(
    raw_df: DataFrame, arrival_col: Arrival = "ingested_at"
) -> DataFrame:
    """Return the latest record for each non-null id, by arrival order."""
    return _deduplicate_by_id(
        raw_df, [desc(col) for col in get_arrival_order(arrival_col)]
    )


def get_earliest_records(
    raw_df: DataFrame, arrival_col: Arrival = "ingested_at"
) -> DataFrame:
    """Return the earliest record for each non-null id, by arrival order."""
    return _deduplicate_by_id(
        raw_df, [asc(col) for col in get_arrival_order(arrival_col)]
    )


def distinct_ids(raw_df: DataFrame, output_col: str = "id") -> DataFrame:
    """Return the distinct non-null ids in a column named `output_col`."""
    return (
        raw_df.filter(F.col("id").isNotNull())
        .select(F.col("id").alias(output_col))
        .distinct()
    )


def _deduplicate_by_id(raw_df: DataFrame, order_by: list[Column]) -> DataFrame:
    return (
        raw_df.filter(F.col("id").isNotNull())
        .withColumn(
            "copy_no", row_number().over(Window.partitionBy("id").orderBy(*order_by))
        )
        .filter(F.col("copy_no") == 1)
        .drop("copy_no")
    )
