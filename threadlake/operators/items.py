"""Convert between topic records and item rows: parsing, reject handling and serialisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from threadlake.functions.strict_json import is_object, parse_object
from threadlake.functions.times import utc_from_instant, utc_from_seconds
from threadlake.schemas import FIELD_TO_COLUMN, ITEM_FIELDS, column_of

# Sentinel `src_partition` for imported rows, which did not come from a topic.
IMPORTED_SENTINEL = -1


def _decode_message_value() -> Column:
    return col("msg_value").cast("string")


def parse_items(records: DataFrame, topic: str) -> DataFrame:
    """Parse each record of `topic` into a raw row with an ingestion timestamp.

    A value that is not a JSON object produces a row whose item fields are all null.
    """
    fields = ITEM_FIELDS[topic]
    return (
        records.filter(col("topic") == topic)
        .withColumn("item", parse_object(_decode_message_value(), fields))
        .select(
            "src_partition",
            "src_offset",
            *(col("item")[field].alias(column_of(field)) for field in fields),
            utc_from_seconds(col("item.time")).alias("posted_at"),
            "sent_at",
            utc_from_instant(current_timestamp()).alias("ingested_at"),
        )
    )


def convert_imported_items(
    items: DataFrame, topic: str, arrival_col: str | None = None
) -> DataFrame:
    """Convert a table whose column names match the site's JSON fields to raw rows.

    Missing columns and values that cannot be cast become null. If given, the timestamp column
    `arrival_col` is used as the ingestion time, which preserves the order of each id's records.
    """
    fields = (
        (items[field] if field in items.columns else lit(None))
        .try_cast(data_type)
        .alias(field)
        for field, data_type in ITEM_FIELDS[topic].items()
    )
    arrival_time = coalesce(
        items[arrival_col] if arrival_col else lit(None), current_timestamp()
    )
    typed_items = items.select(
        *fields, utc_from_instant(arrival_time).alias("ingested_at")
    )
    return typed_items.withColumnsRenamed(FIELD_TO_COLUMN).withColumns(
        {
            "posted_at": utc_from_seconds(col("unix_time")),
            "src_partition": lit(IMPORTED_SENTINEL),
            "src_offset": monotonically_increasing_id(),
            "sent_at": col("ingested_at"),
        }
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return story and comment records with no valid id, with their payload and reject reason."""
    reason = (
        when(col("msg_value").isNull(), "no_value")
        .when(is_object(_decode_message_value()), "bad_id")
        .otherwise("not_an_object")
    )
    return (
        records.filter(col("topic").isin(*ITEM_FIELDS))
        .filter(parse_object(_decode_message_value(), {"id": "bigint"})["id"].isNull())
        .select("topic", "src_partition", "src_offset", "sent_at", "msg_value")
        .withColumn("reason", reason)
    )


def count_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejected records by topic and reason."""
    return rejects.groupBy("topic", "reason").agg(count("*").alias("record_count"))


def to_records(items: DataFrame, topic: str) -> DataFrame:
    """Serialise items to keyed JSON records that round-trip through `parse_items`."""
    item = struct(*(col(column_of(field)).alias(field) for field in ITEM_FIELDS[topic]))
    return items.select(
        lit(topic).alias("topic"),
        col("id").cast("string").alias("msg_key"),
        to_json(item, {"ignoreNullFields": "true"}).alias("msg_value"),
    )
