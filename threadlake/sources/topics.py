"""The story and comment topics, backed by Kafka or a Parquet log.

Both backends expose `topic`, `src_partition`, `src_offset`, `sent_at`, `msg_key` and
`msg_value`, so jobs do not depend on which one is used.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    substr,
)

from threadlake import schemas
from threadlake.functions.times import utc_from_instant
from threadlake.sources.files import Location
from threadlake.sources.tables import Table

# `monotonically_increasing_id` stores the row index within each partition in its lower 33 bits.
ROWS_PER_TASK = 2**33


class Topics(Protocol):
    def read(self) -> DataFrame:
        """Read the retained records from all topics."""

    def stream(self, topics: list[str], progress: Location) -> DataFrame:
        """Stream records from `topics`, starting at the earliest offset."""

    def publish(self, records: DataFrame) -> None:
        """Append records with `topic`, `msg_key` and `msg_value` columns."""


class FileTopics:
    """Parquet-backed topics. `options` are passed to the file stream, e.g. `maxBytesPerTrigger`."""

    def __init__(self, spark: SparkSession, folder: str, **options: object):
        self.log = Table(spark, folder, "topic_records", schemas.TOPIC_RECORDS)
        self.options = options

    def read(self) -> DataFrame:
        return self.log.read_or_empty()

    def stream(self, topics: list[str], progress: Location) -> DataFrame:
        return self.log.stream(progress, **self.options).filter(
            col("topic").isin(topics)
        )

    def publish(self, records: DataFrame) -> None:
        """Append the records, partitioned by topic. Each task writes one log partition."""
        row_in_task = monotonically_increasing_id() % ROWS_PER_TASK
        records.select(
            spark_partition_id().alias("src_partition"),
            (row_in_task + self._first_free_offset()).alias("src_offset"),
            utc_from_instant(current_timestamp()).alias("sent_at"),
            col("msg_key").cast("binary"),
            col("msg_value").cast("binary"),
            "topic",
        ).write.mode("append").partitionBy("topic").parquet(self.log.path)

    def _first_free_offset(self) -> int:
        if not self.log.location.exists():
            return 0
        return self.log.read().agg(F.max("src_offset") + 1).first()[0] or 0


class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector on the classpath.

    The Kafka topic names are `prefix` + "stories" and `prefix` + "comments". `options` are passed
    to the connector, e.g. `maxOffsetsPerTrigger` or security settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        prefix: str = "",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.prefix = prefix
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self) -> DataFrame:
        options = self.read_options(list(schemas.ITEM_FIELDS))
        return self.from_kafka(self.spark.read.load(format="kafka", **options))

    def stream(self, topics: list[str], progress: Location) -> DataFrame:
        options = self.read_options(topics)
        return self.from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(self, records: DataFrame) -> None:
        self.to_kafka(records).write.save(format="kafka", **self.options)

    def read_options(self, topics: list[str]) -> dict[str, str]:
        topic_names = ",".join(self.prefix + topic for topic in topics)
        return {"subscribe": topic_names, "startingOffsets": "earliest", **self.options}

    def from_kafka(self, messages: DataFrame) -> DataFrame:
        """Convert Kafka connector rows to the topic record schema."""
        return messages.select(
            col("partition").alias("src_partition"),
            col("offset").alias("src_offset"),
            utc_from_instant(col("timestamp")).alias("sent_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            substr("topic", lit(len(self.prefix) + 1)).alias("topic"),
        )

    def to_kafka(self, records: DataFrame) -> DataFrame:
        """Convert topic records to the Kafka connector's schema."""
        return records.select(
            concat(lit(self.prefix), "topic").alias("topic"),
            col("msg_key").cast("binary").alias("key"),
            col("msg_value").cast("binary").alias("value"),
        )
