"""Helpers for starting, awaiting and monitoring streaming queries."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadlake.sources.tables import BatchTable, Table

log = logging.getLogger(__name__)

POLL_SECONDS = 5

# The checkpoint fixes the number of state partitions, and each partition commits files on every
# trigger. A few are enough for one row per open window.
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS = 8
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamReport:
    """A streaming query's status, with metrics for the batches in its `recentProgress`.

    `late_rows` is the number of rows dropped by the watermark. Spark counts them after
    pre-aggregating each batch by window.
    """

    name: str
    is_active: bool
    message: str
    input_rows: int
    late_rows: int
    state_rows: int
    watermark: str | None


def report(query: StreamingQuery) -> StreamReport:
    """Return the status and recent metrics of an active or terminated query."""
    batches = query.recentProgress
    state_operators = [op for batch in batches for op in batch.stateOperators]
    last_batch = batches[-1] if batches else None
    return StreamReport(
        name=query.name,
        is_active=query.isActive,
        message=query.status["message"],
        input_rows=sum(batch.numInputRows for batch in batches),
        late_rows=sum(op.numRowsDroppedByWatermark for op in state_operators),
        state_rows=(
            sum(op.numRowsTotal for op in last_batch.stateOperators)
            if last_batch
            else 0
        ),
        watermark=last_batch.eventTime.get("watermark") if last_batch else None,
    )


def await_streams(*queries: StreamingQuery) -> list[StreamReport]:
    """Wait for all queries to terminate and return their reports. If one fails, all are stopped."""
    try:
        while not all([query.awaitTermination(POLL_SECONDS) for query in queries]):
            for query in queries:
                log.debug("%s: %s", query.name, query.status["message"])
    finally:
        for query in queries:
            query.stop()
    reports = [report(query) for query in queries]
    for stream_report in reports:
        log.info("%s", stream_report)
    return reports


def await_upstream_if_bounded(
    query: StreamingQuery, every: str | None
) -> StreamingQuery:
    """Await an upstream query in `availableNow` mode, so downstream queries see all its output."""
    if not every:
        query.awaitTermination()
    return query


def start_foreach_batch(
    df: DataFrame,
    target: Table,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch and its id to `handler`, which must be idempotent."""
    return _configure_writer(
        df.writeStream.foreachBatch(handler), target, every
    ).start()


def start_paired_foreach_batch(
    first: Table,
    second: Table,
    target: Table,
    handler: Callable[[DataFrame, DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Stream two tables in one query, passing the new rows of both to `handler` in each batch."""
    sources = {"first": first, "second": second}
    first_df, second_df = (
        table.stream(target.progress).select(struct("*").alias(side))
        for side, table in sources.items()
    )

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_dfs = (
            batch_df.filter(col(side).isNotNull()).select(f"{side}.*")
            for side in sources
        )
        handler(*source_dfs, batch_id)

    return start_foreach_batch(
        first_df.unionByName(second_df, allowMissingColumns=True),
        target,
        split_batch,
        every,
    )


def first_batch_no(target: BatchTable) -> int:
    """Return a stream's first batch number, continuing from the batches already in `target`."""
    target.location.make_folder()
    return target.progress.remembered("first_batch_no", target.next_batch_no)


def start_appending(
    df: DataFrame,
    target: BatchTable,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and append the result to `target` exactly once."""
    batch_offset = first_batch_no(target)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.append_batch(batch_offset + batch_id, lambda: transform(batch_df))

    return start_foreach_batch(df, target, append_batch, every)


def start_closed_windows(
    windowed_df: DataFrame, target: Table, every: str | None
) -> StreamingQuery:
    """Append each window once, after the watermark passes its end. Assumes few open windows."""
    writer = windowed_df.writeStream.format(target.file_format).outputMode("append")
    conf = target.spark.conf
    with _settings_lock:
        original_partitions = conf.get(SHUFFLE_PARTITIONS)
        conf.set(SHUFFLE_PARTITIONS, min(int(original_partitions), STATE_PARTITIONS))
        try:
            return _configure_writer(writer, target, every).start(target.path)
        finally:
            conf.set(SHUFFLE_PARTITIONS, original_partitions)


def _configure_writer(
    writer: DataStreamWriter, target: Table, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    named_writer = writer.queryName(target.path).option(
        "checkpointLocation", target.checkpoint.path
    )
    return named_writer.trigger(**trigger)
