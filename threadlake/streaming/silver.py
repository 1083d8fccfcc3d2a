"""Streaming jobs that incrementally update silver and feed it to downstream tables."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from threadlake import schemas
from threadlake.jobs.merging import MergeScope, as_mergeable
from threadlake.jobs.silver import merge_items
from threadlake.operators.cleaning import clean_stories, get_earliest_valid_comments
from threadlake.operators.copies import Arrival, get_arrival_order, get_latest_records
from threadlake.operators.joins import select_join_ids
from threadlake.sources.layers import Bronze, Silver
from threadlake.sources.scratch import workspace
from threadlake.sources.tables import BatchTable, Table
from threadlake.sources.versions import IDS_PER_BLOCK, FollowedTable, MergeableTable
from threadlake.streaming.running import (
    first_batch_no,
    start_appending,
    start_foreach_batch,
)


def start_story_feed(
    source: Table, feed: BatchTable, every: str | None = None
) -> StreamingQuery:
    """Clean and append each batch's latest record per story. Later rows supersede earlier ones."""
    return start_appending(source.stream(feed.progress), feed, every, clean_stories)


def start_comment_feed(
    source: Table,
    feed: BatchTable,
    arrival: Arrival = "ingested_at",
    every: str | None = None,
    ids_per_block: int = IDS_PER_BLOCK,
) -> StreamingQuery:
    """Deduplicate comments by id, appending the first record that is not removed and has text.

    Seen ids are stored in a table, so no state accumulates on the executors and arbitrarily late
    duplicates are detected. Each batch reads and rewrites only the blocks that contain its ids.
    """
    batch_offset = first_batch_no(feed)
    seen_ids = feed.working_table(
        MergeableTable, "seen", schemas.SEEN_IDS, ids_per_block=ids_per_block
    )
    if batch_offset:
        seen_ids.write_once(
            lambda: feed.read().withColumnRenamed("batch_no", "seen_in")
        )
    seen_ids.prepare_merge()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_no = batch_offset + batch_id
        existing_ids = seen_ids.read_blocks(seen_ids.blocks_of(batch_df)).filter(
            col("seen_in") < batch_no
        )
        new_comments = get_earliest_valid_comments(batch_df, arrival).join(
            existing_ids, "id", "left_anti"
        )
        feed.append_batch(batch_no, lambda: new_comments)
        new_ids = feed.read_partitions("batch_no", [batch_no]).select("id", "batch_no")
        seen_ids.refill_blocks(existing_ids.union(new_ids))

    return start_foreach_batch(source.stream(feed.progress), feed, append_batch, every)


class LatestRecordMerger:
    """Merges raw records into a topic's silver table, handling out-of-order delivery.

    Tracks the latest arrival for every id, including deleted ones, and ignores stale records.
    """

    def __init__(self, silver: Silver, topic: str):
        self._silver, self._topic = silver, topic
        self._table = table = as_mergeable(silver.by_topic[topic])
        self._arrivals = table.working_table(
            MergeableTable,
            "arrivals",
            schemas.LATEST_ARRIVALS,
            ids_per_block=table.ids_per_block,
        )
        self._arrivals.prepare_merge()

    def __call__(self, raw_df: DataFrame, merge_name: str) -> DataFrame:
        """Idempotently merge stored raw records and return the change feed."""
        table, arrivals = self._table, self._arrivals
        with workspace(table.spark) as materialize:
            # Materialize the arrivals, since every scan of a micro-batch reads all its columns.
            arrival = struct(*get_arrival_order()).alias("arrival")
            incoming = materialize(get_latest_records(raw_df).select("id", arrival))
            blocks = table.blocks_of(incoming)
            same_block_size = arrivals.stored_width == table.stored_width
            tracked = arrivals.read_blocks(
                blocks if same_block_size else arrivals.blocks_of(incoming)
            )
            # Rows written by a rebuild have no tracked arrival, so fall back to `ingested_at`.
            existing = table.read_blocks(blocks).withColumn(
                "arrival", struct("ingested_at")
            )
            joined = incoming.join(
                _merge_latest_arrivals(tracked, existing).toDF("id", "newest"), "id"
            )
            matched = materialize(
                joined.selectExpr("id", "arrival < newest AS is_outdated")
            )
            if not matched.filter("is_outdated").isEmpty():
                stale_ids = select_join_ids(matched.filter("is_outdated"))
                raw_df = raw_df.join(stale_ids, "id", "left_anti")
                blocks = table.blocks_of(incoming.join(stale_ids, "id", "left_anti"))
            scope = MergeScope(blocks, matched.filter("NOT is_outdated"))
            feed = merge_items(
                self._silver,
                self._topic,
                raw_df,
                merge_name,
                is_stored=True,
                reach=scope,
            )
            arrivals.refill_blocks(_merge_latest_arrivals(tracked, incoming))
        return feed


def start_merging(
    bronze: Bronze,
    silver: Silver,
    topic: str,
    every: str | None = None,
    on_changes: Callable[[DataFrame, str], object] | None = None,
) -> StreamingQuery:
    """Merge new bronze records into a mergeable silver table, keeping each item's latest state.

    `on_changes` receives the change feed and name of every merge, to update downstream tables.
    """
    table = silver.by_topic[topic]
    merge_latest = LatestRecordMerger(silver, topic)
    stream_id = table.progress.remembered("stream_no", time.time_ns)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_name = f"stream_{stream_id}_batch_{batch_id}"
        feed = merge_latest(batch_df, merge_name)
        if on_changes:
            on_changes(feed, merge_name)

    return start_foreach_batch(
        bronze.by_topic[topic].stream(table.progress), table, merge_batch, every
    )


def start_table_feed(
    table: FollowedTable, feed: BatchTable, every: str | None = None
) -> StreamingQuery:
    """Stream the table's initial snapshot and all subsequent appends into `feed`.

    Rebuilds and merges of the table neither interrupt the stream nor redeliver rows.
    """
    return start_appending(table.stream(feed.progress), feed, every)


def _merge_latest_arrivals(tracked_df: DataFrame, other_df: DataFrame) -> DataFrame:
    combined = tracked_df.unionByName(
        other_df.select("id", "arrival"), allowMissingColumns=True
    )
    return combined.groupBy("id").agg(F.max("arrival").alias("arrival"))
