"""Idempotent merges into tables keyed by `id`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadlake.operators.changes import (
    apply_change_feed,
    change_feed,
    select_change_side,
    build_change_feed_schema,
)
from threadlake.operators.joins import can_broadcast_ids, select_join_ids
from threadlake.sources.scratch import workspace
from threadlake.sources.tables import Table
from threadlake.sources.versions import MergeableTable


@dataclass(frozen=True)
class MergeScope:
    """The `blocks` a merge affects, and `known_ids`: all changed ids that may already be stored."""

    blocks: set[int]
    known_ids: DataFrame


def as_mergeable(table: Table) -> MergeableTable:
    """Validate that the table is mergeable and prepare its blocks to be read and replaced."""
    if not isinstance(table, MergeableTable):
        raise ValueError(
            f"merging into {table.path} needs a layer with mergeable storage"
        )
    table.prepare_merge()
    return table


def merge(
    table: Table,
    changes_df: DataFrame,
    merge_name: str,
    build_feed: Callable[[DataFrame, DataFrame], DataFrame] = change_feed,
    is_stored: bool = False,
    scope: MergeScope | None = None,
) -> DataFrame:
    """Merge `changes_df` into the table and return the applied change feed.

    `build_feed` derives the feed from the affected rows and the changes. Only the affected id
    blocks are read and rewritten. The feed is written to a journal under `merge_name` before the
    table is modified, so rerunning a merge with the same name gives the same table and feed.

    The changes are read several times, so they are materialized first. Set `is_stored` to skip
    this when they come directly from immutable files. A caller that has already computed their
    `scope` can pass it in, so that only `build_feed` reads them.
    """
    table = as_mergeable(table)
    journal = table.journal(merge_name, build_change_feed_schema(table.schema))
    is_new_merge, use_broadcast = not journal.exists(), False
    with workspace(table.spark) as materialize:
        changes_df = changes_df if is_stored else materialize(changes_df)
        blocks = scope.blocks if scope else table.blocks_of(changes_df)
        target_df = table.read_blocks(blocks)
        if is_new_merge:
            known_ids_df = (
                scope.known_ids
                if scope
                else materialize(_find_matching_ids(target_df, changes_df))
            )
            use_broadcast = can_broadcast_ids(known_ids_df)
            journal.write_once(
                lambda: build_feed(
                    _find_affected_rows(target_df, known_ids_df, use_broadcast),
                    changes_df,
                )
            )
    feed_df = journal.read()
    if blocks:
        # Broadcast small id sets to avoid shuffling the unchanged rows.
        upserts_df = select_change_side(feed_df, "after") if use_broadcast else None
        table.replace_blocks(
            blocks,
            apply_change_feed(target_df, feed_df, is_new_merge, use_broadcast),
            upserts_df,
        )
    return feed_df


def _find_matching_ids(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the target ids with a change. Most changes are inserts, so join on ids alone first."""
    return target_df.select("id").join(changes_df.select("id"), "id", "left_semi")


def _find_affected_rows(
    target_df: DataFrame, known_ids_df: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Return the target rows that have an incoming change."""
    return target_df.join(
        select_join_ids(known_ids_df, use_broadcast), "id", "left_semi"
    )
