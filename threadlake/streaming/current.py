"""Incremental refresh of silver and the four main gold tables from bronze."""

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from threadlake.jobs.gold import TextProcessors
from threadlake.jobs.merging import merge
from threadlake.operators.changes import (
    change_feed,
    compute_count_deltas,
    select_change_side,
    build_insert_feed,
    filter_text_changes,
)
from threadlake.operators.domains import get_top_domains_by_comments
from threadlake.operators.entities import count_mentions
from threadlake.operators.joins import select_join_ids
from threadlake.operators.keywords import keyword_occurrences, get_most_frequent
from threadlake.operators.sentiment import SENTIMENT_COUNT_COLUMNS, aggregate_sentiment
from threadlake.schemas import COMMENTS, STORIES
from threadlake.sources.layers import Bronze, Gold, Silver
from threadlake.sources.scratch import Materializer, workspace
from threadlake.sources.versions import VersionedTable
from threadlake.streaming.running import start_paired_foreach_batch
from threadlake.streaming.silver import LatestRecordMerger
from threadlake.streaming.totals import DomainTotals, apply_count_deltas


class GoldUpdater:
    """Applies silver change feeds to the gold sentiment, entity, keyword and domain tables.

    Only changed comments are analysed. The top-N tables are derived from full counts stored
    alongside them, so an entry can drop out of a ranking and re-enter it. Those counts are tied to
    the current table versions and are recomputed from the stored data after a rebuild.
    """

    def __init__(self, silver: Silver, gold: Gold, processors: TextProcessors):
        self._gold, self._tools = gold, processors
        self._counts: dict[VersionedTable, VersionedTable] = {}
        self._bases = silver.stories, silver.comments, gold.comments_sentiment
        progress = gold.comments_sentiment.progress
        if progress.noted(self.base) is None:
            stories = silver.stories.read()
            labelled = gold.comments_sentiment.replace(
                processors.label(silver.comments.read())
            )
            if not (stories.isEmpty() and labelled.isEmpty()):
                self._count(
                    build_insert_feed(stories), build_insert_feed(labelled), step=0
                )
            progress.note(self.base, time.time_ns())

    @property
    def base(self) -> str:
        """A key identifying the current versions of the merge target tables."""
        return "from_" + "_".join(str(table.version) for table in self._bases)

    def apply(self, story_feed: DataFrame, comment_feed: DataFrame, step: int) -> None:
        """Update the four gold tables. Steps increase from 1; the latest is safe to retry."""
        self._count(story_feed, self._relabel(comment_feed, step), step)

    def _count(self, story_feed: DataFrame, label_feed: DataFrame, step: int) -> None:
        gold = self._gold
        processors = self._tools
        text_changes = filter_text_changes(label_feed)

        mention_deltas = compute_count_deltas(
            text_changes, partial(count_mentions, find=processors.find), ["mentions"]
        )
        gold.entities.replace(
            apply_count_deltas(self._full_counts(gold.entities), mention_deltas, step)
        )

        keyword_deltas = compute_count_deltas(
            text_changes,
            partial(keyword_occurrences, rules=processors.rules),
            ["occurrences"],
        )
        gold.keywords.replace(
            get_most_frequent(
                apply_count_deltas(
                    self._full_counts(gold.keywords), keyword_deltas, step
                )
            )
        )

        reply_deltas = compute_count_deltas(
            label_feed,
            lambda labelled: aggregate_sentiment(labelled, "parent"),
            SENTIMENT_COUNT_COLUMNS,
        )
        report = gold.sentiment_by_domain
        block_size = gold.comments_sentiment.ids_per_block
        domain_totals = DomainTotals(self._full_counts(report), block_size)
        report.replace(
            get_top_domains_by_comments(
                domain_totals.add(
                    reply_deltas, select_change_side(story_feed, "after"), step
                )
            )
        )

    def _relabel(self, comment_feed: DataFrame, step: int) -> DataFrame:
        changed = comment_feed.filter(~col("before").eqNullSafe(col("after")))
        table = self._gold.comments_sentiment
        merge_name = f"{self.base}_step_{step}"
        with workspace(table.spark) as materialize:
            return merge(
                table,
                changed,
                merge_name,
                partial(self._label_feed, materialize),
                is_stored=True,
            )

    def _label_feed(
        self, materialize: Materializer, existing: DataFrame, changed: DataFrame
    ) -> DataFrame:
        """Build the label change feed. Inserts match no stored row, so keep silver's clustering."""
        existing = materialize(existing)
        labeller = self._tools.label
        existing_ids = select_join_ids(existing)
        unmatched = changed.join(existing_ids, "id", "left_anti")
        matched = materialize(
            changed.join(existing_ids, "id", "left_semi").drop("before")
        )
        inserts = build_insert_feed(
            labeller(select_change_side(unmatched, "after")).select(*existing.columns)
        )
        updates = labeller(select_change_side(matched, "after"))
        deletes = matched.filter(col("after").isNull()).select(
            "id", lit(True).alias("removed")
        )
        changes = updates.unionByName(deletes, allowMissingColumns=True).fillna(
            {"removed": False}
        )
        return inserts.union(
            self._gold.comments_sentiment.gathered(change_feed(existing, changes))
        )

    def _full_counts(self, report: VersionedTable) -> VersionedTable:
        if report not in self._counts:
            self._counts[report] = report.working_table(
                VersionedTable, self.base, report.schema
            )
        return self._counts[report]


def start_incremental_refresh(
    bronze: Bronze,
    silver: Silver,
    gold: Gold,
    processors: TextProcessors,
    every: str | None = None,
) -> StreamingQuery:
    """Stream both bronze tables and incrementally update the mergeable silver and gold tables.

    The result matches a full rebuild, except that each comment's latest record is used, so deletes
    take effect. It does not depend on delivery order or batch boundaries.
    """
    merge_stories = LatestRecordMerger(silver, STORIES)
    merge_comments = LatestRecordMerger(silver, COMMENTS)
    updater = GoldUpdater(silver, gold, processors)
    target = gold.comments_sentiment
    stream_id = target.progress.noted(updater.base)

    def process_batch(stories: DataFrame, comments: DataFrame, batch_id: int) -> None:
        merge_name = f"stream_{stream_id}_batch_{batch_id}"
        updater.apply(
            merge_stories(stories, merge_name),
            merge_comments(comments, merge_name),
            batch_id + 1,
        )

    return start_paired_foreach_batch(
        bronze.stories, bronze.comments, target, process_batch, every
    )
