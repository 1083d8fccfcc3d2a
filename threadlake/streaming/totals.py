"""Running totals stored in tables. Updates are idempotent per step number."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from threadlake import schemas
from threadlake.jobs.merging import merge
from threadlake.operators.changes import change_feed, compute_count_deltas
from threadlake.operators.sentiment import SENTIMENT_COUNT_COLUMNS, roll_up_sentiment
from threadlake.sources.scratch import Materializer, workspace
from threadlake.sources.versions import IDS_PER_BLOCK, MergeableTable, VersionedTable


def apply_count_deltas(
    totals: VersionedTable, deltas: DataFrame, step: int
) -> DataFrame:
    """Add `deltas` to a table of key columns followed by a count column, dropping zero counts."""
    *key_cols, count_col = totals.columns
    sums = (
        totals.read_or_empty()
        .unionByName(deltas)
        .groupBy(*key_cols)
        .agg(F.sum(count_col).alias(count_col))
    )
    return totals.write_once(lambda: sums.filter(col(count_col) != 0), step)


class DomainTotals:
    """Incrementally maintains per-domain sentiment counts for direct replies in `totals`.

    Counts are tracked for every parent, even if its story has not arrived. Replies are therefore
    counted as soon as their story arrives, and are reassigned if its domain changes.
    """

    def __init__(self, totals: VersionedTable, ids_per_block: int = IDS_PER_BLOCK):
        self._totals = totals
        self._per_story = totals.working_table(
            MergeableTable,
            "per_story",
            schemas.STORY_SENTIMENT_COUNTS,
            ids_per_block=ids_per_block,
        )

    def add(self, reply_deltas: DataFrame, stories: DataFrame, step: int) -> DataFrame:
        """Apply count deltas per `parent`, which may be negative, and upsert cleaned stories."""
        story_deltas = reply_deltas.dropna(subset="parent").select(
            col("parent").alias("id"), *SENTIMENT_COUNT_COLUMNS
        )
        story_domains = stories.select(
            "id", "domain", "ingested_at", lit(2).alias("precedence")
        )
        changes = story_deltas.unionByName(story_domains, allowMissingColumns=True)
        with workspace(self._totals.spark) as materialize:
            build_feed = partial(self._gathered_feed, materialize)
            feed = merge(self._per_story, changes, f"step_{step}", build_feed)
        domain_deltas = compute_count_deltas(
            feed, lambda df: roll_up_sentiment(df, "domain"), SENTIMENT_COUNT_COLUMNS
        )
        sums = roll_up_sentiment(
            self._totals.read_or_empty().unionByName(domain_deltas), "domain"
        )
        has_domain_and_comments = (col("domain") != "") & (col("comment_count") > 0)
        return self._totals.write_once(
            lambda: sums.filter(has_domain_and_comments), step
        )

    def _gathered_feed(
        self, materialize: Materializer, existing: DataFrame, changes: DataFrame
    ) -> DataFrame:
        return self._per_story.gathered(
            _build_story_change_feed(materialize(existing), changes)
        )


def _build_story_change_feed(existing: DataFrame, changes: DataFrame) -> DataFrame:
    latest = F.max(struct("ingested_at", "precedence", "domain"))
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in SENTIMENT_COUNT_COLUMNS
    )
    updated = (
        existing.withColumn("precedence", lit(1))
        .unionByName(changes)
        .groupBy("id")
        .agg(
            latest["domain"].alias("domain"),
            F.max("ingested_at").alias("ingested_at"),
            *sums,
        )
    )
    return change_feed(existing, updated.withColumn("removed", lit(False)))
