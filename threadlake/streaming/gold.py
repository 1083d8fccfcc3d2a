"""Streaming jobs that build gold tables from tables of cleaned items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from threadlake import schemas
from threadlake.operators import windows
from threadlake.operators.keywords import KeywordRules
from threadlake.operators.sentiment import Labeller, aggregate_sentiment
from threadlake.sources.layers import Gold
from threadlake.sources.scratch import workspace
from threadlake.sources.tables import BatchTable, HourlyTable, Table
from threadlake.sources.versions import VersionedTable
from threadlake.streaming import running
from threadlake.streaming.totals import DomainTotals


def start_labelling(
    comments: Table, target: BatchTable, labeller: Labeller, every: str | None = None
) -> StreamingQuery:
    """Append every comment to `target` with its sentiment label.

    Labelling runs per micro-batch, so `labeller` can use the joins and aggregations that a large
    lexicon requires. Downstream queries can stream `target` without relabelling.
    """
    return running.start_appending(
        comments.stream(target.progress), target, every, labeller
    )


def start_sentiment_windows(
    labelled: Table, target: Table, every: str | None = None
) -> StreamingQuery:
    """Append each window's sentiment counts once it closes; late comments are dropped.

    The state holds one row per open window, regardless of comment volume.
    """
    counts = windows.sentiment_windows(labelled.stream(target.progress))
    return running.start_closed_windows(counts, target, every)


def start_live_sentiment(
    comments: Table, gold: Gold, labeller: Labeller, every: str | None = None
) -> list[StreamingQuery]:
    """Append labelled comments to the label feed and aggregate that feed into closed windows."""
    label_query = running.await_upstream_if_bounded(
        start_labelling(comments, gold.label_feed, labeller, every), every
    )
    return [
        label_query,
        start_sentiment_windows(gold.label_feed, gold.sentiment_real_time, every),
    ]


def start_closed_keyword_windows(
    comments: Table, target: BatchTable, rules: KeywordRules, every: str | None = None
) -> StreamingQuery:
    """Append each sliding window's keyword counts once it closes, then evict its state.

    Spark's built-in windowing would send every window of a backlog through the state store, though
    nearly all close in the same batch. This job stores only the panes of open windows, in a table.
    A late comment is dropped only from windows that closed before its batch.
    """
    batch_offset = running.first_batch_no(target)
    state = target.working_table(VersionedTable, "open_panes", schemas.KEYWORD_PANES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state.version == batch_id:
            return
        with workspace(target.spark) as materialize:
            stored_panes = state.read_or_empty()
            panes = materialize(windows.count_keywords_per_pane(batch_df, rules)).union(
                stored_panes
            )
            prev_watermark = windows.compute_pane_watermark(stored_panes)
            watermark = windows.compute_pane_watermark(panes)
            closed_windows = windows.get_newly_closed_windows(
                panes, prev_watermark, watermark
            )
            target.append_batch(batch_offset + batch_id, lambda: closed_windows)
            state.write_once(
                lambda: windows.sum_panes(windows.open_panes(panes, watermark)),
                batch_id,
            )

    return running.start_foreach_batch(
        comments.stream(target.progress), target, process_batch, every
    )


def start_complete_keyword_windows(
    comments: Table, target: HourlyTable, rules: KeywordRules, every: str | None = None
) -> StreamingQuery:
    """Maintain keyword counts for all sliding windows, including arbitrarily late comments.

    Spark's complete output mode would keep every historical window in state and rewrite them all on
    each trigger. Instead, each batch updates only the hourly partitions it affects. Those are
    snapshotted first, so a retried batch starts from the same counts as the first attempt.
    """
    snapshot = target.working_table(VersionedTable, "before_batch", target.schema)

    def read_affected_partitions(panes: DataFrame) -> DataFrame:
        hours = (
            panes.select(windows.explode_pane_hours())
            .agg(collect_set("hour"))
            .first()[0]
        )
        return target.read_partitions("hour", hours)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        panes = windows.count_keywords_per_pane(batch_df, rules)
        with workspace(target.spark) as materialize:
            if batch_id == 0:
                counts = windows.aggregate_panes_to_windows(panes)
            else:
                panes = materialize(panes)
                prev_counts = snapshot.write_once(
                    lambda: read_affected_partitions(panes), batch_id
                )
                counts = windows.merge_window_counts(
                    prev_counts, windows.aggregate_panes_to_windows(panes)
                )
            target.replace_partitions(counts, "hour")

    return running.start_foreach_batch(
        comments.stream(target.progress), target, process_batch, every
    )


def start_domain_totals(
    labelled: Table, stories: Table, target: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Stream replies and stories to maintain per-domain sentiment totals for direct replies.

    Each batch is pre-aggregated by story before it is combined with the stories, which a streaming
    join could not do. A reply that arrives before its story is counted once the story arrives.
    """
    totals = DomainTotals(target)

    def process_batch(
        replies: DataFrame, new_stories: DataFrame, batch_id: int
    ) -> None:
        totals.add(aggregate_sentiment(replies, "parent"), new_stories, batch_id)

    return running.start_paired_foreach_batch(
        labelled, stories, target, process_batch, every
    )
