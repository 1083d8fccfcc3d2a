"""End-to-end pipelines that span multiple layers."""

from pyspark.sql import DataFrame

from threadlake.jobs.bronze import bronze_metrics
from threadlake.jobs.gold import (
    TextProcessors,
    gold_metrics,
    plan_gold_rebuild,
    rebuild_sentiment,
)
from threadlake.jobs.rebuilding import execute_rebuild
from threadlake.jobs.silver import rebuild_silver, silver_metrics, plan_silver_rebuild
from threadlake.operators.copies import Arrival, get_send_time
from threadlake.operators.rows import union_with_label
from threadlake.operators.sentiment import Labeller
from threadlake.schemas import COMMENTS
from threadlake.sources.layers import Bronze, Gold, Silver
from threadlake.sources.topics import Topics
from threadlake.streaming.bronze import start_ingest, start_topic_ingest
from threadlake.streaming.gold import start_live_sentiment
from threadlake.streaming.running import StreamReport, await_streams
from threadlake.streaming.silver import start_comment_feed


def rebuild_layers(
    bronze: Bronze,
    silver: Silver,
    gold: Gold,
    processors: TextProcessors,
    arrival_col: Arrival = "ingested_at",
) -> None:
    """Rebuild silver from bronze, then gold from silver.

    Failures propagate to the caller. Each table is replaced atomically, so it holds either its old
    rows or all its new ones. Rerun the rebuild to recover.
    """
    execute_rebuild(
        plan_silver_rebuild(bronze, silver, arrival_col)
        | plan_gold_rebuild(silver, gold, processors)
    )


def run_pipeline_cycle(
    topics: Topics,
    bronze: Bronze,
    silver: Silver,
    gold: Gold,
    processors: TextProcessors,
) -> DataFrame:
    """Append new topic records to bronze, then rebuild silver and gold.

    Returns the row count and a control total for each of the eight stored tables.
    """
    await_streams(*start_ingest(topics, bronze))
    rebuild_layers(bronze, silver, gold, processors, get_send_time())
    metrics = bronze_metrics(bronze), silver_metrics(silver), gold_metrics(gold)
    return union_with_label("layer", dict(zip(("bronze", "silver", "gold"), metrics)))


def refresh_domain_report(
    topics: Topics, bronze: Bronze, silver: Silver, gold: Gold, label: Labeller
) -> DataFrame:
    """Ingest new topic records, rebuild silver, and return the refreshed domain report."""
    await_streams(*start_ingest(topics, bronze))
    rebuild_silver(bronze, silver, get_send_time())
    return rebuild_sentiment(silver.comments.read(), silver.stories.read(), gold, label)


def advance_live_sentiment(
    topics: Topics, bronze: Bronze, silver: Silver, gold: Gold, label: Labeller
) -> list[StreamReport]:
    """Process new comments through chained streams, from the topic to finalized windows."""
    return [
        *await_streams(start_topic_ingest(topics, bronze, COMMENTS)),
        *await_streams(
            start_comment_feed(bronze.comments, silver.comment_feed, get_send_time())
        ),
        *await_streams(*start_live_sentiment(silver.comment_feed, gold, label)),
    ]
