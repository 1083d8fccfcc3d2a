"""Queries that run a stream over all available data and return its sink table."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.jobs.end_to_end import advance_live_sentiment
from threadlake.jobs.silver import rebuild_silver
from threadlake.plans.inputs import Inputs
from threadlake.sources.lake import create_scratch_lake
from threadlake.streaming import gold as live
from threadlake.streaming.running import await_streams


def labelled_comments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an append-only feed of labelled clean comments for downstream streams."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    feed = lake.gold.label_feed
    await_streams(
        live.start_labelling(inputs.comments_stored_in(lake), feed, inputs.labeller())
    )
    return feed.read().drop("batch_no")


def sentiment_real_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment counts for each five-minute window closed by a ten-minute watermark."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    comments = inputs.comments_stored_in(lake)
    await_streams(*live.start_live_sentiment(comments, lake.gold, inputs.labeller()))
    return lake.gold.sentiment_real_time.read()


def keywords_real_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords in ten-minute windows sliding by two minutes, including open windows."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    comments = inputs.comments_stored_in(lake)
    target = lake.gold.keywords_real_time
    await_streams(
        live.start_complete_keyword_windows(comments, target, inputs.keyword_rules())
    )
    return target.read_or_empty()


def keywords_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords in closed sliding windows, using a stream with bounded state."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    comments = inputs.comments_stored_in(lake)
    target = lake.gold.keywords_closed
    await_streams(
        live.start_closed_keyword_windows(comments, target, inputs.keyword_rules())
    )
    return target.read().drop("batch_no")


def live_sentiment_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sentiment totals for direct replies, by story domain."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    silver = lake.silver
    label_feed = lake.gold.label_feed
    target = lake.gold.domains_real_time
    rebuild_silver(inputs.bronze, silver)
    await_streams(live.start_labelling(silver.comments, label_feed, inputs.labeller()))
    await_streams(live.start_domain_totals(label_feed, silver.stories, target))
    return target.read_or_empty()


def topic_to_live_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from the topic through bronze, silver and gold; return closed sentiment windows."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    advance_live_sentiment(
        inputs.topics, lake.bronze, lake.silver, lake.gold, inputs.labeller()
    )
    return lake.gold.sentiment_real_time.read()
