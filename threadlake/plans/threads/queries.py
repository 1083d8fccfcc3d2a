"""Queries over entire reply trees."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators.copies import get_latest_records
from threadlake.operators.domains import MIN_COMMENTS, aggregate_domain_sentiment
from threadlake.operators.threads import summarise_threads, with_roots
from threadlake.plans.inputs import Inputs


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment with its root story and depth, or nulls if unresolved."""
    inputs = Inputs(spark, data_dir)
    return with_roots(
        get_latest_records(inputs.raw_comments()).select("id", "parent"), inputs.roots()
    )


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ingested thread's size, depth and authors alongside its reported size."""
    inputs = Inputs(spark, data_dir)
    return summarise_threads(
        inputs.stories(), get_latest_records(inputs.raw_comments()), inputs.roots()
    )


def thread_sentiment_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by story domain, including replies at any depth."""
    inputs = Inputs(spark, data_dir)
    threaded_comments = inputs.labelled_comments().join(inputs.roots(), "id")
    return aggregate_domain_sentiment(
        threaded_comments, inputs.stories(), "story_id", MIN_COMMENTS
    )
