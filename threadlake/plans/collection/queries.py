"""Queries for collecting items from the site and publishing them to topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlake.jobs.publish import publish_front_page, backfill_topic
from threadlake.operators.collection import find_missing_replies, find_unseen_stories
from threadlake.plans.inputs import Inputs
from threadlake.schemas import COMMENTS
from threadlake.sources.lake import create_scratch_lake
from threadlake.sources.topics import Topics


def publish_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish front-page stories and their first replies, and return the published records."""
    topics = create_scratch_lake(spark).topics
    publish_front_page(Inputs(spark, data_dir).fetched, topics)
    return _read_topics_as_text(topics)


def republish_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the comment topic with each comment's latest version and return the records."""
    topics = create_scratch_lake(spark).topics
    backfill_topic(Inputs(spark, data_dir).bronze, topics, COMMENTS)
    return _read_topics_as_text(topics)


def unseen_story_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return story ids that reached the top of the front page but are not in bronze yet."""
    inputs = Inputs(spark, data_dir)
    return find_unseen_stories(inputs.fetched.polls.read(), inputs.raw_stories())


def uncollected_kids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's top replies that have not been fetched yet."""
    inputs = Inputs(spark, data_dir)
    return find_missing_replies(inputs.raw_stories(), inputs.raw_comments())


def _read_topics_as_text(topics: Topics) -> DataFrame:
    key, value = (col(name).cast("string") for name in ("msg_key", "msg_value"))
    return topics.read().select("topic", key, value)
