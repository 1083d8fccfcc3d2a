"""Ingestion operators: select fetched items to publish and find ids missing from storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    explode,
    lit,
    posexplode,
)

from threadlake.functions.strict_json import is_non_empty_object, parse_object
from threadlake.operators.copies import distinct_ids, get_latest_records
from threadlake.operators.joins import lookup_join
from threadlake.schemas import COMMENTS, STORIES

# Maximum number of front page stories, and of top-ranked replies per story, to collect.
STORIES_PER_POLL = 100
REPLIES_PER_STORY = 30


def build_front_page_records(
    polls: DataFrame,
    responses: DataFrame,
    stories_per_poll: int = STORIES_PER_POLL,
    replies_per_story: int = REPLIES_PER_STORY,
) -> DataFrame:
    """Build deduplicated, keyed records for front page stories and their top replies.

    Ids with a missing or invalid response are skipped, as are front page items that are not
    stories and their replies.
    """
    body = col("body")
    top_story_ids = F.slice("story_ids", 1, stories_per_poll)
    is_story = parse_object(body, {"type": "string"})["type"] == "story"
    stories = _lookup_responses(polls, top_story_ids, responses).filter(is_story)

    reply_ids = parse_object(body, {"kids": "array<bigint>"})["kids"]
    replies = _lookup_responses(
        stories, F.slice(reply_ids, 1, replies_per_story), responses
    )
    comments = replies.filter(is_non_empty_object(body))
    return _to_topic_records(stories, STORIES).unionByName(
        _to_topic_records(comments, COMMENTS)
    )


def filter_unpublished(records: DataFrame, published: DataFrame) -> DataFrame:
    """Return the records whose key has not yet been published to their topic."""
    published_keys = published.select("topic", col("msg_key").cast("string")).distinct()
    return records.join(published_keys, ["topic", "msg_key"], "left_anti")


def find_unseen_stories(
    polls: DataFrame, raw_stories: DataFrame, stories_per_poll: int = STORIES_PER_POLL
) -> DataFrame:
    """Return front page ids not yet stored, with first listing time, best rank and poll count."""
    listings = polls.select(
        "polled_at",
        "story_ids",
        explode(array_distinct(F.slice("story_ids", 1, stories_per_poll))).alias(
            "story_id"
        ),
    )
    return (
        listings.filter(col("story_id").isNotNull())
        .groupBy("story_id")
        .agg(
            F.min("polled_at").alias("first_listed_at"),
            F.min(array_position("story_ids", col("story_id")))
            .cast("int")
            .alias("best_rank"),
            count("*").alias("poll_count"),
        )
        .join(distinct_ids(raw_stories, "story_id"), "story_id", "left_anti")
    )


def find_missing_replies(
    raw_stories: DataFrame,
    raw_comments: DataFrame,
    replies_per_story: int = REPLIES_PER_STORY,
) -> DataFrame:
    """Return the top reply ids in each story's latest record that have no stored comment."""
    expected_replies = (
        get_latest_records(raw_stories)
        .select(
            "id",
            posexplode(F.slice("kids", 1, replies_per_story)).alias("at", "kid_id"),
        )
        .filter(col("kid_id").isNotNull())
    )
    missing = lookup_join(
        expected_replies, distinct_ids(raw_comments, "kid_id"), "kid_id", "left_anti"
    )
    return missing.select(
        col("id").alias("story_id"), (col("at") + 1).alias("kid_rank"), "kid_id"
    )


def _lookup_responses(df: DataFrame, ids: Column, responses: DataFrame) -> DataFrame:
    return (
        df.select(explode(ids).alias("item_id")).distinct().join(responses, "item_id")
    )


def _to_topic_records(responses: DataFrame, topic: str) -> DataFrame:
    return responses.select(
        lit(topic).alias("topic"),
        col("item_id").cast("string").alias("msg_key"),
        col("body").alias("msg_value"),
    )
