"""Cleaning of raw item rows. Rows are deduplicated first, so each text is cleaned only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from threadlake.functions.markup import has_visible_text, link_domain, plain_text
from threadlake.functions.times import utc_from_seconds
from threadlake.operators.copies import (
    Arrival,
    get_earliest_records,
    get_latest_records,
)

CLEAN_COLUMNS = ("text_clean", "posted_at", "ingested_at")
STORY_COLUMNS = (
    "id",
    "author",
    "title",
    "url",
    "domain",
    "score",
    "descendants",
    *CLEAN_COLUMNS,
)
COMMENT_COLUMNS = ("id", "author", "parent", *CLEAN_COLUMNS)


def is_flag_set(name: str) -> Column:
    """Check a boolean column, treating null as false because the source omits false flags."""
    return col(name).eqNullSafe(True)


def is_live() -> Column:
    return ~is_flag_set("deleted") & ~is_flag_set("dead")


def has_text() -> Column:
    return has_visible_text(col("text_raw"))


def with_text_and_time(raw: DataFrame) -> DataFrame:
    """Add `text_clean` and `posted_at`."""
    return raw.withColumns(
        {
            "text_clean": plain_text(col("text_raw")),
            "posted_at": utc_from_seconds(col("unix_time")),
        }
    )


def clean_stories(raw: DataFrame, arrival: Arrival = "ingested_at") -> DataFrame:
    """Return the latest version of each story, with plain text and its link's domain."""
    stories = with_text_and_time(get_latest_records(raw, arrival))
    return stories.withColumn("domain", link_domain(col("url"))).select(*STORY_COLUMNS)


def clean_comments(raw: DataFrame, arrival: Arrival = "ingested_at") -> DataFrame:
    """Return the latest live version of each comment, unless that version has no text.

    Deleted and dead versions are ignored, so a removed comment retains its last live text. Use
    `comment_changes` when the latest state, including removal, must take precedence.
    """
    # Check for text before the shuffle so that reports that don't use the text avoid shuffling it.
    latest = get_latest_records(
        raw.filter(is_live()).withColumn("has_text", has_text()), arrival
    )
    return with_text_and_time(latest.filter("has_text")).select(*COMMENT_COLUMNS)


def get_earliest_valid_comments(
    raw: DataFrame, arrival: Arrival = "ingested_at"
) -> DataFrame:
    """Return each comment's earliest version that is live and has text."""
    earliest = get_earliest_records(raw.filter(is_live() & has_text()), arrival)
    return with_text_and_time(earliest).select(*COMMENT_COLUMNS)


def story_changes(raw: DataFrame, arrival: Arrival = "ingested_at") -> DataFrame:
    """Return the latest cleaned state of each story. `removed` is always false."""
    return clean_stories(raw, arrival).withColumn("removed", lit(False))


def comment_changes(raw: DataFrame, arrival: Arrival = "ingested_at") -> DataFrame:
    """Return each comment's latest cleaned state, flagged `removed` if deleted, dead or empty."""
    is_removed = ~(is_live() & has_text())
    latest = with_text_and_time(get_latest_records(raw, arrival))
    return latest.select(*COMMENT_COLUMNS, is_removed.alias("removed"))
