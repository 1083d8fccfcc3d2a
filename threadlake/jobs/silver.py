"""Bronze-to-silver jobs: full rebuilds and incremental merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from threadlake.jobs.merging import MergeScope, as_mergeable, merge
from threadlake.jobs.rebuilding import (
    RebuildPlan,
    execute_rebuild,
    compute_control_totals,
)
from threadlake.operators import audit, cleaning, features
from threadlake.operators.changes import change_feed
from threadlake.operators.copies import Arrival
from threadlake.operators.rows import union_with_label
from threadlake.operators.threads import find_roots, with_roots
from threadlake.schemas import COMMENTS, STORIES
from threadlake.sources.layers import Bronze, Silver

PREVIEW_ROWS = 3
CHANGE_BUILDERS_BY_TOPIC = {
    STORIES: cleaning.story_changes,
    COMMENTS: cleaning.comment_changes,
}


def plan_silver_rebuild(
    bronze: Bronze, silver: Silver, arrival: Arrival = "ingested_at"
) -> RebuildPlan:
    """Plan the rebuild of both clean tables, failing before any write if a raw table is missing."""
    stories = bronze.stories.read()
    comments = bronze.comments.read()
    return {
        silver.stories: lambda: cleaning.clean_stories(stories, arrival),
        silver.comments: lambda: cleaning.clean_comments(comments, arrival),
    }


def rebuild_silver(
    bronze: Bronze, silver: Silver, arrival: Arrival = "ingested_at"
) -> None:
    """Overwrite the clean stories and comments, ordering duplicates by the `arrival` column."""
    execute_rebuild(plan_silver_rebuild(bronze, silver, arrival))


def run_cleaning(bronze: Bronze, silver: Silver) -> DataFrame:
    """Rebuild silver, preview each table, and return row and id counts for both layers."""
    rebuild_silver(bronze, silver)
    for table in silver.by_topic.values():
        table.preview(PREVIEW_ROWS)

    def count_layer(layer: Bronze | Silver) -> DataFrame:
        tables = layer.by_topic.items()
        return union_with_label(
            "table_name",
            {name: audit.count_rows_and_ids(table.read()) for name, table in tables},
        )

    return union_with_label(
        "layer", {"bronze": count_layer(bronze), "silver": count_layer(silver)}
    )


def silver_metrics(silver: Silver) -> DataFrame:
    """Return control totals per clean table: row count and the sum of scores or text lengths."""
    return compute_control_totals(
        {
            STORIES: (silver.stories.read(), F.sum("score")),
            COMMENTS: (silver.comments.read(), F.sum(length("text_clean"))),
        }
    )


def threaded_comment_features(bronze: Bronze) -> DataFrame:
    """Return comment features joined with the root story of each comment's thread."""
    raw_comments = bronze.comments.read()
    roots = find_roots(raw_comments, bronze.stories.read())
    return with_roots(features.comment_features(raw_comments), roots).drop("depth")


def rebuild_features(bronze: Bronze, silver: Silver) -> None:
    """Overwrite the story and comment feature tables used for exploratory analysis."""
    comments = threaded_comment_features(bronze)
    silver.story_features.replace(features.story_features(bronze.stories.read()))
    silver.comment_features.replace(comments)


def merge_items(
    silver: Silver,
    topic: str,
    raw_df: DataFrame,
    merge_name: str,
    arrival: Arrival = "ingested_at",
    is_stored: bool = False,
    reach: MergeScope | None = None,
) -> DataFrame:
    """Merge raw items into the topic's clean table, and return the change feed.

    The items are assumed to be newer than all stored rows; `start_merging` validates this.
    See `merge` for `is_stored` and `reach`.
    """
    table = as_mergeable(silver.by_topic[topic])

    def build_change_feed(affected_df: DataFrame, items_df: DataFrame) -> DataFrame:
        return table.gathered(
            change_feed(affected_df, CHANGE_BUILDERS_BY_TOPIC[topic](items_df, arrival))
        )

    return merge(table, raw_df, merge_name, build_change_feed, is_stored, reach)
