"""Change feeds: row-level inserts, updates and deletes for a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from threadlake.operators.joins import select_join_ids

ACTION_BY_MISSING_SIDE = {"before": "inserted", "after": "removed"}


def build_change_feed_schema(table_schema: str) -> str:
    row_type = f"struct<{table_schema}>"
    return f"id bigint, merge_action string, before {row_type}, after {row_type}"


def change_feed(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per id affected by `changes`, with full `before` and `after` row images.

    `changes` has the table's columns plus `removed`, with one row per id. `merge_action` is
    'inserted', 'updated' or 'removed'. Deletes of ids that are not in `stored` are ignored.
    """
    row = struct(*stored.columns)
    before_df = stored.select("id", row.alias("before"))
    after_df = changes.select("id", when(~col("removed"), row).alias("after"))
    action = (
        when(col("after").isNull(), "removed")
        .when(col("before").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        after_df.join(before_df, "id", "left")
        .filter(col("before").isNotNull() | col("after").isNotNull())
        .select("id", action.alias("merge_action"), "before", "after")
    )


def select_change_side(feed: DataFrame, side: str) -> DataFrame:
    """Return the table rows from one `side` of a feed, either 'before' or 'after'."""
    # Filtering on the action enables data skipping in a stored feed; a struct null check does not.
    has_side = (col("merge_action") != ACTION_BY_MISSING_SIDE[side]) & col(
        side
    ).isNotNull()
    return feed.filter(has_side).select(f"{side}.*")


def filter_text_changes(feed: DataFrame) -> DataFrame:
    """Return the feed rows in which `text_clean` is added, removed or modified."""
    return feed.filter(~col("before.text_clean").eqNullSafe(col("after.text_clean")))


def compute_count_deltas(
    feed: DataFrame, count_fn: Callable[[DataFrame], DataFrame], measures: Sequence[str]
) -> DataFrame:
    """Apply `count_fn` to a feed's after and before rows, negating the `measures` of the latter.

    Adding these deltas to the table's previous counts gives its counts after the feed is applied.
    """
    retractions = count_fn(select_change_side(feed, "before")).withColumns(
        {name: -col(name) for name in measures}
    )
    return count_fn(select_change_side(feed, "after")).unionByName(retractions)


def build_insert_feed(df: DataFrame) -> DataFrame:
    """Build a change feed that inserts every row of `df` into an empty table."""
    row = struct(*df.columns)
    action = lit("inserted").alias("merge_action")
    before = when(lit(False), row)
    return df.select("id", action, before.alias("before"), row.alias("after"))


def apply_change_feed(
    stored: DataFrame,
    feed: DataFrame,
    is_first_apply: bool = False,
    replaces_few: bool = False,
) -> DataFrame:
    """Return the table with the feed applied. The operation is idempotent.

    Set `is_first_apply` if the feed has not been applied before: its inserted ids cannot be in the
    table yet, so they are excluded from the anti join. `replaces_few` skips counting the replaced
    ids; see `select_join_ids`.
    """
    replaced = (
        feed.filter(col("merge_action") != "inserted") if is_first_apply else feed
    )
    unchanged = stored.join(select_join_ids(replaced, replaces_few), "id", "left_anti")
    return unchanged.unionByName(select_change_side(feed, "after"))


def with_merge_action(merged: DataFrame, feed: DataFrame) -> DataFrame:
    """Add each row's `merge_action` from the feed, defaulting to 'kept'."""
    return merged.join(feed.select("id", "merge_action"), "id", "left").fillna(
        {"merge_action": "kept"}
    )
