"""Reply trees: root story resolution for comments, and per-thread metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from threadlake.operators.copies import distinct_ids, get_latest_records
from threadlake.operators.joins import fits_broadcast, lookup_join
from threadlake.sources.scratch import Materializer, materialize, workspace

# With a broadcast join, a pointer jump is only a hash lookup, so one pass can afford several.
BROADCAST_JUMPS_PER_PASS = 7


def find_roots(raw_comments: DataFrame, raw_stories: DataFrame) -> DataFrame:
    """Return `id`, `story_id` and `depth` for each comment whose parent chain reaches a story.

    Uses pointer jumping: each comment's ancestor pointer is replaced with that ancestor's pointer
    until it reaches a story. The depth searched at least doubles per pass, so a chain of a million
    replies takes twenty passes. Resolved depths are contiguous, so iteration stops once no comment
    resolves at the full depth searched: the remaining chains lead to cycles or unknown ids.
    """
    with workspace(raw_comments.sparkSession) as checkpoint:
        return materialize(
            _resolve_roots(
                checkpoint(_build_parent_pointers(raw_comments, raw_stories)),
                checkpoint,
            )
        )


def _resolve_roots(pointers: DataFrame, checkpoint: Materializer) -> DataFrame:
    is_rooted = col("rooted")
    resolved = pointers.limit(0)
    searched_depth = max_resolved_depth = 1
    while max_resolved_depth == searched_depth:
        ancestor_pointers = resolved.unionByName(pointers).select(
            col("id").alias("ancestor"),
            struct("ancestor", "depth", "rooted").alias("onward"),
        )
        num_jumps = BROADCAST_JUMPS_PER_PASS if fits_broadcast(ancestor_pointers) else 1
        pending = pointers.filter(~is_rooted)
        for _ in range(num_jumps):
            pending = _advance_pointers(pending, ancestor_pointers)
        resolved = resolved.unionByName(pointers.filter(is_rooted))
        pointers = checkpoint(pending)
        max_resolved_depth = pointers.filter(is_rooted).agg(F.max("depth")).first()[0]
        searched_depth *= num_jumps + 1
    roots = resolved.unionByName(pointers.filter(is_rooted))
    return roots.select(
        "id", col("ancestor").alias("story_id"), col("depth").cast("int")
    )


def with_roots(comments: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `story_id` and `depth`, which are null for comments with no root story."""
    return comments.join(roots, "id", "left")


def summarise_threads(
    stories: DataFrame, comments: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return each story's collected thread size, depth and author count, and its declared size."""
    metrics = {
        "collected_comments": count("*"),
        "direct_replies": count_if(col("depth") == 1),
        "max_depth": F.max("depth"),
        "author_count": count_distinct("author"),
    }
    thread_stats = (
        comments.join(roots, "id")
        .groupBy(col("story_id").alias("id"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    declared_counts = stories.select(
        "id", col("descendants").alias("declared_comments")
    )
    return declared_counts.join(thread_stats, "id", "left").fillna(0, list(metrics))


def _build_parent_pointers(
    raw_comments: DataFrame, raw_stories: DataFrame
) -> DataFrame:
    edges = (
        get_latest_records(raw_comments)
        .select("id", col("parent").alias("ancestor"))
        .dropna()
    )
    stories = distinct_ids(raw_stories, "ancestor").withColumn("is_story", lit(True))
    return lookup_join(edges, stories, "ancestor", "left").select(
        "id",
        "ancestor",
        lit(1).cast("bigint").alias("depth"),
        col("is_story").isNotNull().alias("rooted"),
    )


def _advance_pointers(pointers: DataFrame, ancestor_pointers: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its ancestor's target, or drop it if there is none."""
    return (
        lookup_join(pointers, ancestor_pointers, "ancestor", "left")
        .filter("rooted OR onward IS NOT NULL")
        .selectExpr(
            "id",
            "IF(rooted, ancestor, onward.ancestor) AS ancestor",
            "IF(rooted, depth, depth + onward.depth) AS depth",
            "rooted OR onward.rooted AS rooted",
        )
    )
