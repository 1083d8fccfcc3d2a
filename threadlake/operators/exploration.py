"""Exploratory queries on the wide silver tables."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    exp,
    explode,
    inline,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    transform,
)

from threadlake.functions.arrays import array_sum
from threadlake.functions.numbers import safe_int_divide
from threadlake.operators.features import FULL_POINTS
from threadlake.operators.rows import prevent_expression_inlining
from threadlake.operators.views import run_sql_with_views

# Pre-aggregate comments per story so that large threads do not skew the join.
TOP_TITLES_SQL = """
    WITH threads AS (
        SELECT story_id, count(*) AS size, sum(quality_score) AS quality
        FROM comments
        WHERE story_id IS NOT NULL
        GROUP BY story_id
    )
    SELECT title, score, coalesce(sum(size), 0) AS comment_count,
           sum(quality) / sum(size) AS avg_quality
    FROM stories LEFT JOIN threads ON story_id = id
    GROUP BY title, score
    ORDER BY score DESC NULLS LAST, title ASC NULLS LAST
    LIMIT :places
"""


def get_top_titles(
    stories: DataFrame, comments: DataFrame, limit: int = 10
) -> DataFrame:
    """Return comment count and mean quality for the top-scoring titles, using SQL over views.

    Stories with the same title and score are grouped together.
    """
    return run_sql_with_views(
        {"stories": stories, "comments": comments}, TOP_TITLES_SQL, places=limit
    )


def get_top_stories(stories: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-scoring stories."""
    selected = stories.select("id", "title", "score", "comment_count", "author")
    return selected.orderBy(desc_nulls_last("score"), "id").limit(limit)


def get_most_active_authors(comments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the authors with the most comments, treating null authors as one group."""
    counts = comments.groupBy("author").agg(count("*").alias("comment_count"))
    return counts.orderBy(desc("comment_count"), asc_nulls_last("author")).limit(limit)


def filter_high_quality_comments(
    comments: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Return the comments whose quality score is strictly greater than `threshold`."""
    scored = comments.select(
        "id", "author", "word_count", "quality_score", "text_clean"
    )
    return prevent_expression_inlining(scored).filter(col("quality_score") > threshold)


def with_thread_stats(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each story with its comment count, mean length and mean quality (null if none)."""
    thread_stats = (
        comments.filter(col("story_id").isNotNull())
        .groupBy(col("story_id").alias("id"))
        .agg(
            count("*").alias("actual_comments"),
            avg("word_count").alias("avg_word_count"),
            avg("quality_score").alias("avg_quality"),
        )
    )
    return stories.select("id", "title", "score").join(thread_stats, "id", "left")


def describe(df: DataFrame, *columns: str) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max as numbers."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("stddev_value"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def compute_quality_histogram(comments: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of quality scores with equal-width bins from the min to the max score.

    Scores are binned as integer points, so a score on a bin edge always falls in the upper bin.
    """
    min_points = col("low")
    points_range = col("span")
    bin_no = col("bin_no")

    def is_in_bin(entry: Column) -> Column:
        return (
            least(
                safe_int_divide((entry["points"] - min_points) * bins, points_range),
                lit(bins - 1),
            )
            == bin_no
        )

    return (
        _count_quality_scores(comments)
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            "bin_no",
            _interpolate_score(bin_no, bins).alias("bin_start"),
            _interpolate_score(bin_no + 1, bins).alias("bin_end"),
            array_sum(F.filter("levels", is_in_bin)["count"], "bigint").alias(
                "comment_count"
            ),
        )
    )


def estimate_quality_density(comments: DataFrame, steps: int = 200) -> DataFrame:
    """Estimate the density of quality scores at evenly spaced points across their range.

    Uses a Gaussian KDE with Scott's bandwidth. Requires at least two distinct scores.
    """
    sample_size = col("size")
    bandwidth = col("width")

    def sum_over_scores(score_fn: Callable[[Column], Column]) -> Column:
        def weight_by_count(entry: Column) -> Column:
            return entry["count"] * score_fn(entry["points"] / FULL_POINTS)

        return array_sum(transform("levels", weight_by_count))

    variance = sum_over_scores(lambda score: (score - col("mean")) ** 2) / (
        sample_size - 1
    )
    kernel_sum = sum_over_scores(
        lambda score: exp(-0.5 * ((score - col("quality_score")) / bandwidth) ** 2)
    )
    score_counts = _count_quality_scores(comments).filter(col("span") > 0)
    return (
        prevent_expression_inlining(
            score_counts.withColumn(
                "mean", sum_over_scores(lambda score: score) / sample_size
            )
        )
        .withColumn("width", sqrt(variance) * sample_size**-0.2)
        .withColumn("step_no", explode(sequence(lit(0), lit(steps))))
        .withColumn("quality_score", _interpolate_score(col("step_no"), steps))
        .withColumn(
            "density", kernel_sum / (sample_size * bandwidth * math.sqrt(math.tau))
        )
        .select("step_no", "quality_score", "density")
    )


def _count_quality_scores(comments: DataFrame) -> DataFrame:
    """Aggregate per-score comment counts and the point range into one row (none if empty).

    There are at most `FULL_POINTS` + 1 distinct scores, regardless of the number of comments.
    """
    points = rint(col("quality_score") * FULL_POINTS).cast("bigint").alias("points")
    return (
        comments.groupBy(points)
        .count()
        .agg(
            F.sum("count").alias("size"),
            F.min("points").alias("low"),
            (F.max("points") - F.min("points")).alias("span"),
            collect_list(struct("points", "count")).alias("levels"),
        )
        .filter(col("size") > 0)
    )


def _interpolate_score(step_no: Column, steps: int) -> Column:
    return (col("low") * steps + step_no * col("span")) / (steps * FULL_POINTS)
