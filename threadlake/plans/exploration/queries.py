"""Exploratory queries on the wide silver feature tables."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.jobs.silver import threaded_comment_features
from threadlake.operators import estimates, exploration
from threadlake.operators.domains import get_most_linked_domains
from threadlake.plans.inputs import Inputs

STORY_MEASURES = ("score", "comment_count")
COMMENT_MEASURES = ("word_count", "quality_score")


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 linked domains by story count."""
    return get_most_linked_domains(Inputs(spark, data_dir).stories())


def top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 stories by score."""
    return exploration.get_top_stories(Inputs(spark, data_dir).story_features())


def active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 authors by number of cleaned comments."""
    return exploration.get_most_active_authors(Inputs(spark, data_dir).comments())


def high_quality_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comments with a quality score above 0.9."""
    return exploration.filter_high_quality_comments(
        Inputs(spark, data_dir).comment_features()
    )


def describe_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for story scores and comment counts."""
    return exploration.describe(
        Inputs(spark, data_dir).story_features(), *STORY_MEASURES
    )


def describe_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for comment word counts and quality scores."""
    return exploration.describe(
        Inputs(spark, data_dir).comment_features(), *COMMENT_MEASURES
    )


def quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of comment quality scores with 20 equal-width bins."""
    return exploration.compute_quality_histogram(
        Inputs(spark, data_dir).comment_features()
    )


def quality_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve of quality scores to overlay on the histogram."""
    return exploration.estimate_quality_density(
        Inputs(spark, data_dir).comment_features()
    )


def stories_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story with its thread's comment count, mean comment length and mean quality."""
    inputs = Inputs(spark, data_dir)
    comments = threaded_comment_features(inputs.bronze)
    return exploration.with_thread_stats(inputs.story_features(), comments)


def top_stories_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query SQL views for the comment count and mean quality of the top 10 titles by score."""
    inputs = Inputs(spark, data_dir)
    return exploration.get_top_titles(
        inputs.story_features(), threaded_comment_features(inputs.bronze)
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct comment authors per day and overall."""
    return estimates.estimate_daily_authors(Inputs(spark, data_dir).comments())


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the story and comment measures."""
    inputs = Inputs(spark, data_dir)
    story_percentiles = estimates.estimate_percentiles(
        inputs.story_features(), *STORY_MEASURES
    )
    comment_percentiles = estimates.estimate_percentiles(
        inputs.comment_features(), *COMMENT_MEASURES
    )
    return story_percentiles.unionByName(comment_percentiles)
