"""Reports on the domains that stories link to."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc

from threadlake.operators.joins import lookup_join
from threadlake.operators.keywords import (
    KeywordRules,
    is_reportable_keyword,
    explode_keywords,
)
from threadlake.operators.ranking import get_top_n_per_group
from threadlake.operators.sentiment import roll_up_sentiment, aggregate_sentiment

MIN_COMMENTS = 5
TOP_DOMAINS_LIMIT = 20


def get_story_domains(stories: DataFrame, id_col: str) -> DataFrame:
    """Return the id (aliased to `id_col`) and `domain` of each story that has a domain."""
    return stories.filter(col("domain") != "").select(col("id").alias(id_col), "domain")


def get_most_linked_domains(stories: DataFrame, limit: int = 5) -> DataFrame:
    """Return the domains with the most stories."""
    counts = (
        get_story_domains(stories, "id")
        .groupBy("domain")
        .agg(count("*").alias("story_count"))
    )
    return counts.orderBy(desc("story_count"), "domain").limit(limit)


def aggregate_domain_sentiment(
    labelled: DataFrame,
    stories: DataFrame,
    story_key: str = "parent",
    min_comments: int = 1,
) -> DataFrame:
    """Aggregate comment sentiment by domain, joining comments to stories on `story_key`.

    Joining on "parent" selects direct replies. Comments are pre-aggregated to one row per story,
    so large threads do not skew the join.
    """
    per_story = aggregate_sentiment(labelled, story_key).join(
        get_story_domains(stories, story_key), story_key
    )
    return roll_up_sentiment(per_story, "domain").filter(
        col("comment_count") >= min_comments
    )


def get_top_domain_sentiment(
    labelled: DataFrame,
    stories: DataFrame,
    min_comments: int = MIN_COMMENTS,
    limit: int = TOP_DOMAINS_LIMIT,
) -> DataFrame:
    """Return direct-reply sentiment for the domains with the most direct replies."""
    return get_top_domains_by_comments(
        aggregate_domain_sentiment(labelled, stories), min_comments, limit
    )


def get_top_domains_by_comments(
    domain_stats: DataFrame,
    min_comments: int = MIN_COMMENTS,
    limit: int = TOP_DOMAINS_LIMIT,
) -> DataFrame:
    """Return the per-domain aggregates with the highest comment counts."""
    eligible = domain_stats.filter(col("comment_count") >= min_comments)
    return eligible.orderBy(desc("comment_count"), "domain").limit(limit)


def get_top_keywords_per_domain(
    comments: DataFrame, stories: DataFrame, rules: KeywordRules, top_n: int = 10
) -> DataFrame:
    """Return the most frequent keywords in direct replies to each domain's stories."""
    replies = lookup_join(comments, get_story_domains(stories, "parent"), "parent")
    counts = (
        explode_keywords(replies, rules, "domain")
        .groupBy("domain", "keyword")
        .agg(count("*").alias("occurrences"))
        .filter(is_reportable_keyword())
    )
    order_by = [desc("occurrences"), asc("keyword")]
    return get_top_n_per_group(counts, ["domain"], order_by, top_n)
