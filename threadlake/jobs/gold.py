"""Batch jobs that build gold tables from silver."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from threadlake.jobs.rebuilding import (
    RebuildPlan,
    execute_rebuild,
    compute_control_totals,
)
from threadlake.operators.domains import get_top_domain_sentiment
from threadlake.operators.entities import (
    EntityFinder,
    count_mentions,
    compute_mention_changes,
)
from threadlake.operators.keywords import KeywordRules, get_top_keywords
from threadlake.operators.rows import union_with_label
from threadlake.operators.sentiment import POSITIVE, Labeller, count_labels
from threadlake.schemas import ENTITY_COUNT_CHANGES
from threadlake.sources.layers import Gold, Silver

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class TextProcessors:
    """The sentiment labeller, entity finder and keyword rules applied to comments."""

    label: Labeller
    find: EntityFinder
    rules: KeywordRules


def rebuild_sentiment(
    comments_df: DataFrame, stories_df: DataFrame, gold: Gold, labeller: Labeller
) -> DataFrame:
    """Overwrite the labelled comments, then rebuild and return the domain sentiment report."""
    labelled_df = gold.comments_sentiment.replace(labeller(comments_df))
    return gold.sentiment_by_domain.replace(
        get_top_domain_sentiment(labelled_df, stories_df)
    )


def plan_gold_rebuild(
    silver: Silver, gold: Gold, processors: TextProcessors
) -> RebuildPlan:
    """Return the rebuild plan for labelled comments, domain sentiment, entities and keywords."""
    stories = silver.stories
    comments = silver.comments
    labelled_comments = gold.comments_sentiment
    return {
        labelled_comments: lambda: processors.label(comments.read()),
        gold.sentiment_by_domain: lambda: get_top_domain_sentiment(
            labelled_comments.read(), stories.read()
        ),
        gold.entities: lambda: count_mentions(comments.read(), processors.find),
        gold.keywords: lambda: get_top_keywords(comments.read(), processors.rules),
    }


def run_enrichment(silver: Silver, gold: Gold, processors: TextProcessors) -> DataFrame:
    """Rebuild the four gold tables, print a preview of each, and return their metrics."""
    plan = plan_gold_rebuild(silver, gold, processors)
    execute_rebuild(plan)
    for table in plan:
        table.preview(PREVIEW_ROWS)
    return gold_metrics(gold)


def gold_metrics(gold: Gold) -> DataFrame:
    """Return row counts and control totals (positive labels or summed counts) per gold table."""
    total_exprs = {
        gold.comments_sentiment: count_if(col("sentiment_result") == POSITIVE),
        gold.entities: F.sum("mentions"),
        gold.keywords: F.sum("occurrences"),
        gold.sentiment_by_domain: F.sum("comment_count"),
    }
    return compute_control_totals(
        {table.name: (table.read(), expr) for table, expr in total_exprs.items()}
    )


def gold_contents(gold: Gold) -> DataFrame:
    """Union the four gold tables, listing each label, entity, keyword and domain with a `total`."""
    entities = gold.entities
    keywords = gold.keywords
    domains = gold.sentiment_by_domain
    labelled_comments = gold.comments_sentiment
    dfs_by_table = {
        entities.name: entities.read().toDF("item", "entity_type", "total"),
        keywords.name: keywords.read().toDF("item", "total"),
        domains.name: domains.read().toDF("item", "total", *domains.columns[2:]),
        labelled_comments.name: count_labels(labelled_comments.read()).toDF(
            "item", "total"
        ),
    }
    return union_with_label("table_name", dfs_by_table)


def refresh_entities(
    gold: Gold, feed_df: DataFrame, find: EntityFinder, merge_name: str
) -> DataFrame:
    """Update the entity counts from a comment change feed and return the count changes.

    The new counts are first written to a journal under `merge_name`, so retries are idempotent.
    """
    journal = gold.entities.journal(merge_name, ENTITY_COUNT_CHANGES)
    count_changes_df = journal.write_once(
        lambda: compute_mention_changes(gold.entities.read(), feed_df, find)
    )
    counts_df = count_changes_df.withColumnRenamed("mentions_after", "mentions")
    gold.entities.replace(counts_df.filter(col("mentions") > 0))
    return count_changes_df
