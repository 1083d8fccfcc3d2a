"""Queries that build the batch gold tables, plus additional sentiment and entity reports."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.jobs import gold as jobs
from threadlake.jobs.end_to_end import (
    rebuild_layers,
    refresh_domain_report,
    run_pipeline_cycle,
)
from threadlake.jobs.silver import merge_items, rebuild_silver
from threadlake.jobs.sql import DOMAIN_SENTIMENT_SQL, execute_sql
from threadlake.operators import entities, sentiment, windows
from threadlake.operators.domains import (
    TOP_DOMAINS_LIMIT,
    MIN_COMMENTS,
    get_top_domain_sentiment,
)
from threadlake.operators.items import parse_items
from threadlake.operators.keywords import get_top_keywords
from threadlake.plans.inputs import MERGEABLE_STORAGE, Inputs
from threadlake.schemas import COMMENTS
from threadlake.sources.lake import create_scratch_lake
from threadlake.sources.layers import StorageConfig


def topics_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topics through all three layers and return the stored domain sentiment report."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    labeller = inputs.labeller()
    return refresh_domain_report(
        inputs.topics, lake.bronze, lake.silver, lake.gold, labeller
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four batch gold tables from silver and return a row count and total for each."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    rebuild_silver(inputs.bronze, lake.silver)
    return jobs.run_enrichment(lake.silver, lake.gold, inputs.tools())


def update_all_layers(
    spark: SparkSession, data_dir: str, file_format: str = "orc"
) -> DataFrame:
    """Load raw history as `file_format`, run the next cycle and return stats for all 8 tables."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark, StorageConfig(file_format))
    for topic, table in lake.bronze.by_topic.items():
        table.load(inputs.bronze.by_topic[topic].read())
    return run_pipeline_cycle(
        inputs.topics, lake.bronze, lake.silver, lake.gold, inputs.tools()
    )


def gold_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then query the sentiment of the most commented domains with SQL."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    rebuild_layers(inputs.bronze, lake.silver, lake.gold, inputs.tools())
    params = {"min_comments": MIN_COMMENTS, "places": TOP_DOMAINS_LIMIT}
    return execute_sql(lake.silver, lake.gold, DOMAIN_SENTIMENT_SQL, **params)


def gold_comments_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every cleaned comment with its lexicon label: 'pos', 'neg' or 'neutral'."""
    labelled_comments = Inputs(spark, data_dir).labelled_comments()
    return create_scratch_lake(spark).gold.comments_sentiment.replace(labelled_comments)


def gold_sentiment_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentiment of direct replies for the top 20 domains by reply count."""
    inputs = Inputs(spark, data_dir)
    report = get_top_domain_sentiment(inputs.labelled_comments(), inputs.stories())
    return create_scratch_lake(spark).gold.sentiment_by_domain.replace(report)


def gold_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mention counts for the gazetteer entities."""
    inputs = Inputs(spark, data_dir)
    counts = inputs.analyse(entities.count_mentions, inputs.gazetteer())
    return create_scratch_lake(spark).gold.entities.replace(counts)


def gold_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 50 most frequent keywords."""
    inputs = Inputs(spark, data_dir)
    top_keywords = get_top_keywords(inputs.comments(), inputs.keyword_rules())
    return create_scratch_lake(spark).gold.keywords.replace(top_keywords)


def refresh_gold_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the comment topic into silver, update stored entity counts and return the changes."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark, MERGEABLE_STORAGE)
    gazetteer = inputs.gazetteer()
    comments = inputs.comments_stored_in(lake).read()
    lake.gold.entities.replace(entities.count_mentions(comments, gazetteer))
    incoming_comments = parse_items(inputs.topics.read(), COMMENTS)
    change_feed = merge_items(
        lake.silver, COMMENTS, incoming_comments, "from_topic", arrival="sent_at"
    )
    return jobs.refresh_entities(lake.gold, change_feed, gazetteer, "from_topic")


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per sentiment label."""
    return sentiment.count_labels(Inputs(spark, data_dir).labelled_comments())


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment for each author with at least three comments."""
    return sentiment.aggregate_author_sentiment(
        Inputs(spark, data_dir).labelled_comments()
    )


def authors_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by positive comment ratio, including ties."""
    return sentiment.get_most_positive_authors(author_sentiment(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most mentioned organisations, products and people."""
    inputs = Inputs(spark, data_dir)
    return entities.get_top_entities(
        inputs.analyse(entities.count_mentions, inputs.gazetteer())
    )


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment sentiment for each entity mentioned in at least five comments."""
    inputs = Inputs(spark, data_dir)
    return entities.aggregate_entity_sentiment(
        inputs.labelled_comments(), inputs.gazetteer()
    )


def sentiment_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five-minute sentiment windows for the full history, including late comments."""
    sentiment_counts = windows.sentiment_windows(
        Inputs(spark, data_dir).labelled_comments()
    )
    return create_scratch_lake(spark).gold.sentiment_windows.replace(sentiment_counts)


def keyword_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent keywords per sliding window over the full history."""
    inputs = Inputs(spark, data_dir)
    counts = inputs.analyse(windows.keyword_windows, inputs.keyword_rules())
    return windows.get_top_keywords_per_window(counts)
