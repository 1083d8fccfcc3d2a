"""Queries that build a gold table and then read a dashboard panel from it."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.jobs.dashboard import Dashboard
from threadlake.operators.domains import get_top_domain_sentiment
from threadlake.operators.entities import count_mentions
from threadlake.operators.keywords import get_top_keywords
from threadlake.plans.inputs import Inputs
from threadlake.sources.lake import create_scratch_lake
from threadlake.streaming.gold import (
    start_complete_keyword_windows,
    start_live_sentiment,
)
from threadlake.streaming.running import await_streams


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs: total, positive and negative comment counts across all closed windows."""
    return _build_sentiment_dashboard(spark, data_dir).headline()


def dashboard_ratio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive ratio of each closed window, numbered chronologically."""
    return _build_sentiment_dashboard(spark, data_dir).ratio_series()


def dashboard_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most commented and the 10 most positive of the stored top domains."""
    inputs = Inputs(spark, data_dir)
    gold = create_scratch_lake(spark).gold
    gold.sentiment_by_domain.replace(
        get_top_domain_sentiment(inputs.labelled_comments(), inputs.stories())
    )
    return Dashboard(gold).domains()


def dashboard_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most mentioned entities, flagging the 20 shown in the chart."""
    return _build_entity_dashboard(spark, data_dir).entities()


def entity_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total mentions per entity type."""
    return _build_entity_dashboard(spark, data_dir).entity_types()


def dashboard_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent keywords, flagging the top 20."""
    inputs = Inputs(spark, data_dir)
    gold = create_scratch_lake(spark).gold
    gold.keywords.replace(get_top_keywords(inputs.comments(), inputs.keyword_rules()))
    return Dashboard(gold).keywords()


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keywords in the latest sliding windows."""
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    comments = inputs.comments_stored_in(lake)
    target = lake.gold.keywords_real_time
    await_streams(
        start_complete_keyword_windows(comments, target, inputs.keyword_rules())
    )
    return Dashboard(lake.gold).trending()


def _build_sentiment_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    inputs = Inputs(spark, data_dir)
    lake = create_scratch_lake(spark)
    await_streams(
        *start_live_sentiment(
            inputs.comments_stored_in(lake), lake.gold, inputs.labeller()
        )
    )
    return Dashboard(lake.gold)


def _build_entity_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    inputs = Inputs(spark, data_dir)
    gold = create_scratch_lake(spark).gold
    gold.entities.replace(inputs.analyse(count_mentions, inputs.gazetteer()))
    return Dashboard(gold)
