"""Queries for the dashboard panels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit

from threadlake.functions.numbers import percent
from threadlake.operators.entities import get_mention_order
from threadlake.operators.ranking import with_running_total, get_top_n
from threadlake.operators.rows import union_with_label
from threadlake.sources.layers import Gold


class Dashboard:
    """Builds panels from stored gold tables only. A table not yet written gives an empty panel."""

    def __init__(self, gold: Gold):
        self.gold = gold

    def panels(self) -> dict[str, DataFrame]:
        return {
            "headline": self.headline(),
            "ratio_series": self.ratio_series(),
            "domains": self.domains(),
            "entities": self.entities(),
            "entity_types": self.entity_types(),
            "keywords": self.keywords(),
            "trending": self.trending(),
        }

    def headline(self) -> DataFrame:
        """Aggregate all finalized windows into one row of sentiment counts and percentages."""
        count_cols = ("total_comments", "positive_count", "negative_count")
        sum_exprs = (coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
        total, positive, negative = map(col, count_cols)
        pct_exprs = {
            "positive_pct": percent(positive, total, decimals=1),
            "negative_pct": percent(negative, total, decimals=1),
        }
        return (
            self.gold.sentiment_real_time.read_or_empty()
            .agg(*sum_exprs)
            .withColumns(pct_exprs)
        )

    def ratio_series(self) -> DataFrame:
        """Return the positive ratio of each finalized window, numbered chronologically."""
        windows_df = self.gold.sentiment_real_time.read_or_empty()
        window_date = col("window_start").cast("date")
        numbered_df = with_running_total(
            windows_df, "window_start", window_date, lit(1), "place"
        )
        return numbered_df.select("place", "window_start", "positive_ratio").orderBy(
            "place"
        )

    def domains(self, volume_limit: int = 15, positivity_limit: int = 10) -> DataFrame:
        """Return two rankings of the stored domains, by 'volume' and by 'positivity'."""
        report_df = self.gold.sentiment_by_domain.read_or_empty()

        def get_top_domains(metric_col: str, limit: int) -> DataFrame:
            return get_top_n(report_df, [desc(metric_col), asc("domain")], limit)

        return union_with_label(
            "panel",
            {
                "volume": get_top_domains("comment_count", volume_limit),
                "positivity": get_top_domains("positive_pct", positivity_limit),
            },
        )

    def entities(self, limit: int = 30, chart_limit: int = 20) -> DataFrame:
        """Return the most mentioned entities, flagging those shown in the chart."""
        top_df = get_top_n(
            self.gold.entities.read_or_empty(), get_mention_order(), limit
        )
        return top_df.withColumn("in_chart", col("place") <= chart_limit)

    def entity_types(self) -> DataFrame:
        """Return the total mentions per entity type."""
        entities_df = self.gold.entities.read_or_empty()
        return entities_df.groupBy("entity_type").agg(
            F.sum("mentions").alias("mentions")
        )

    def keywords(self, limit: int = 25) -> DataFrame:
        """Return the most frequent keywords, flagging the top 20."""
        sort_order = [desc("occurrences"), asc("keyword")]
        top_df = get_top_n(self.gold.keywords.read_or_empty(), sort_order, limit)
        return top_df.withColumn("in_top_20", col("place") <= 20)

    def trending(self, limit: int = 20) -> DataFrame:
        """Return the latest window's top keywords, filling up to `limit` from earlier windows."""
        sort_order = [desc("window_start"), desc("occurrences"), asc("keyword")]
        return get_top_n(
            self.gold.keywords_real_time.read_newest_hours(limit), sort_order, limit
        )
