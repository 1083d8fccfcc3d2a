"""Tests for the join helpers shared by the corpus operators."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.llm.rows import count_row_occurrences
from threadlake.llm.frames import salted_join


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in half its rows, and a lookup table missing some of its keys."""
    key = when(col("id") % 2 == 0, 0).when(col("id") > 9, col("id"))
    skewed_df = spark.range(8000).withColumns({"key": key, "lane": lit("extra")})
    return skewed_df, spark.range(7000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(no_broadcast, skewed, how):
    skewed_df, lookup_df = skewed
    joined_df = salted_join(
        skewed_df, lookup_df, skewed_df.groupBy("key").count(), "id", how
    )
    assert count_row_occurrences(joined_df) == count_row_occurrences(
        skewed_df.join(lookup_df, "key", how)
    )
    empty_df = skewed_df.limit(0)
    assert not salted_join(
        empty_df, lookup_df, empty_df.groupBy("key").count(), "id", how
    ).collect()


def test_salted_join_spreads_hot_key_across_partitions(no_broadcast, setting, skewed):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    skewed_df, lookup_df = skewed
    joined_df = salted_join(
        skewed_df, lookup_df, skewed_df.groupBy("key").count(), "id"
    )
    partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()
