"""Test that approximate aggregations stay within their error bounds."""

import math
import re

from pyspark.sql.functions import col, concat, floor, lit, sqrt, translate, when

from tests import samples
from tests.compare import fetch_sql_rows
from threadlake import schemas
from threadlake.operators import estimates
from threadlake.operators.keywords import KeywordRules
from threadlake.plans.catalog import load_sql_definition
from threadlake.plans.exploration.queries import (
    approx_distinct_authors,
    approx_quantiles,
)
from threadlake.plans.text.queries import approx_top_keywords


def assert_top_keywords(approx_df, exact_counts):
    tolerance = math.ceil(0.0002 * sum(exact_counts.values()))
    approx_counts = dict(approx_df.collect())
    assert len(approx_counts) == min(50, len(exact_counts))
    assert all(
        n >= 1 and abs(n - exact_counts[word]) <= tolerance
        for word, n in approx_counts.items()
    )
    max_excluded_count = max(
        (n for word, n in exact_counts.items() if word not in approx_counts), default=0
    )
    assert (
        max_excluded_count
        <= min(exact_counts[word] for word in approx_counts) + 2 * tolerance
    )


def check_synthetic_keywords(spark, word_id):
    """Check approximate top keywords on 200,000 one-word comments derived from `word_id`."""
    word = concat(
        lit("word"), translate(word_id.cast("string"), "0123456789", "abcdefghij")
    )
    comments_df = spark.range(200_000).select("id", word.alias("text_clean"))
    rules = KeywordRules(
        samples.frame(schemas.STOP_WORDS, []), samples.frame(schemas.LEMMA_FORMS, [])
    )
    exact_counts = dict(comments_df.groupBy("text_clean").count().collect())
    assert len(exact_counts) > 2 * estimates.TRACKED_KEYWORDS
    approx_df = estimates.frequent_keywords(comments_df, rules)
    assert_top_keywords(approx_df, exact_counts)
    return approx_df


def test_top_keywords(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    exact_counts = {
        word: n
        for word, n, _ in fetch_sql_rows(
            data_dir, load_sql_definition("keyword_counts")
        )
    }
    assert_top_keywords(approx_top_keywords(spark, data_dir), exact_counts)


def test_top_keywords_when_vocabulary_exceeds_sketch_capacity(spark):
    id_ = col("id")
    check_synthetic_keywords(
        spark, when(id_ % 2 == 0, floor(sqrt(id_ / 20))).otherwise(id_)
    )


def test_counts_only_sampled_keywords_without_heavy_hitters(spark, capsys):
    check_synthetic_keywords(spark, col("id")).explain()
    plan_fragments = re.findall(
        r"keys=\[keyword.*partial_count.*\n.*\n.*", capsys.readouterr().out
    )
    assert plan_fragments and all("LeftSemi" in fragment for fragment in plan_fragments)


def test_distinct_authors(spark, test_data, awkward_dir, empty_dir):
    exact_sql = f"""
        SELECT coalesce(posted_at::DATE::VARCHAR, 'all'), count(*), count(DISTINCT author)
        FROM ({load_sql_definition("silver_comments")})
        WHERE posted_at IS NOT NULL
        GROUP BY ROLLUP (posted_at::DATE)"""
    for data_dir in (str(test_data / "sf0.1"), awkward_dir, empty_dir):
        actual = sorted(approx_distinct_authors(spark, data_dir).collect())
        expected = sorted(fetch_sql_rows(data_dir, exact_sql))
        for row, (day, comment_count, author_count) in zip(
            actual, expected, strict=True
        ):
            assert (row.day_label, row.comment_count) == (day, comment_count)
            assert abs(row.approx_authors - author_count) <= 0.05 * author_count


def test_quantiles(spark, test_data, awkward_dir):
    for data_dir in (str(test_data / "sf0.1"), awkward_dir):
        measures_sql = f"""SELECT column_name, list(value) FROM ({load_sql_definition("measure_values")})
            WHERE value IS NOT NULL GROUP BY column_name"""
        values_by_column = dict(fetch_sql_rows(data_dir, measures_sql))
        actual = approx_quantiles(spark, data_dir).collect()
        assert (
            len({(row.column_name, row.percentile_no) for row in actual})
            == len(actual)
            == 12
        )
        for column_name, percentile, count, estimate in actual:
            values = values_by_column[column_name]
            assert count == len(values) and estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (percentile / 100 + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (percentile / 100 - 0.005) * count - 1
            )
