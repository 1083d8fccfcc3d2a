"""Scalability tests for large, skewed data: physical plans and hot-key handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from tests import samples
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.samples import at_minute
from tests.test_streams import keyword_rules, reference_keyword_windows
from threadlake.models.tagger import fit_tagger
from threadlake.operators import domains, entities, keywords, windows
from threadlake.operators.gazetteer import Gazetteer
from threadlake.operators.joins import lookup_join
from threadlake.operators.ranking import with_running_total, get_top_n_with_ties
from threadlake.plans import catalog
from threadlake.plans.inputs import Inputs
from threadlake.sources.lake import create_scratch_lake

QUERIES = catalog.discover_queries()


@pytest.fixture
def plan_of(setting, capsys):
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_partial_deduplication_runs_before_single_shuffle(inputs, plan_of):
    post_shuffle, pre_shuffle = plan_of(inputs.comments()).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle)
    assert "regexp_replace" in post_shuffle and "regexp_replace" not in pre_shuffle


def test_top_domains_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["top_domains"](spark, awkward_dir))
    scanned_columns = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert scanned_columns == [
        "id",
        "url",
        "src_partition",
        "src_offset",
        "ingested_at",
    ]
    assert "PushedFilters: [IsNotNull(id)]" in plan and "TakeOrderedAndProject" in plan


def test_snapshot_as_of_prunes_partitions(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["snapshot_as_of"](spark, awkward_dir))
    assert re.search(r"PartitionFilters: \[[^]]*batch_no\S* <= 0", plan)


def test_stored_comments_are_enriched_without_shuffle_or_python_udf(
    spark, inputs, plan_of
):
    comments = inputs.comments_stored_in(create_scratch_lake(spark)).read()
    enriched_df = keywords.with_keywords(
        inputs.labeller()(comments), inputs.keyword_rules()
    )
    plan = plan_of(inputs.gazetteer()(enriched_df))
    assert " Exchange" not in plan and "Python" not in plan


def test_join_based_gazetteer_does_not_rescan_raw_comments(
    inputs, plan_of, no_broadcast
):
    gazetteer = Gazetteer(inputs.language.names.read(), max_inline=0)
    assert "raw_comments" not in plan_of(
        inputs.analyse(entities.count_mentions, gazetteer)
    )


def test_count_mentions_does_not_compute_positions(inputs, plan_of):
    assert "zip_with" not in plan_of(
        entities.count_mentions(inputs.comments(), inputs.gazetteer())
    )


def test_comments_are_aggregated_per_story_before_join(inputs, plan_of, no_broadcast):
    plan = plan_of(
        domains.get_top_domain_sentiment(inputs.labelled_comments(), inputs.stories())
    )
    assert re.search(
        r"Exchange hashpartitioning\(parent.*\n.*HashAggregate.*partial_count", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "author_sentiment",
        "comment_embeddings",
        "comment_entities",
        "comment_sentences",
        "comment_tokens",
        "entity_sentiment",
        "high_quality_comments",
        "keyword_counts",
        "keyword_windows_backfill",
        "keywords_by_domain",
        "learned_entities",
        "quality_histogram",
        "top_entities",
        "unlisted_names",
    ],
)
def test_query_cleans_text_once_and_avoids_cross_joins(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert plan.count("&quot;") == 1
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_low_volume_hours_are_backfilled_without_shuffling_keywords(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["keyword_windows_backfill"](spark, awkward_dir))
    assert plan.count("Exchange") == 3 and not re.search("Exchange.*keyword", plan)


@pytest.mark.parametrize(
    "burst, max_inline, ways", [(0, 100, 1), (40, 100, 2), (400, 100, 1), (40, 0, 1)]
)
def test_windows_match_reference_for_low_and_high_volume_hours(
    plan_of, monkeypatch, burst, max_inline, ways
):
    monkeypatch.setattr("threadlake.operators.windows.SMALL_HOUR_COMMENTS", 10)
    # Synthetic data: steady traffic, a burst whose windows span two hours, and edge-case rows.
    rows = [
        (minute, "the oxen runs", at_minute(minute)) for minute in range(0, 2_000, 13)
    ]
    rows += [(5_000 + i, "ox ox news", at_minute(61)) for i in range(burst)]
    rows += [
        (0, "again", at_minute(0)),
        (None, "no id", at_minute(59)),
        (1, "no time", None),
    ]
    rows += [(2, None, at_minute(60)), (3, "", at_minute(3_000))]
    comments = samples.frame(
        "id bigint, text_clean string, posted_at timestamp_ntz", rows
    )
    rules = keyword_rules(max_inline=max_inline)
    counts = windows.keyword_windows(comments, rules)
    plan = plan_of(counts)
    assert ("rangepartitioning" in plan) == bool(burst)
    assert len(re.findall(r"Generate .*\[lag#", plan)) == ways
    assert collect_sorted_rows(counts) == reference_keyword_windows(comments, rules)
    assert windows.keyword_windows(comments.limit(0), rules).isEmpty()


@pytest.mark.parametrize("text_count", [500, 1_000])
def test_tagger_partitions_scale_with_text_count(
    spark, inputs, plan_of, monkeypatch, text_count
):
    monkeypatch.setattr("threadlake.models.tagger.TEXTS_PER_TASK", 100)
    tagger = fit_tagger(inputs.language.tagged.read())
    comments = spark.range(text_count).selectExpr(
        "id", "'I met Ada Quill.' AS text_clean"
    )
    sentences = comments.selectExpr(
        "id AS sentence_id", "split(text_clean, ' ') AS tokens"
    )
    for tagged_df in (tagger(comments), tagger.tag(sentences)):
        partition_counts = re.findall(
            r"Exchange hashpartitioning\(\w*id#\w+, (.*?)\)", plan_of(tagged_df)
        )
        assert set(partition_counts) == {str(text_count // 100)}


def test_count_mentions_reuses_tagger_partitioning(spark, inputs, plan_of, monkeypatch):
    monkeypatch.setattr("threadlake.models.tagger.TEXTS_PER_TASK", 100)
    comments = spark.range(1_000).selectExpr("id", "'I met Ada Quill.' AS text_clean")
    counts = entities.count_mentions(
        comments, fit_tagger(inputs.language.tagged.read())
    )
    assert set(
        re.findall(r"Exchange hashpartitioning\(id#\w+, (.*?)\)", plan_of(counts))
    ) == {"10"}
    assert collect_sorted_rows(counts) == [("Ada Quill", "PERSON", 1_000)]


def test_tagger_partitions_scale_with_text_length(spark, inputs, plan_of):
    tagger = fit_tagger(inputs.language.tagged.read())
    comments = spark.range(100).selectExpr(
        "id", "rtrim(repeat('Ada ', 25000)) AS text_clean"
    )
    sentences = comments.selectExpr(
        "id AS sentence_id", "split(text_clean, ' ') AS tokens"
    )
    for tagged_df in (tagger(comments), tagger.tag(sentences)):
        partition_counts = re.findall(
            r"Exchange hashpartitioning\(\w*id#\w+, (.*?)\)", plan_of(tagged_df)
        )
        assert set(partition_counts) == {"10"}


def test_count_mentions_with_tagger_uses_shuffled_hash_join(inputs, plan_of):
    counts = entities.count_mentions(
        inputs.comments(), fit_tagger(inputs.language.tagged.read())
    )
    joins = re.findall(r"(\w+Join) \[id#.*(Build\w+)", plan_of(counts))
    assert joins == [("ShuffledHashJoin", "BuildLeft")]


def test_lookup_join_uses_requested_task_count_in_every_shuffle(
    spark, plan_of, no_broadcast
):
    skewed_df = spark.range(6_000).selectExpr(
        "id", "IF(id % 10 = 0, nullif(id % 30, 0), 1) AS key"
    )
    lookup_df = spark.range(15).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, "key", "left", tasks=24)
    plan = plan_of(joined_df)
    assert set(re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)) == {"24"}
    assert set(re.findall(r"(\d+)\) AS lane", plan)) == {"24"}
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, setting, no_broadcast, how
):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    skewed_df = spark.range(30_000).selectExpr(
        "id", "array(1, NULL, id)[id % 3] AS key"
    )
    lookup_df = spark.range(1, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 7


@pytest.mark.parametrize(
    "name", ["uncollected_kids", "keywords_by_domain", "thread_summary"]
)
def test_results_do_not_depend_on_broadcasts(spark, awkward_dir, no_broadcast, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir),
        awkward_dir,
        catalog.load_sql_definition(name),
    )


def test_top_n_includes_all_ties(spark):
    df = spark.range(5_000).selectExpr(
        "id", "IF(id < 7, 9, 1) AS major", "id % 3 AS minor"
    )
    rank = F.rank().over(Window.orderBy(desc("major"), desc("minor")))
    expected = collect_sorted_rows(df.withColumn("rank", rank).filter("rank <= 20"))
    assert len(expected) > 1_000
    assert (
        collect_sorted_rows(get_top_n_with_ties(df, ["major", "minor"], 20, "rank"))
        == expected
    )


def test_running_totals_carry_across_blocks(spark):
    id_ = col("id")
    totals = with_running_total(spark.range(1_000), "id", floor(id_ / 64), id_, "total")
    assert collect_sorted_rows(totals) == [(n, n * (n + 1) // 2) for n in range(1_000)]
