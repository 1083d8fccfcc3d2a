"""Test multi-layer jobs: pipeline cycles, failed rebuilds and incremental gold refreshes."""

import pytest
from pyspark.errors import AnalysisException

from tests import samples
from tests.compare import collect_sorted_rows
from tests.samples import at_minute
from tests.test_streams import crash_before_commit, produce_records
from threadlake.jobs.end_to_end import rebuild_layers, run_pipeline_cycle
from threadlake.jobs.gold import TextProcessors, gold_contents, plan_gold_rebuild
from threadlake.jobs.rebuilding import execute_rebuild
from threadlake.jobs.silver import rebuild_features, rebuild_silver
from threadlake.jobs.sql import execute_sql
from threadlake.plans.inputs import Inputs
from threadlake.sources.lake import Lake, create_scratch_lake
from threadlake.sources.layers import StorageConfig
from threadlake.streaming.current import start_incremental_refresh
from threadlake.streaming.running import await_streams


@pytest.fixture(scope="module")
def tools(spark, awkward_dir):
    return Inputs(spark, awkward_dir).tools()


def ingest_batch(lake, batch_no, **items_by_topic):
    for topic, items in items_by_topic.items():
        df = samples.make_raw_df(
            topic, [{"ingested_at": at_minute(batch_no)} | item for item in items]
        )
        lake.bronze.by_topic[topic].append_batch(batch_no, lambda df=df: df)


def test_orc_pipeline_cycle_appends_to_history_and_is_idempotent(
    spark, tmp_path, tools
):
    lake = Lake(spark, str(tmp_path), StorageConfig("orc"))
    # A topic record supersedes a historical row, even if that row has a later ingestion time.
    historical_comment = {"id": 2, "text_raw": "bad", "ingested_at": at_minute(10**9)}
    ingest_batch(
        lake, 0, stories=[{"id": 1, "score": 5}], comments=[historical_comment]
    )
    produce_records(lake.topics, "stories", [{"id": 1, "score": 7}, b"unreadable"])
    produce_records(lake.topics, "comments", [{"id": 2, "text": "good Acme"}])
    expected = [
        ("bronze", "comments", 2, 1),
        ("bronze", "stories", 3, 1),
        ("gold", "comments_sentiment", 1, 1),
        ("gold", "entities", 1, 1),
        ("gold", "keywords", 2, 2),
        ("gold", "sentiment_by_domain", 0, 0),
        ("silver", "comments", 1, 9),
        ("silver", "stories", 1, 7),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                run_pipeline_cycle(
                    lake.topics, lake.bronze, lake.silver, lake.gold, tools
                )
            )
            == expected
        )
    assert collect_sorted_rows(lake.bronze.stories.as_of(0).select("score")) == [(5,)]
    data_files = set(tmp_path.rglob("part-*")) - set(tmp_path.glob("topics/**/*"))
    assert {path.suffix for path in data_files} == {".orc"}
    statement = (
        "SELECT sentiment_result FROM comments JOIN comments_sentiment USING (id)"
    )
    assert collect_sorted_rows(execute_sql(lake.silver, lake.gold, statement)) == [
        ("pos",)
    ]


@pytest.mark.parametrize("rebuild", [rebuild_silver, rebuild_features])
def test_rebuild_fails_before_writing_when_bronze_table_is_missing(
    spark, tmp_path, rebuild
):
    lake = Lake(spark, str(tmp_path))
    ingest_batch(lake, 0, stories=[{"id": 1}])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        rebuild(lake.bronze, lake.silver)
    assert not (tmp_path / "silver").exists()


def test_incremental_gold_matches_full_rebuild_after_each_batch(spark, tmp_path, tools):
    lake = Lake(spark, str(tmp_path), StorageConfig(mergeable=True, ids_per_block=8))
    labelled_ids = set()

    def label_and_track_ids(comments_df):
        labelled_ids.update(row.id for row in comments_df.collect())
        return tools.label(comments_df)

    def make_replies(parent, text, ids):
        return [{"id": id_, "parent": parent, "text_raw": text} for id_ in ids]

    def refresh_and_verify():
        labelled_ids.clear()
        spy_processors = TextProcessors(label_and_track_ids, tools.find, tools.rules)
        await_streams(
            start_incremental_refresh(
                lake.bronze, lake.silver, lake.gold, spy_processors
            )
        )
        rebuilt_gold = create_scratch_lake(spark).gold
        execute_rebuild(plan_gold_rebuild(lake.silver, rebuilt_gold, tools))
        assert collect_sorted_rows(gold_contents(lake.gold)) == collect_sorted_rows(
            gold_contents(rebuilt_gold)
        )
        return collect_sorted_rows(
            lake.gold.sentiment_by_domain.read().select("domain", "comment_count")
        )

    initial_comments = make_replies(1, "good Acme oxen", range(10, 15)) + make_replies(
        2, "bad", range(20, 26)
    )
    ingest_batch(
        lake,
        0,
        stories=[{"id": 1, "url": "http://a.example"}],
        comments=initial_comments,
    )
    rebuild_layers(lake.bronze, lake.silver, lake.gold, tools)
    assert refresh_and_verify() == [("a.example", 5)]

    updates = [{"id": 10, "deleted": True}, *make_replies(2, "fine Port Acme", [20])]
    ingest_batch(
        lake, 1, stories=[{"id": 2, "url": "http://b.example"}], comments=updates
    )
    assert refresh_and_verify() == [("b.example", 6)] and labelled_ids == {20}

    crash_before_commit(lake.gold.comments_sentiment)
    ingest_batch(lake, 2, comments=make_replies(1, "awful", [21]))
    assert refresh_and_verify() == [("a.example", 5), ("b.example", 5)]


def test_incremental_gold_scans_edge_case_batch_at_most_twice_per_topic(
    spark, tmp_path, tools
):
    lake = Lake(spark, str(tmp_path), StorageConfig(mergeable=True, ids_per_block=8))
    duplicate = {"id": 2, "text_raw": "good Acme", "src_offset": 0}
    comments = [
        duplicate,
        duplicate,
        {"text_raw": "bad"},
        {"id": 3},
        {"id": 20, "text_raw": ""},
    ]
    stories = [{"id": 1}, {"url": "http://a.example"}]
    ingest_batch(lake, 0, stories=stories, comments=comments)
    (report,) = await_streams(
        start_incremental_refresh(lake.bronze, lake.silver, lake.gold, tools)
    )
    assert collect_sorted_rows(
        gold_contents(lake.gold).select("table_name", "item", "total")
    ) == [
        ("comments_sentiment", "pos", 1),
        ("entities", "Acme", 1),
        ("keywords", "acme", 1),
        ("keywords", "good", 1),
    ]
    # Spark's input row metric counts a micro-batch's rows again on every scan.
    assert report.input_rows <= 2 * 2 * len(stories + comments)
