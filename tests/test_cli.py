"""End-to-end CLI tests covering every layer of the lake."""

import pytest
from pyspark.sql.functions import timestamp_seconds

from tests import samples
from tests.compare import collect_sorted_rows
from threadlake.cli import main
from threadlake.jobs.dashboard import Dashboard
from threadlake.jobs.publish import backfill_topic
from threadlake.operators.entities import count_mentions
from threadlake.plans.inputs import Inputs
from threadlake.sources.lake import Lake


def test_commands_build_every_layer(spark, test_data, tmp_path, capsys):
    input_dir = str(test_data / "sf0.01")
    model_dir = str(tmp_path / "models")
    lake = Lake(spark, str(tmp_path))
    bronze = lake.bronze
    silver = lake.silver
    gold = lake.gold

    def run_cli(*command):
        main(["--lake", str(tmp_path), "--inputs", input_dir, *command], spark)
        return capsys.readouterr().out

    run_cli("publish")
    run_cli("ingest")
    assert "distinct_ids" in run_cli("silver", "--mergeable")
    assert "sentiment_by_domain" in run_cli("gold")
    comment_count = silver.comments.read().count()
    assert gold.comments_sentiment.read().count() == comment_count > 0

    inputs = Inputs(spark, input_dir)
    backfill_topic(inputs.bronze, lake.topics, "comments")
    run_cli("ingest")
    run_cli("merge")
    expected_mentions_df = count_mentions(silver.comments.read(), inputs.gazetteer())
    assert silver.comments.read().count() > comment_count
    assert collect_sorted_rows(gold.entities.read()) == collect_sorted_rows(
        expected_mentions_df
    )

    run_cli("train", model_dir)
    run_cli("live", "--models", model_dir)
    assert all(panel.count() for panel in Dashboard(gold).panels().values())
    assert "trending" in run_cli("dashboard")
    assert "dropped_late" in run_cli("audit")

    run_cli("features")
    distinct_id_count = bronze.comments.read().select("id").dropna().distinct().count()
    assert f"|{distinct_id_count}" in run_cli(
        "sql", "SELECT count(*) FROM comment_features"
    )
    assert "|50" in run_cli("sql", "SELECT count(*) FROM keywords")
    assert "story_count" in run_cli("query", "top_domains")


def test_loads_historical_items_and_backfills_topic(spark, tmp_path):
    def run_cli(*command):
        main(["--lake", str(tmp_path), *command], spark)

    versions = [(1, "ann", "60", "new", 20), (1, "ann", "soon", "old", 10)]
    history_df = samples.frame(
        "id int, by string, time string, text string, seen bigint", versions
    )
    history_df.withColumn("seen", timestamp_seconds("seen")).write.orc(
        str(tmp_path / "earlier")
    )
    load_command = [
        "load",
        "comments",
        str(tmp_path / "earlier"),
        "--source",
        "orc",
        "--arrival",
        "seen",
    ]
    for command in (load_command, ["refill", "comments"], ["ingest"]):
        run_cli(*command)
    raw_df = Lake(spark, str(tmp_path)).bronze.comments.read()
    assert collect_sorted_rows(
        raw_df.select("batch_no", "text_raw", "author", "unix_time", "parent")
    ) == [
        (0, "new", "ann", 60, None),
        (0, "old", "ann", None, None),
        (1, "new", "ann", 60, None),
    ]
    with pytest.raises(ValueError, match="fed by a stream"):
        run_cli(*load_command)


def test_dashboard_without_tables_shows_zeros_and_empty_panels(spark, tmp_path):
    panels = Dashboard(Lake(spark, str(tmp_path)).gold).panels()
    assert collect_sorted_rows(panels.pop("headline")) == [(0, 0, 0, 0.0, 0.0)]
    assert not any(panel.count() for panel in panels.values())
