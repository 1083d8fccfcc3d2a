"""Table storage tests: versioning, idempotent batch writes, merges and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests import samples
from tests.compare import collect_sorted_rows
from threadlake import schemas
from threadlake.jobs.gold import refresh_entities
from threadlake.jobs.silver import merge_items
from threadlake.operators.cleaning import clean_comments
from threadlake.operators.entities import count_mentions
from threadlake.operators.gazetteer import Gazetteer
from threadlake.sources.layers import Gold, Silver, StorageConfig
from threadlake.sources.scratch import materialize, get_shared_folder, workspace
from threadlake.sources.tables import BatchTable, Table
from threadlake.sources.versions import (
    MAX_FILES_PER_BLOCK,
    FollowedTable,
    MergeableTable,
    VersionedTable,
)

FAR, FARTHER = 101, 100 * 2**30 + 1


def data_files(table, pattern="**"):
    return set(Path(table.path).glob(f"{pattern}/*.parquet"))


def shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def comments(texts_by_id):
    return samples.make_raw_df(
        "comments", [{"id": id_, "text_raw": text} for id_, text in texts_by_id.items()]
    )


@pytest.fixture
def silver(spark, tmp_path):
    layer = Silver(
        spark, str(tmp_path), StorageConfig(mergeable=True, ids_per_block=100)
    )
    initial_texts = {
        1: "Acme",
        2: "Acme and Ada Quill",
        FAR: "Port Acme",
        FARTHER: "Acme",
    }
    layer.comments.replace(clean_comments(comments(initial_texts)))
    # The block size is persisted with the table, so ids_per_block can be omitted here.
    return Silver(spark, str(tmp_path), StorageConfig(mergeable=True))


def test_missing_table_reads_as_empty_but_corrupt_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path), "counts", schemas.KEYWORD_COUNTS)
    assert table.read_or_empty().dtypes == [
        ("keyword", "string"),
        ("occurrences", "bigint"),
    ]
    assert table.read_or_empty().collect() == []
    Path(table.path).write_text("made up for the test: not Parquet")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        table.read_or_empty().collect()


def test_batch_table_supports_idempotent_appends_and_time_travel(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "log", "id bigint, batch_no bigint")
    table.append_batch(0, lambda: spark.range(2))
    initial_files = data_files(table)
    table.append_batch(0, lambda: spark.range(2))
    table.append_batch(1, lambda: spark.range(0))
    assert data_files(table) == initial_files and table.location.names() == [
        "batch_no=0"
    ]
    table.append_batch(2, lambda: spark.range(5, 6))
    assert collect_sorted_rows(table.as_of(1)) == [(0, 0), (1, 0)]
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0), (5, 2)]
    assert table.next_batch_no() == 3


def test_failed_batch_leaves_no_partial_data(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "log", "id bigint, batch_no bigint")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append_batch(
            0, lambda: spark.range(9).coalesce(1).selectExpr("1 div (8 - id) id")
        )
    assert table.next_batch_no() == 0 and table.read_or_empty().collect() == []


@pytest.mark.parametrize("layout", [VersionedTable, FollowedTable, MergeableTable])
def test_snapshot_stays_readable_after_failed_and_successful_replace(
    spark, tmp_path, layout
):
    table = layout(spark, str(tmp_path), "numbers", "id bigint", "orc")
    snapshot_df = table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(9).selectExpr("1 div (8 - id) id"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(
        table.replace(table.read().selectExpr("id + 5 AS id"))
    ) == [(5,), (6,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    previous_writer, table = (
        VersionedTable(spark, str(tmp_path), "numbers", "id bigint") for _ in "12"
    )
    for writer in (previous_writer, *[table] * 5):
        writer.start_empty()
    assert table.location.partition_numbers("version") == [0, 3, 4, 5]


def test_merge_rewrites_only_affected_blocks_and_can_empty_a_block(silver):
    unaffected_files = data_files(silver.comments, f"*/id_block={2**30}")
    changes = comments({1: "edited", 3: "new", 4: None, FAR: "<p>"})
    change_feed = merge_items(silver, "comments", changes, "first")
    expected_actions = [(1, "updated"), (3, "inserted"), (FAR, "removed")]
    expected_rows = [
        (1, "edited"),
        (2, "Acme and Ada Quill"),
        (3, "new"),
        (FARTHER, "Acme"),
    ]
    assert (
        collect_sorted_rows(change_feed.select("id", "merge_action"))
        == expected_actions
    )
    assert (
        collect_sorted_rows(silver.comments.read().select("id", "text_clean"))
        == expected_rows
    )
    assert (
        unaffected_files
        and data_files(silver.comments, f"*/id_block={2**30}") == unaffected_files
    )

    replayed_feed = merge_items(silver, "comments", changes, "first")
    assert (
        collect_sorted_rows(replayed_feed.select("id", "merge_action"))
        == expected_actions
    )
    merge_items(silver, "comments", changes, "second")
    assert (
        collect_sorted_rows(silver.comments.read().select("id", "text_clean"))
        == expected_rows
    )


def test_merge_does_not_shuffle_unchanged_text(spark, silver, no_broadcast):
    # Use hash digests as synthetic text because they compress poorly with any codec.
    text_expr = (
        "array_join(transform(sequence(1, 30), n -> sha2(id || ':' || n, 256)), ' ')"
    )
    long_texts = spark.range(500).selectExpr("id", f"{text_expr} AS text_clean")
    table = silver.comments
    table.replace(table.no_rows().unionByName(long_texts, allowMissingColumns=True))
    stored_bytes = sum(path.stat().st_size for path in data_files(table))
    initial_shuffle_files = shuffle_files(spark)
    merge_items(
        silver, "comments", comments(dict.fromkeys(range(0, 501, 100), "new")), "merge"
    )
    assert (
        sum(
            path.stat().st_size for path in shuffle_files(spark) - initial_shuffle_files
        )
        < stored_bytes / 10
    )
    assert (
        table.read().count() == 501
        and table.read().filter("text_clean = 'new'").count() == 6
    )


def test_merge_is_correct_when_ids_exceed_broadcast_limit(
    silver, no_broadcast, monkeypatch
):
    monkeypatch.setattr("threadlake.operators.joins.MAX_BROADCAST_IDS", 0)
    merge_items(
        silver, "comments", comments({1: "edited", 3: "new", FAR: None}), "merge"
    )
    expected_rows = [
        (1, "edited"),
        (2, "Acme and Ada Quill"),
        (3, "new"),
        (FARTHER, "Acme"),
    ]
    assert (
        collect_sorted_rows(silver.comments.read().select("id", "text_clean"))
        == expected_rows
    )


def test_replace_blocks_compacts_small_files(spark, tmp_path):
    table = MergeableTable(
        spark, str(tmp_path), "numbers", "id bigint", ids_per_block=100
    )
    table.prepare_merge()
    table.replace_blocks(
        {0}, spark.range(0, 100, numPartitions=MAX_FILES_PER_BLOCK + 1)
    )
    assert len(data_files(table)) == 1 and table.read().count() == 100


def test_compaction_threshold_counts_new_and_existing_files(spark, tmp_path):
    table = MergeableTable(
        spark, str(tmp_path), "numbers", "id bigint", ids_per_block=100
    )
    table.replace(spark.range(90, 110))
    inserted_df = spark.range(0, 40, numPartitions=MAX_FILES_PER_BLOCK)
    table.replace_blocks({0}, table.read_blocks({0}).union(inserted_df), inserted_df)
    assert len(data_files(table, "*/id_block=0")) == 1 and table.read().count() == 60

    table.replace_blocks({0, 1}, table.read_blocks({1}), table.no_rows())
    assert collect_sorted_rows(table.read()) == [(id_,) for id_ in range(100, 110)]


def test_merge_into_non_mergeable_table_raises(spark, tmp_path):
    Silver(spark, str(tmp_path)).comments.replace(clean_comments(comments({1: "text"})))
    for mergeable in (False, True):
        silver = Silver(spark, str(tmp_path), StorageConfig(mergeable=mergeable))
        with pytest.raises(ValueError, match="mergeable"):
            merge_items(silver, "comments", comments({}), "merge")


def test_entity_counts_reflect_merges_without_double_counting(spark, silver, tmp_path):
    gold = Gold(spark, str(tmp_path))
    gazetteer = Gazetteer(samples.frame(schemas.ENTITY_NAMES, samples.ENTITY_NAMES))
    gold.entities.replace(count_mentions(silver.comments.read(), gazetteer))
    changes = comments({2: "Acme Labs", 3: "Acme, Acme", FAR: None})
    for merge_name in ("first", "first", "second"):
        change_feed = merge_items(silver, "comments", changes, merge_name)
        refresh_entities(gold, change_feed, gazetteer, merge_name)
        assert collect_sorted_rows(gold.entities.read()) == [
            ("Acme", "ORG", 4),
            ("Acme Labs", "ORG", 1),
        ]


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_workspace_deletes_files_on_exit(spark):
    with workspace(spark) as materialize_temp:
        path = Path(
            materialize_temp(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert path.exists()
    assert not path.exists()


def test_local_mode_falls_back_to_temp_folder_without_modifying_session():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    ).is_dir()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
