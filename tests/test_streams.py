"""Streaming tests: restarts, late data, batch replays and source table rewrites."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad

from tests import samples
from tests.compare import collect_sorted_rows
from tests.samples import at_minute
from threadlake import schemas
from threadlake.functions.times import instant_from_utc, utc_from_instant
from threadlake.jobs.end_to_end import advance_live_sentiment, refresh_domain_report
from threadlake.jobs.silver import merge_items
from threadlake.operators.cleaning import clean_comments
from threadlake.operators.keywords import KeywordRules, explode_keywords
from threadlake.operators.sentiment import LexiconLabeller
from threadlake.operators.windows import reconcile_comment_counts
from threadlake.sources.lake import Lake, create_scratch_lake
from threadlake.sources.layers import StorageConfig
from threadlake.sources.topics import FileTopics
from threadlake.streaming import gold as live
from threadlake.streaming.bronze import start_ingest, start_topic_ingest
from threadlake.streaming.running import await_streams, report, start_foreach_batch
from threadlake.streaming.silver import (
    start_comment_feed,
    start_table_feed,
    start_merging,
    start_story_feed,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture(scope="module")
def label():
    return LexiconLabeller(samples.frame(schemas.SENTIMENT_LEXICON, samples.LEXICON))


def keyword_rules(**options):
    stop_words = samples.frame(schemas.STOP_WORDS, samples.STOP_WORDS)
    return KeywordRules(
        stop_words, samples.frame(schemas.LEMMA_FORMS, samples.LEMMAS), **options
    )


def make_timed_comments(texts_by_minute, parent=1):
    """Build a DataFrame of cleaned comments, using each posting minute as the comment ID."""
    rows = [
        {
            "id": minute,
            "parent": parent,
            "text_clean": text,
            "posted_at": at_minute(minute),
        }
        for minute, text in texts_by_minute.items()
    ]
    return samples.frame(schemas.CLEAN_COMMENTS, rows).coalesce(1)


def reference_keyword_windows(comments, rules):
    """Compute the expected sliding-window keyword counts with Spark's built-in window function."""
    window = F.window(instant_from_utc(col("posted_at")), "10 minutes", "2 minutes")
    counts = (
        explode_keywords(comments, rules, "posted_at")
        .groupBy(window, "keyword")
        .count()
    )
    bounds = (utc_from_instant(col("window")[field]) for field in ("start", "end"))
    return collect_sorted_rows(counts.select(*bounds, "keyword", "count"))


def list_part_files(path):
    return set(Path(path).rglob("part-*"))


def produce_records(topics, topic, values, first_offset=0):
    records = samples.frame(
        schemas.TOPIC_RECORDS, samples.make_topic_records(topic, values, first_offset)
    )
    records.write.mode("append").parquet(topics.log.path)


def crash_before_commit(table):
    """Delete the latest checkpoint commit so the table's stream replays that batch on restart."""
    commits_dir = Path(table.checkpoint.path) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def test_ingest_resumes_without_data_loss_or_duplicates(lake):
    produce_records(lake.topics, "comments", [{"id": 1}, {"id": 1}, b"unreadable"])
    await_streams(*start_ingest(lake.topics, lake.bronze))
    first_batch = collect_sorted_rows(lake.bronze.comments.read())
    crash_before_commit(lake.bronze.comments)
    produce_records(lake.topics, "comments", [{"id": 2}], first_offset=3)
    await_streams(*start_ingest(lake.topics, lake.bronze))
    reports = await_streams(*start_ingest(lake.topics, lake.bronze))

    stored_df = lake.bronze.comments.read().filter("ingested_at IS NOT NULL")
    expected = [(0, 1, 0), (1, 1, 0), (2, None, 0), (3, 2, 1)]
    assert (
        collect_sorted_rows(stored_df.select("src_offset", "id", "batch_no"))
        == expected
    )
    assert collect_sorted_rows(lake.bronze.comments.as_of(0)) == first_batch
    assert lake.bronze.stories.location.names() == []
    assert [
        (stream_report.is_active, stream_report.input_rows) for stream_report in reports
    ] == [(False, 0)] * 2


def test_running_ingest_continues_batch_numbers_of_imported_table(lake):
    lake.bronze.stories.load(
        samples.make_raw_df("stories", [{"id": 1}, {"id": 2, "batch_no": 7}])
    )
    produce_records(lake.topics, "stories", [{"id": 3}])
    query = start_topic_ingest(
        lake.topics, lake.bronze, "stories", every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert report(query).is_active
    finally:
        query.stop()
    assert collect_sorted_rows(lake.bronze.stories.read().select("id", "batch_no")) == [
        (1, 0),
        (2, 7),
        (3, 8),
    ]


def test_stream_failure_stops_other_streams(lake):
    def fail_batch(batch_df, batch_id):
        raise OSError("made up for the test")

    produce_records(lake.topics, "stories", [{"id": 1}])
    healthy_query = start_topic_ingest(
        lake.topics, lake.bronze, "stories", every="1 second"
    )
    records = lake.topics.stream(["stories"], lake.bronze.rejects.progress)
    with pytest.raises(StreamingQueryException):
        await_streams(
            start_foreach_batch(records, lake.bronze.rejects, fail_batch, None),
            healthy_query,
        )
    assert not healthy_query.isActive


def test_comment_feed_keeps_first_valid_record_per_id(lake):
    raw = lake.bronze.comments
    feed = lake.silver.comment_feed
    batches = [
        [
            {"id": 1, "text_raw": "<p>"},
            {"id": 1, "text_raw": "first"},
            {"id": 1, "text_raw": "x"},
        ],
        [{"text_raw": "no id"}],
        [{"id": 1, "text_raw": "edit"}, {"id": 2, "text_raw": "dead", "dead": True}],
        [{"id": 1, "deleted": True}, {"id": 2, "text_raw": "revived"}],
    ]
    for batch_no, items in enumerate(batches):
        raw.append_batch(
            batch_no, lambda items=items: samples.make_raw_df("comments", items)
        )
        await_streams(start_comment_feed(raw, feed))
        crash_before_commit(feed)
    assert collect_sorted_rows(feed.read().select("id", "text_clean")) == [
        (1, "first"),
        (2, "revived"),
    ]


def test_comment_feed_reads_only_id_blocks_in_batch(lake):
    raw = lake.bronze.comments
    feed = lake.silver.comment_feed

    def run_batch(batch_no, ids):
        items = [{"id": id_, "text_raw": f"batch {batch_no}"} for id_ in ids]
        raw.append_batch(batch_no, lambda: samples.make_raw_df("comments", items))
        await_streams(start_comment_feed(raw, feed, ids_per_block=10))

    run_batch(0, [1, 15, 29])
    (middle_block_file,) = Path(feed.progress.path).rglob("id_block=1/part-*")
    middle_block_file.write_text("made up for the test: unreadable")
    run_batch(1, [1, 2, 28])
    expected = [(1, 0), (2, 1), (15, 0), (28, 1), (29, 0)]
    assert collect_sorted_rows(feed.read().select("id", "batch_no")) == expected


@pytest.mark.parametrize("mergeable", [False, True])
def test_table_feed_emits_snapshot_and_appends_but_skips_rewrites(spark, mergeable):
    silver = create_scratch_lake(spark, StorageConfig(mergeable=mergeable)).silver
    table, feed = silver.comments, silver.comment_feed
    table.replace(make_timed_comments({1: "outdated"}))
    table.replace(make_timed_comments({1: "snapshot"}))
    table.append(make_timed_comments({2: "snapshot too"}))
    await_streams(start_table_feed(table, feed))
    table.append(make_timed_comments({3: "appended"}))
    for _ in range(2):
        table.replace(make_timed_comments({1: "rewritten", 3: "rewritten"}))
    table.append(make_timed_comments({4: "last"}))
    if mergeable:
        merge_items(
            silver,
            "comments",
            samples.make_raw_df("comments", [{"id": 1, "text_raw": "x"}]),
            "m",
        )
    await_streams(start_table_feed(table, feed))
    expected = [
        (1, "snapshot", 0),
        (2, "snapshot too", 0),
        (3, "appended", 1),
        (4, "last", 1),
    ]
    assert (
        collect_sorted_rows(feed.read().select("id", "text_clean", "batch_no"))
        == expected
    )
    assert collect_sorted_rows(table.read().select("id")) == [(1,), (3,), (4,)]


def test_table_feed_ignores_merge_into_initial_snapshot(spark):
    silver = create_scratch_lake(spark, StorageConfig(mergeable=True)).silver
    silver.comments.replace(make_timed_comments({1: "one", 2: "two"}))
    await_streams(start_table_feed(silver.comments, silver.comment_feed))
    merge_items(
        silver,
        "comments",
        samples.make_raw_df("comments", [{"id": 1, "text_raw": "x"}]),
        "m",
    )
    await_streams(start_table_feed(silver.comments, silver.comment_feed))
    assert collect_sorted_rows(silver.comment_feed.read().select("text_clean")) == [
        ("one",),
        ("two",),
    ]


def test_streaming_merge_ignores_stale_records(spark):
    lake = create_scratch_lake(spark, StorageConfig(mergeable=True))

    def make_batch(minute, items):
        return samples.make_raw_df(
            "comments", [item | {"ingested_at": at_minute(minute)} for item in items]
        )

    lake.silver.comments.replace(
        clean_comments(make_batch(9, [{"id": 1, "text_raw": "rebuilt"}]))
    )
    newer_df = make_batch(
        9, [{"id": 2, "text_raw": "newer"}, {"id": 3, "deleted": True}]
    )
    older_df = make_batch(1, [{"id": id_, "text_raw": "older"} for id_ in (1, 2, 3, 4)])
    for batch_no, batch_df in enumerate([newer_df, older_df]):
        lake.bronze.comments.append_batch(batch_no, lambda df=batch_df: df)
        await_streams(start_merging(lake.bronze, lake.silver, "comments"))
    stored_df = lake.silver.comments.read().select("id", "text_clean")
    assert collect_sorted_rows(stored_df) == [
        (1, "rebuilt"),
        (2, "newer"),
        (4, "older"),
    ]


def test_stale_records_do_not_rewrite_blocks_when_block_sizes_differ(spark, tmp_path):
    small_block_lake, lake = (
        Lake(spark, str(tmp_path), StorageConfig("parquet", True, n)) for n in (10, 100)
    )
    small_block_lake.silver.comments.start_empty()

    def run_batch(batch_no, minute, texts):
        items = [
            {"id": id_, "text_raw": text, "ingested_at": at_minute(minute)}
            for id_, text in texts
        ]
        lake.bronze.comments.append_batch(
            batch_no, lambda: samples.make_raw_df("comments", items)
        )
        await_streams(start_merging(lake.bronze, lake.silver, "comments"))
        return list_part_files(lake.silver.comments.path)

    initial_files = run_batch(0, 9, [(15, "newer"), (25, None)])
    assert initial_files < run_batch(
        1, 1, [(id_, "older") for id_ in (15, 25, 35, 35, None)]
    )
    stored_df = lake.silver.comments.read().select("id", "text_clean")
    assert collect_sorted_rows(stored_df) == [(15, "newer"), (35, "older")]


def test_streaming_merge_applies_upserts_and_deletes(spark):
    lake = create_scratch_lake(spark, StorageConfig(mergeable=True))
    changes_by_merge = {}
    batches = [
        [{"id": 1, "text_raw": "one"}, {"id": 2, "text_raw": "two"}],
        [{"id": 1, "deleted": True}, {"id": 2, "text_raw": "edited"}],
    ]

    def record_changes(change_feed, merge_name):
        changes_by_merge[merge_name] = collect_sorted_rows(
            change_feed.select("id", "merge_action")
        )

    for batch_no, items in enumerate(batches):
        lake.bronze.comments.append_batch(
            batch_no, lambda records=items: samples.make_raw_df("comments", records)
        )
        await_streams(
            start_merging(
                lake.bronze, lake.silver, "comments", on_changes=record_changes
            )
        )
        crash_before_commit(lake.silver.comments)
    assert collect_sorted_rows(
        lake.silver.comments.read().select("id", "text_clean")
    ) == [(2, "edited")]
    inserts, changes = changes_by_merge.values()
    assert inserts == [(1, "inserted"), (2, "inserted")]
    assert changes == [(1, "removed"), (2, "updated")]


def test_watermark_closes_sentiment_windows_and_drops_late_comments(lake, label):
    source = lake.silver.comments
    target = lake.gold.sentiment_real_time

    def run_batch(texts_by_minute):
        source.append(make_timed_comments(texts_by_minute))
        return await_streams(*live.start_live_sentiment(source, lake.gold, label))[-1]

    run_batch({1: "good", 6: "bad"})
    assert target.read().collect() == []
    run_batch({17: "good"})
    first_window = (at_minute(0), at_minute(5), 1, 1, 0, 100.0)
    assert collect_sorted_rows(target.read()) == [first_window]
    last_run = run_batch(
        {2: "late", 3: "late too", 5: "good, its window is open", 20: "meh"}
    )
    assert collect_sorted_rows(target.read()) == [
        first_window,
        (at_minute(5), at_minute(10), 2, 1, 1, 50.0),
    ]
    assert last_run.late_rows > 0
    assert reconcile_comment_counts(source.read(), target.read()).first().asDict() == {
        "arrived": 7,
        "in_closed_windows": 3,
        "in_open_windows": 2,
        "dropped_late": 2,
    }


@pytest.mark.parametrize("entries, letters", [(1, 600), (250_000, 9)])
def test_streaming_sentiment_supports_any_lexicon_size(
    spark, lake, no_broadcast, entries, letters
):
    padding_df = spark.range(entries).select(
        lpad(col("id").cast("string"), letters, "x"), lit(1)
    )
    labeller = LexiconLabeller(
        samples.frame(schemas.SENTIMENT_LEXICON, samples.LEXICON).union(padding_df)
    )
    lake.silver.comments.append(make_timed_comments({1: "good", 2: "bad", 30: "meh"}))
    await_streams(*live.start_live_sentiment(lake.silver.comments, lake.gold, labeller))
    assert collect_sorted_rows(lake.gold.sentiment_real_time.read()) == [
        (at_minute(0), at_minute(5), 2, 1, 1, 50.0)
    ]


def test_complete_keyword_windows_match_batch_result_after_each_append(lake):
    source = lake.silver.comments
    target = lake.gold.keywords_real_time
    rules = keyword_rules()
    # Minute -120 is midnight, so some of these comments fall in windows across two hours.
    batches = [
        {3010: "ahead"},
        {-119: "the oxen runs", 0: "oxen"},
        {-121: "oxen", -120: "ox"},
    ]
    for batch in [*batches, {5: "the"}]:
        source.append(make_timed_comments(batch))
        await_streams(live.start_complete_keyword_windows(source, target, rules))
        assert collect_sorted_rows(target.read()) == reference_keyword_windows(
            source.read(), rules
        )
        crash_before_commit(target)
    assert (
        target.read_newest_hours(5).count() == 5 < target.read_newest_hours(6).count()
    )


def test_late_comment_rewrites_only_keyword_windows_in_affected_hour(spark, lake):
    source = lake.silver.comments
    target = lake.gold.keywords_real_time
    rules = keyword_rules()
    source.append(make_timed_comments(dict.fromkeys(range(0, 1200, 2), "oxen")))
    await_streams(live.start_complete_keyword_windows(source, target, rules))
    initial_files = list_part_files(target.path)
    source.append(make_timed_comments({331: "late", 1231: "new"}))
    await_streams(live.start_complete_keyword_windows(source, target, rules))
    rewritten_df = spark.read.parquet(
        *map(str, list_part_files(target.path) - initial_files)
    )
    assert rewritten_df.count() == 30 + 5 + 5 and target.read().count() > 600


@pytest.mark.parametrize("max_inline", [0, 100])
def test_closed_keyword_windows_are_written_once_and_evicted_from_state(
    spark, lake, max_inline
):
    source = lake.silver.comments
    target = lake.gold.keywords_closed
    rules = keyword_rules(max_inline=max_inline)
    batches = [{0: "oxen"}, {1: "ox", 16: "on", 900: "the"}, {0: "late", 40: "later"}]
    for batch in batches:
        source.append(make_timed_comments(batch))
        await_streams(live.start_closed_keyword_windows(source, target, rules))
        crash_before_commit(target)
    starts = {
        ("ox", 2): range(-8, 1, 2),
        ("on", 1): range(8, 17, 2),
        ("late", 1): (-2, 0),
    }
    expected = [
        (at_minute(minute), at_minute(minute + 10), *count)
        for count in starts
        for minute in starts[count]
    ]
    assert collect_sorted_rows(target.read().drop("batch_no")) == sorted(expected)
    state_df = spark.read.parquet(
        f"{target.progress.path}/open_panes.parquet/version=2"
    )
    assert collect_sorted_rows(state_df.select("keyword")) == [("later",)]


def test_domain_totals_handle_late_stories_and_replayed_batches(lake, label):
    story_feed = lake.silver.story_feed
    label_feed = lake.gold.label_feed
    target = lake.gold.domains_real_time

    def run_batch(batch_no, hosts_by_id, parent, texts):
        items = [
            {"id": id_, "url": f"http://{host}"} for id_, host in hosts_by_id.items()
        ]
        lake.bronze.stories.append_batch(
            batch_no, lambda: samples.make_raw_df("stories", items)
        )
        label_feed.append_batch(
            batch_no, lambda: label(make_timed_comments(texts, parent))
        )
        await_streams(start_story_feed(lake.bronze.stories, story_feed))
        await_streams(live.start_domain_totals(label_feed, story_feed, target))
        crash_before_commit(target)
        return collect_sorted_rows(target.read())

    assert run_batch(0, {1: "b.example"}, 2, {1: "good", 2: "bad"}) == []
    assert run_batch(1, {2: "b.example"}, 2, {3: "meh"}) == [
        ("b.example", 3, 1, 1, 33.33)
    ]
    reassigned_totals = [("a.example", 3, 1, 1, 33.33), ("b.example", 1, 1, 0, 100.0)]
    assert run_batch(2, {2: "a.example"}, 1, {4: "good"}) == reassigned_totals


@pytest.mark.parametrize("job", [refresh_domain_report, advance_live_sentiment])
def test_end_to_end_job_is_idempotent(spark, awkward_dir, lake, label, job):
    tables = [lake.bronze.comments, lake.silver.comments, lake.silver.comment_feed]
    tables += [lake.gold.sentiment_by_domain, lake.gold.sentiment_real_time]
    snapshots = []
    for _ in range(2):
        job(FileTopics(spark, awkward_dir), lake.bronze, lake.silver, lake.gold, label)
        snapshots.append(
            [collect_sorted_rows(table.read_or_empty()) for table in tables]
        )
    assert snapshots[0] == snapshots[1] and sum(map(bool, snapshots[0])) == 3
