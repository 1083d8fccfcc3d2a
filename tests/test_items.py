"""Test parsing and serialisation of topic records."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests import samples
from tests.compare import sort_rows, collect_sorted_rows, fetch_sql_rows
from threadlake import schemas
from threadlake.jobs.publish import publish_front_page
from threadlake.operators.items import parse_items, get_rejected_records
from threadlake.plans import catalog
from threadlake.plans.collection.queries import republish_comments
from threadlake.sources.layers import ApiTables
from threadlake.sources.topics import FileTopics, KafkaTopics

FIELDS = schemas.ITEM_FIELDS[schemas.COMMENTS]
COLUMNS = [schemas.column_of(field) for field in FIELDS]
KEYED_RECORDS_SCHEMA = "topic string, msg_key string, msg_value string"


def reference_parse_object(payload):
    """Return the payload as a dict if it is a well-formed JSON object, otherwise None."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def coerce_value(value, dtype):
    if dtype == "bigint":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if dtype == "array<bigint>":
        is_valid = isinstance(value, list) and all(
            coerce_value(element, "bigint") is element for element in value
        )
        return value if is_valid else None
    if dtype == "boolean":
        return value if isinstance(value, bool) else None
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def corrupted_values():
    """Generate synthetic item payloads with random field types, deliberately corrupting half."""
    rng = random.Random(5)
    field_values = [
        7,
        -(2**63),
        2**63,
        1.5,
        True,
        None,
        "",
        "7",
        'a "b" \\ é\n',
        [],
        [1, None],
    ]
    field_values += [[1, "x", {"id": 3}], [[2]], {"id": 4, "kids": [5]}]
    payloads = [
        b'{"id": NaN}',
        b"{'id': 1}",
        b'{"id": 1,}',
        b'{"id": 1}]',
        b'{"id": 1},{"id": 2}',
    ]
    payloads += [
        b'{"id": 1, "by": "\xff"}',
        b' {"id": 1}\r\n',
        b'{"id": 1},{"_end": "0"}]',
    ]
    for i in range(3000):
        fields = rng.sample([*FIELDS, "ID", "extra"], rng.randint(0, 6))
        text = json.dumps(
            {field: rng.choice(field_values) for field in fields}, ensure_ascii=False
        )
        if i % 2:
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[],:"x'])
                + text[pos + rng.choice([0, 1, 99]) :]
            )
        payloads.append(text.encode())
    return payloads


def test_parsed_and_rejected_records_match_strict_parser():
    payloads = corrupted_values()
    records_df = samples.frame(
        schemas.TOPIC_RECORDS, samples.make_topic_records("comments", payloads)
    )
    objects = [reference_parse_object(payload) for payload in payloads]
    expected_items = [
        (
            offset,
            *(
                coerce_value((item or {}).get(field), dtype)
                for field, dtype in FIELDS.items()
            ),
        )
        for offset, item in enumerate(objects)
    ]
    assert (
        collect_sorted_rows(
            parse_items(records_df, "comments").select("src_offset", *COLUMNS)
        )
        == expected_items
    )
    expected_reasons = [
        (offset, "not_an_object" if objects[offset] is None else "bad_id")
        for offset, item_id, *_ in expected_items
        if item_id is None
    ]
    assert (
        collect_sorted_rows(
            get_rejected_records(records_df).select("src_offset", "reason")
        )
        == expected_reasons
    )


@pytest.mark.parametrize("awkward", [False, True])
def test_republished_comments_round_trip_to_latest_versions(
    spark, test_data, awkward_dir, awkward
):
    data_dir = awkward_dir if awkward else str(test_data / "sf0.01")
    latest_sql = f"""SELECT {", ".join(COLUMNS)} FROM ({catalog.load_sql_definition("newest_items")})
        WHERE source = 'bronze' AND topic = 'comments'"""
    published_df = republish_comments(spark, data_dir)
    null_metadata = dict.fromkeys(["src_partition", "src_offset", "sent_at"], lit(None))
    parsed_df = parse_items(published_df.withColumns(null_metadata), "comments")
    assert collect_sorted_rows(parsed_df.select(*COLUMNS)) == sort_rows(
        fetch_sql_rows(data_dir, latest_sql)
    )
    for _, key, value in published_df.collect():
        item = json.loads(value)
        assert str(item["id"]) == key and None not in item.values()


def test_repeated_publish_appends_only_new_records_at_unique_offsets(
    spark, awkward_dir, tmp_path
):
    topics = FileTopics(spark, str(tmp_path))
    topics.publish(samples.frame(KEYED_RECORDS_SCHEMA, [("stories", "900", "{}")]))
    for _ in range(2):
        publish_front_page(ApiTables(spark, awkward_dir), topics)
    log_df = topics.read()
    keys = collect_sorted_rows(log_df.select("topic", col("msg_key").cast("string")))
    assert keys == [("comments", key) for key in ("900", "910", "913")] + [
        ("stories", key) for key in ("900", "901", "905")
    ]
    assert log_df.select(
        "topic", "src_partition", "src_offset"
    ).distinct().count() == len(keys)
    assert {"topic=stories", "topic=comments"} <= set(topics.log.location.names())


def test_records_round_trip_through_kafka_schema(spark):
    kafka = KafkaTopics(
        spark, "broker.example:9092", "site-", {"maxOffsetsPerTrigger": "9"}
    )
    record_df = samples.frame(KEYED_RECORDS_SCHEMA, [("stories", "1", "{}")])
    sent_df = kafka.to_kafka(record_df)
    assert collect_sorted_rows(sent_df) == [("site-stories", b"1", b"{}")]
    kafka_metadata = {
        "partition": lit(2),
        "offset": lit(3),
        "timestamp": timestamp_seconds(
            lit(samples.to_epoch_seconds(samples.START_TIME))
        ),
    }
    received_df = kafka.from_kafka(sent_df.withColumns(kafka_metadata))
    assert collect_sorted_rows(received_df) == [
        (2, 3, samples.START_TIME, b"1", b"{}", "stories")
    ]
    assert kafka.read_options(["stories", "comments"]) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "site-stories,site-comments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
