"""Small input tables for the tests. All people, sites and texts in them are made up."""

import itertools
import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from threadlake import schemas

ARROW_TYPE = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}

INPUT_SCHEMAS = {
    "raw_stories": schemas.raw_items(schemas.STORIES),
    "raw_comments": schemas.raw_items(schemas.COMMENTS),
    "topic_records": schemas.TOPIC_RECORDS,
    "front_page_polls": schemas.FRONT_PAGE_POLLS,
    "api_responses": schemas.API_RESPONSES,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
    "stop_words": schemas.STOP_WORDS,
    "lemma_forms": schemas.LEMMA_FORMS,
    "entity_names": schemas.ENTITY_NAMES,
    "word_vectors": schemas.WORD_VECTORS,
    "comment_labels": schemas.COMMENT_LABELS,
    "tagged_sentences": schemas.TAGGED_SENTENCES,
}

# Read as New York time, this hour does not exist: the clocks go forward.
START = datetime(2025, 3, 9, 2, 0)

LEXICON = [
    ("good", 2),
    ("fine", 1),
    ("bad", -2),
    ("awful", -3),
    ("meh", 0),
    ("kind", 1),
    ("Up", 3),
]
STOP_WORDS = [("the",), ("The",), ("IS",), ("a",), ("was",), ("\N{KELVIN SIGN}ind",)]
LEMMAS = [
    ("running", "run"),
    ("runs", "running"),
    ("was", "be"),
    ("oxen", "ox"),
    ("thee", "the"),
]
NAMES = [
    ("Acme", "ORG"),
    ("Acme Labs", "ORG"),
    ("Acme Labs Cloud", "PRODUCT"),
    ("Port Acme", "LOC"),
    ("Labs Cloud", "PRODUCT"),
    ("Ada Quill", "PERSON"),
    ("Quill Ada", "PERSON"),
    ("Bank of Upper Acme East 2", "ORG"),
    ("iGadget 2", "PRODUCT"),
    ("C++", "PRODUCT"),
    (" Acme", "MISC"),
    ("", "MISC"),
]
TEXTS = [
    "The tool is good.<p>Running it was fine! Really? Yes",
    "<i>BAD</i>, bad &amp;lt;awful&amp;gt; &quot;meh&quot; &#x27;a&#x2F;b&#x27; &nbsp;&#39;",
    "Port Acme Labs Cloud and Acme Labs Clouds, Acme  Labs; xAcme Acme_1 acme",
    "Ada Quill Ada Quill Ada. Dear Ada Quill met Bo Tarn and Bo Tarn-Vane, not Bo TARN or Bo Tarn2",
    "\N{GRINNING FACE} caf\N{LATIN SMALL LETTER E WITH ACUTE}Acme \N{KELVIN SIGN}ind kind good",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}s it\N{NO-BREAK SPACE}bad?\tgood\r\n\x0b\x0cC++ 1<2",
    "Bank of Upper Acme East 2 sells the iGadget 2, not the iGadget 22. Bank of Upper Acme West",
    "oxen runs thee " + "good words make a long and thoughtful comment " * 400,
    "12345 !!! ...",
    "the a is",
    "good bad",
    "<p> </p>\n",
    "",
    None,
]
URLS = [
    "https://www.one.example/a",
    "http://one.example",
    "see https://user@Two.example:80?q=1/x",
    "HTTP://three.example",
    "  ",
    "",
    None,
]


def minute(number: float) -> datetime:
    return START + timedelta(minutes=number)


def seconds(moment: datetime) -> int:
    return int(moment.replace(tzinfo=UTC).timestamp())


def arrow_table(schema: str, rows: list) -> pa.Table:
    """A table from tuples, or from dicts in which missing columns are null."""
    fields = pa.schema(
        (name, ARROW_TYPE[kind]) for name, kind in map(str.split, schema.split(","))
    )
    named = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(named, fields)


def frame(schema: str, rows: list) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows), schema)


def texts(*values: str) -> DataFrame:
    """Clean comments with these texts, and ids from 0."""
    return frame("id bigint, text_clean string", list(enumerate(values)))


def arrivals(items: list[dict]) -> list[dict]:
    """Raw rows that arrive in the given order, unless they say otherwise."""
    common = {"src_partition": 0, "ingested_at": START, "batch_no": 0}
    return [common | {"src_offset": offset} | item for offset, item in enumerate(items)]


def raw(topic: str, items: list[dict]) -> DataFrame:
    return frame(schemas.raw_items(topic), arrivals(items))


def records(topic: str, values: list, first_offset: int = 0) -> list[dict]:
    """Topic records with these values; dicts are written as JSON."""
    return [
        {
            "topic": topic,
            "src_partition": offset % 2,
            "src_offset": offset,
            "sent_at": minute(offset * 45),
            "msg_value": (
                json.dumps(value).encode() if isinstance(value, dict) else value
            ),
        }
        for offset, value in enumerate(values, first_offset)
    ]


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write a whole data folder; tables that are not given are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def awkward_tables() -> dict[str, list]:
    """A data folder full of nulls, repeats, ties, loops and unreadable values."""
    return {
        "raw_stories": _awkward_stories(),
        "raw_comments": _awkward_comments(),
        "topic_records": _awkward_records(),
        "front_page_polls": [
            (1, minute(5), [900, None, 900, 1, 901, 902, 903, 904, *[905] * 92, 906]),
            (2, minute(0), [905, 900, 907]),
            (3, minute(9), None),
            (4, minute(9), []),
        ],
        "api_responses": [
            (
                900,
                json.dumps(
                    {"type": "story", "kids": [910, None, 911, *[912] * 26, 913, 914]}
                ),
            ),
            (901, '{"type": "story", "kids": [915, "x"]}'),
            (902, '{"type": "Story", "kids": [915]}'),
            (903, '{"type": "story"} trailing'),
            (904, '{"meta": {"type": "story"}}'),
            (905, '{"type": "story", "kids": [900, 910, 916, 917]}'),
            (906, '{"type": "story"}'),
            (907, None),
            *[
                (910, '{"dead": null}'),
                (911, " { } "),
                (912, "[1]"),
                (913, '{"id": 1}'),
            ],
            *[
                (914, '{"id": 914}'),
                (915, '{"id": 915}'),
                (916, '{"id": 9'),
                (917, "null"),
            ],
        ],
        "sentiment_lexicon": LEXICON,
        "stop_words": STOP_WORDS,
        "lemma_forms": LEMMAS,
        "entity_names": NAMES,
        "word_vectors": [
            ("good", [0.25 * axis for axis in range(100)]),
            ("the", [-0.1] * 100),
            ("unused", [1.0] * 100),
            ("bad", [1.0] * 99),
            ("fine", [math.nan] + [1.0] * 99),
            ("awful", [-math.inf] + [1.0] * 99),
            ("meh", [None] + [1.0] * 99),
        ],
        "comment_labels": [
            (100, "pos", False),
            (101, "neg", False),
            (102, None, False),
        ],
        "tagged_sentences": [
            (
                1,
                ["I", "met", "Ada", "Quill", "."],
                ["O", "O", "B-PERSON", "I-PERSON", "O"],
                False,
            ),
            (2, ["Too", "few"], ["B-GHOST"], False),
            (3, ["A", None], ["B-GHOST", "O"], False),
            (4, ["Odd", "Tags"], ["B-", "what"], False),
            (
                5,
                ["I", "met", "Bo", "Tarn", "."],
                ["O", "O", "B-PERSON", "I-PERSON", "O"],
                True,
            ),
            (6, [], [], True),
            (7, ["", "Untagged"], ["O", None], True),
            (8, [""], ["O"], True),
        ],
    }


def _spread_over_batches(items: list[dict]) -> list[dict]:
    rows = arrivals(items)
    for row in rows:
        batch_no = row["src_offset"] * 6 // len(rows)
        arrived = datetime(2025, 3, 4, 0, 0, 0, 999_999) + timedelta(days=batch_no)
        row.update(batch_no=batch_no * batch_no * 3_000, ingested_at=arrived)
    return rows + rows[::7]


def _awkward_stories() -> list[dict]:
    stories = [
        {
            "id": number,
            "url": url,
            "title": ["Same", "Other", None][number % 3],
            "score": [7, None][number % 2],
            "descendants": number if number < 3 else None,
            "text_raw": TEXTS[-number],
            "unix_time": seconds(START),
            "kids": [100, None, 800, 800, *range(801, 830)] if number < 3 else [],
        }
        for number, url in enumerate(URLS, 1)
    ]
    outdated = {"id": 1, "url": "https://old.example", "score": 99, "kids": [799]}
    return _spread_over_batches(
        [outdated, {"title": "no id"}, *stories, {"id": -(2**63)}]
    )


def _awkward_comments() -> list[dict]:
    authors = itertools.cycle(["ann", "Ann", None, "bo", ""])
    replies = [
        {
            "id": 100 + number,
            "parent": number % 5 + 1,
            "author": next(authors) if number % 2 else f"user{number % 9}",
            "text_raw": TEXTS[number % len(TEXTS)],
            "unix_time": seconds(minute(number * 7 % 50 + number)),
            "kids": [[1], [], None][number % 3],
        }
        for number in range(70)
    ]
    times = [None, -1, 0, seconds(START) * 1000, seconds(minute(-121))]
    odd_times = [
        {"id": 200 + number, "parent": 1, "text_raw": "good times", "unix_time": time}
        for number, time in enumerate(times)
    ]
    links = {301: 100, **{number: number - 1 for number in range(302, 375)}}
    links |= {
        400: 401,
        401: 400,
        402: 400,
        403: 403,
        404: None,
        405: 404,
        406: 999,
        2: 100,
    }
    links |= {2**63 - 1: 2}
    linked = [
        {"id": id_, "parent": parent, "text_raw": "fine"}
        for id_, parent in links.items()
    ]
    later_states = [
        {"id": 100, "parent": 1, "deleted": True},
        {"id": 101, "parent": 2, "text_raw": "edited to good", "dead": False},
        {"id": 116, "parent": 2, "text_raw": "<p>"},
        {"id": 500, "text_raw": "gone", "deleted": True, "dead": True},
        {"id": 501, "parent": 3, "text_raw": "flagged", "dead": True},
        {"id": 502, "parent": 501, "text_raw": "awful"},
        {"text_raw": "no id", "deleted": True},
        {},
    ]
    return _spread_over_batches([*replies, *odd_times, *linked, *later_states])


def _awkward_records() -> list[dict]:
    # Deliberately corrupted values.
    unreadable = [
        None,
        b"",
        b"null",
        b"{}",
        b'[{"id": 1}]',
        b'{"id": 5',
        b'{"id": 5} x',
        b"\xff{",
    ]
    stories = [
        {"id": 20, "url": "https://old.example"},
        {"id": 20, "url": URLS[0], "score": 2**31, "descendants": 4, "kids": [1, None]},
        {"id": 1, "title": ["not", "text"], "time": "today", "kids": [1, "x"]},
        {"id": "7", "title": "quoted id"},
        {"ID": 8, "meta": {"id": 8}},
    ]
    comments = [
        {
            "id": 600 + number,
            "parent": 20,
            "text": text,
            "time": seconds(minute(number * 4)),
        }
        for number, text in enumerate(TEXTS * 3)
    ]
    changes = [
        {"id": 600, "parent": 20, "text": "awful", "time": seconds(minute(1))},
        {"id": 601, "deleted": True},
        {"id": 102, "text": "Ada Quill instead", "deleted": "no"},
        *(
            {"id": number, "dead": True}
            for number in (106, 120, 134, 148, 162, 2**63 - 1)
        ),
        {"id": 104, "text": " "},
        {"id": 2**63},
    ]
    return [
        *records("stories", [*stories, *unreadable]),
        *records("comments", [*comments, *changes, *unreadable]),
        *records("other", [{"id": 1}, None]),
    ]
