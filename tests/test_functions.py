"""Test column expressions on hand-picked and random values."""

import random
import re
from datetime import datetime
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col

from tests.samples import frame
from threadlake.functions import arrays, markup, text, times
from threadlake.functions.numbers import percent


def apply(column_fn, dtype, values):
    df = frame(f"n int, value {dtype}", list(enumerate(values)))
    return [row[0] for row in df.orderBy("n").select(column_fn(col("value"))).collect()]


def assert_maps(column_fn, dtype, expected):
    assert dict(zip(expected, apply(column_fn, dtype, expected))) == expected


def test_plain_text():
    expected = {
        "<p>hi</p> there\n": "hi there",
        "a&amp;lt;b": "a<b",
        "&amp;quot;": "&quot;",
        "&lt;b&gt;": "<b>",
        "1 < 2 and 3 > 1": "1 1",
        "a <> b <": "a <> b <",
        "&nbsp;&#39;&AMP;": "&nbsp;&#39;&AMP;",
        "\N{NO-BREAK SPACE}x\t\x0b\x0c\r y": "\N{NO-BREAK SPACE}x y",
        "   ": "",
        None: "",
    }
    assert_maps(markup.plain_text, "string", expected)


def test_cleaning_random_markup_matches_reference_implementation():
    def reference_plain_text(html):
        normalised = re.sub(r"\s+", " ", re.sub(markup.TAG_PATTERN, " ", html))
        return normalised.replace("&amp;", "&").replace("&lt;", "<").strip(" ")

    choose = random.Random(1).choices
    fragments = ["<", ">", " ", "\n", "a", "$1\\", "<p>", "&amp;", "lt;"]
    values = ["".join(choose(fragments, k=size % 9)) for size in range(4000)] + [
        "<p> " * 50_000
    ]
    expected = [reference_plain_text(value) for value in values]
    assert apply(markup.plain_text, "string", values) == expected
    assert apply(markup.has_visible_text, "string", [*values, None]) == [
        *map(bool, expected),
        False,
    ]


def test_plain_text_does_not_hang_on_many_unclosed_brackets():
    assert apply(markup.plain_text, "string", ["<p>" + "<" * 1_000_000]) == [
        "<" * 1_000_000
    ]


def test_link_domain():
    expected = {
        "http://www.a.example/x": "a.example",
        "https://user@A.example:80?q=1": "user@A.example:80?q=1",
        "see http://b.example/https://c.example": "b.example",
        "http://WWW.d.example": "WWW.d.example",
        "HTTP://e.example": "",
        "ftp://f.example": "",
        None: None,
    }
    assert_maps(markup.link_domain, "string", expected)


def test_word_tokens_exclude_non_ascii_characters():
    non_ascii = "".join(
        chr(code_point)
        for code_point in range(128, 0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = {f"It's{non_ascii}2GO": ["it", "s", "go"], "": []}
    assert apply(text.words, "string", expected) == list(expected.values())


def test_sentences_split_on_space_after_terminal_punctuation():
    sentences = ["v1.2 is out.", "Why?!", "ok...", "e.g.", "this"]
    assert apply(text.sentences, "string", [" ".join(sentences)]) == [sentences]


def test_match_positions_count_code_points():
    def extract_numbers_with_positions(value):
        segments = text.split_keeping_matches(value, r"\d+")
        return arrays_zip(
            text.match_start_positions(segments), text.select_matches(segments)
        )

    values = ["", "no", "1", "12 \N{GRINNING FACE}3\n45", "7 " * 300]
    expected = [
        [(match.start() + 1, match[0]) for match in re.finditer(r"\d+", v)]
        for v in values
    ]
    assert apply(extract_numbers_with_positions, "string", values) == expected


def test_array_cumsum_across_array_lengths():
    values = [list(range(1, size)) for size in range(1, 70)]
    actual = apply(
        lambda value: arrays.array_cumsum(value, F.size(value)), "array<int>", values
    )
    assert actual == [list(accumulate(numbers)) for numbers in values]


def test_array_shift_with_positive_and_negative_offsets():
    values = [[], [1], [1, 2, 3]]
    assert apply(lambda value: arrays.array_shift(value, 2), "array<int>", values) == [
        [],
        [],
        [3],
    ]
    lagged = apply(lambda value: arrays.array_shift(value, -2), "array<int>", values)
    assert lagged == [[], [None], [None, None, 1]]


def test_timestamps_are_utc_regardless_of_session_time_zone():
    expected = {
        0: datetime(1970, 1, 1),
        1_741_487_400: datetime(2025, 3, 9, 2, 30),
        253_402_300_799: datetime(9999, 12, 31, 23, 59, 59),
        253_402_300_800: None,
        -1: None,
        2**63 - 1: None,
        None: None,
    }
    assert_maps(times.utc_from_seconds, "bigint", expected)
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    assert apply(times.seconds_from_utc, "timestamp_ntz", timestamps) == [
        1_741_487_400,
        -1,
    ]

    def round_trip(timestamp):
        return times.utc_from_instant(times.instant_from_utc(timestamp))

    assert apply(round_trip, "timestamp_ntz", timestamps) == timestamps


def test_percent_rounds_half_up():
    pairs = [
        (part, whole)
        for whole in (3, 160, 800, 20_000)
        for part in range(0, whole + 1, 3)
    ]
    df = frame("part bigint, whole bigint", [*pairs, (0, 0)])
    for part, whole, percentage in df.select(
        "*", percent(col("part"), col("whole"))
    ).collect():
        assert (
            percentage
            == int(Fraction(10_000 * part, whole or 1) + Fraction(1, 2)) / 100
        )
