"""Tokenization, sentence splitting and regex match positions for plain text.

The patterns use POSIX character classes, which in Java cover ASCII only and match about three
times as fast as the equivalent character ranges.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    zip_with,
)

from threadlake.functions.arrays import array_cumsum

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
LOWER_TO_ASCII = ("\N{KELVIN SIGN}", "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}")


def fold_case(text: Column) -> Column:
    """Lowercase `text`. Non-ASCII characters that would yield ASCII letters become spaces."""
    for character in LOWER_TO_ASCII:
        text = replace(text, lit(character), lit(" "))
    return lower(text)


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of `pattern`, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_keeping_matches(text: Column, pattern: str) -> Column:
    """Split `text` into alternating unmatched and matched segments, starting with unmatched.

    `split` would recompile the pattern for every row, so the boundaries are first marked with line
    feeds. Cleaned text contains none; in other text, existing line feeds become carriage returns.
    """
    sanitized = replace(text, lit("\n"), lit("\r"))
    return split(regexp_replace(sanitized, pattern, "\n$0\n"), "\n")


def select_matches(segments: Column) -> Column:
    """Return the matched segments from the output of `split_keeping_matches`."""
    return F.filter(segments, lambda _, i: i % 2 == 1)


def segment_end_positions(segments: Column) -> Column:
    """Return the 1-based position of the last code point of each consecutive text segment."""
    return array_cumsum(
        transform(segments, lambda segment: length(segment)), size(segments)
    )


def match_start_positions(segments: Column) -> Column:
    """Return the 1-based start position of each match, given `split_keeping_matches` output."""
    starts = zip_with(
        segments,
        segment_end_positions(segments),
        lambda segment, end: end - length(segment) + 1,
    )
    return select_matches(starts)


def extract_ascii_words(text: Column) -> Column:
    """Extract maximal runs of ASCII letters, preserving case."""
    return find_matches(text, r"\p{Alpha}+")


def words(text: Column) -> Column:
    """Extract maximal runs of ASCII letters as lowercase tokens."""
    return find_matches(fold_case(text), r"\p{Lower}+")


def sentences(text: Column) -> Column:
    """Split `text` into sentences at each space that follows '.', '!' or '?'."""
    return split(text, r"(?<=[.!?]) ")


def word_count(text: Column) -> Column:
    """Count the non-empty, space-separated tokens."""
    return size(array_remove(split(text, " "), ""))


def letter_count(text: Column) -> Column:
    """Count the ASCII letters."""
    return octet_length(regexp_replace(text, r"\P{Alpha}+", ""))
