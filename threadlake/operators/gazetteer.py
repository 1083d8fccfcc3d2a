"""Dictionary-based entity matching in comments, using leftmost-longest whole-token matches."""

import os
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from threadlake.functions.arrays import array_shift
from threadlake.functions.text import (
    split_keeping_matches,
    match_start_positions,
    select_matches,
    find_matches,
)
from threadlake.operators.joins import lookup_join
from threadlake.operators.word_maps import collect_if_small

MAX_PATTERN_NAMES = 50_000
VALID_PHRASE_PATTERN = r"\A\p{Alnum}++(?: \p{Alnum}++)*+\z"
TOKEN_OR_SEPARATOR_PATTERN = r"\p{Alnum}+|\P{Alnum}+"


class Gazetteer:
    """A dictionary of `phrase` and `entity_type`. Phrases are ASCII tokens joined by single spaces.

    A dictionary within the size limit is compiled into one regex, which finds all mentions in a
    single scan without a shuffle. Larger dictionaries are joined to the comments' n-grams.
    """

    def __init__(self, names: DataFrame, max_inline: int = MAX_PATTERN_NAMES):
        valid_names = names.filter(col("phrase").rlike(VALID_PHRASE_PATTERN))
        self.names = valid_names.select(
            col("phrase").alias("entity_text"), "entity_type"
        )
        collected_rows = collect_if_small(self.names, max_inline)
        self.is_inline = collected_rows is not None
        self._pattern = _build_name_pattern([row[0] for row in collected_rows or []])

    def __call__(self, comments: DataFrame) -> DataFrame:
        """Return one row per mention, or one with `start_pos` 0 for a comment with no mentions."""
        segments = col("pieces")
        exploded_names = posexplode_outer("names").alias("at", "entity_text")
        start_pos = coalesce(get("starts", "at"), lit(0)).alias("start_pos")
        # Keep positions in a separate column so that Spark can prune it when unused.
        mentions = (
            self.cut_at_mentions(comments)
            .withColumns(
                {
                    "names": select_matches(segments),
                    "starts": match_start_positions(segments),
                }
            )
            .select("*", exploded_names)
            .select(*comments.columns, start_pos, "entity_text")
        )
        if self.is_inline:
            typed_mentions = mentions.join(broadcast(self.names), "entity_text", "left")
        else:
            typed_mentions = lookup_join(mentions, self.names, "entity_text", "left")
        return typed_mentions.select(*mentions.columns, "entity_type")

    def cut_at_mentions(self, comments: DataFrame) -> DataFrame:
        """Add `pieces`, the text split into alternating non-mention and mention segments."""
        if self.is_inline:
            return comments.withColumn(
                "pieces", split_keeping_matches(col("text_clean"), self._pattern)
            )
        tokenised = comments.withColumn(
            "parts", find_matches(col("text_clean"), TOKEN_OR_SEPARATOR_PATTERN)
        )
        bounds = concat(
            array(lit(0)), coalesce("cuts", array()), array(F.size("parts"))
        )
        segments = array_compact(
            zip_with(bounds, array_shift(bounds, 1), _get_span_text)
        )
        with_bounds = tokenised.join(self._cuts_by_join(tokenised), "id", "left")
        return with_bounds.select(*comments.columns, segments.alias("pieces"))

    def _cuts_by_join(self, tokenised: DataFrame) -> DataFrame:
        """Return the start and end indices into `parts` of each comment's mentions."""
        part_count = F.size(
            find_matches(col("entity_text"), TOKEN_OR_SEPARATOR_PATTERN)
        )
        ngram_sizes = lit(self.names.agg(collect_set(part_count)).first()[0]).cast(
            "array<int>"
        )

        def build_ngrams_at(part: Column, begin: Column) -> Column:
            def build_ngram(size: Column) -> Column:
                end = least(begin + size, F.size("parts"))
                text = _get_span_text(begin, end).alias("entity_text")
                return struct(begin.alias("begin"), end.alias("end"), text)

            return when(part.rlike(r"\A\p{Alnum}"), transform(ngram_sizes, build_ngram))

        ngrams = flatten(array_compact(transform("parts", build_ngrams_at)))
        sorted_spans = sort_array(collect_list(array("begin", "end")))
        return (
            lookup_join(
                tokenised.select("id", inline(ngrams)), self.names, "entity_text"
            )
            .groupBy("id", "begin")
            .agg(F.max("end").alias("end"))
            .groupBy("id")
            .agg(_remove_overlapping_spans(sorted_spans).alias("cuts"))
        )


def _get_span_text(begin: Column, end: Column) -> Column:
    return array_join(F.slice("parts", begin + 1, end - begin), "")


def _remove_overlapping_spans(spans: Column) -> Column:
    """Greedily select non-overlapping spans from sorted [begin, end] pairs and flatten them."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        overlaps = span[0] < try_element_at(acc, lit(-1))
        return when(overlaps, acc).otherwise(concat(acc, span))

    return aggregate(spans, array().cast("array<int>"), append_if_disjoint)


def _build_name_pattern(names: list[str]) -> str:
    """Build a regex matching the longest of `names` that starts and ends on token boundaries."""
    if not names:
        return "(?!)"
    first_chars = "".join(sorted({name[0] for name in names}))
    return rf"(?=[{first_chars}])(?<!\p{{Alnum}}){_build_trie_pattern(sorted(set(names)))}(?!\p{{Alnum}})"


def _build_trie_pattern(suffixes: list[str]) -> str:
    """Build a trie regex from sorted suffixes, with the empty alternative last.

    Factoring out common prefixes makes match time scale with name length, not the number of names.
    """
    if len(suffixes) == 1:
        return suffixes[0]
    prefix = os.path.commonprefix(suffixes)
    by_first_char = groupby(
        (suffix[len(prefix) :] for suffix in suffixes), lambda rest: rest[:1]
    )
    branches = [_build_trie_pattern(list(group)) for _, group in by_first_char]
    return f"{prefix}(?:{'|'.join(reversed(branches))})"
