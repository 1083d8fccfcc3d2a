"""Word lookup tables.

Small tables are inlined into the query as literals, so each text is processed without a shuffle.
Larger tables are joined, with identical results. Streams apply either strategy per micro-batch.
"""

import json
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from threadlake.operators.joins import lookup_join

MAX_INLINE_ENTRIES = 10_000
MAX_ENTRY_BYTES = 512


class LookupConsumer(Protocol):
    """A processor that uses a lookup table. Unless inlined, it scans its input more than once."""

    @property
    def is_inline(self) -> bool: ...


def collect_if_small(entries: DataFrame, max_entries: int) -> list[Row] | None:
    """Collect all entries, or return None if there are too many or any exceeds `MAX_ENTRY_BYTES`."""
    entry = struct(*entries.columns)
    entry_or_null = when(octet_length(entry.cast("string")) <= MAX_ENTRY_BYTES, entry)
    collected = [row[0] for row in entries.select(entry_or_null).take(max_entries + 1)]
    return None if len(collected) > max_entries or None in collected else collected


class WordMap:
    """A two-column lookup table that maps unique words to values."""

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self.entries = entries.toDF("word", "value")
        self._lookup = self._compile(max_inline)
        self.is_inline = self._lookup is not None

    def add_value(self, df: DataFrame) -> DataFrame:
        """Add `value` to a DataFrame with `id` and `word`; it is null for unmatched words."""
        if self.is_inline:
            return df.withColumn("value", self._lookup(col("word")))
        return lookup_join(df, self.entries, "word", "left")

    def add_array(
        self,
        df: DataFrame,
        output_col: str,
        words: Column,
        map_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add the array `output_col` with `map_fn(word, value)` for each of `words`, in order.

        Null results are dropped from the array. `df` must have one row per `id`.
        """
        if self.is_inline:
            mapped = transform(words, lambda word: map_fn(word, self._lookup(word)))
            return df.withColumn(output_col, array_compact(mapped))
        tokens = self.add_value(df.select("id", posexplode(words).alias("at", "word")))
        arrays = (
            tokens.withColumn("picked", map_fn(col("word"), col("value")))
            .filter(col("picked").isNotNull())
            .groupBy("id")
            .agg(
                sort_array(collect_list(struct("at", "picked")))["picked"].alias(
                    output_col
                )
            )
        )
        return df.join(arrays, "id", "left").withColumn(
            output_col, coalesce(output_col, array())
        )

    def _compile(self, max_inline: int) -> Callable[[Column], Column] | None:
        hashed_entries = collect_if_small(
            self.entries.withColumn("hash", F.hash("word")), max_inline
        )
        if hashed_entries is None:
            return None
        # Spark map lookups are linear scans, so hash-bucket the entries into many small maps.
        buckets = [{} for _ in range(len(hashed_entries) + 1)]
        for word, value, word_hash in hashed_entries:
            buckets[word_hash % len(buckets)][word] = value
        value_type = self.entries.schema["value"].dataType.simpleString()
        hash_table = from_json(
            lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
        )
        bucket_count = lit(len(buckets))
        return lambda word: hash_table[pmod(F.hash(word), bucket_count)][word]
