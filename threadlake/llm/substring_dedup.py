"""Substring deduplication: remove passages that already appear in an earlier document.

A window is a fixed number of consecutive words. The first pass counts windows in a count-min
sketch. The second pass groups only the candidate duplicates exactly, using a 128-bit digest.

The sketch keys each window by the minimum hash of its word n-grams. Identical windows have the
same hash, so counts can only be overestimated and no duplicate is missed. Adjacent windows usually
share a hash too, so one sketch update covers about 18 windows of 50 words.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from threadlake.llm.batches import iter_utf8_bytes, sizes_to_offsets
from threadlake.llm.count_min import CountMinSketch
from threadlake.llm.frames import (
    Materializer,
    salted_join,
    store,
    text_key,
    text_or_empty,
    join_lookup,
    workspace,
)

WINDOW_WORDS = 50
MAX_ID = 2**63 - 1
# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_WITH_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word window from `text` that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim against the original input, not the
    deduplicated output. Each word is removed along with its trailing whitespace; everything else
    is preserved. Adds the columns `n_words` (before removal) and `n_removed`.

    No rows are dropped. Null, empty or short text is unchanged. Passages repeated only within one
    document, or among rows with the same id, are kept. Null ids sort last.
    """
    rank = coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))
    keyed_docs = documents.select(
        text_key().alias("key"), rank.alias("rank"), text_or_empty().alias("text")
    )
    with workspace(documents.sparkSession) as materialize:
        texts = materialize(_distinct_texts(keyed_docs, window))
        candidates = materialize(
            keyed_docs.join(_find_candidate_runs(texts), ["key", "rank"]).drop("key")
        )
        spans = _find_duplicate_spans(candidates, window, materialize)
        span_lookup = texts.join(spans, "text_no", "left").select(
            "key", "rank", "n_words", "spans"
        )
        span_lookup = store(span_lookup)

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        n_words = lookup_row["n_words"]
        is_later_duplicate = (rank > lookup_row["rank"]) & (n_words >= window)
        full_span = array(struct(lit(0).alias("start"), n_words.alias("end")))
        spans = when(is_later_duplicate, full_span).otherwise(lookup_row["spans"])
        remove_spans_udf = arrow_udf(
            _remove_spans_batch, "text string, n_removed bigint"
        )
        deduplicated = remove_spans_udf(when(spans.isNotNull(), text_or_empty()), spans)
        return {
            "text": coalesce(deduplicated["text"], "text"),
            "n_words": n_words.cast("bigint"),
            "n_removed": deduplicated["n_removed"],
        }

    return join_lookup(
        documents, text_key(), span_lookup, build_output_columns, spread_by="doc_id"
    )


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Return the count-min sketch key for each sliding window over `words`."""
    if len(words) < window:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    words_covered = 1
    while 2 * words_covered <= window // 3:
        hashes = _mix_hashes(hashes[:-words_covered]) + hashes[words_covered:]
        words_covered *= 2
    ngrams_covered = 1
    while step := min(ngrams_covered, window - words_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        words_covered = words_covered + step
        ngrams_covered = ngrams_covered + step
    return _mix_hashes(hashes).view(np.int64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def _distinct_texts(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct text with its `key`, a compact id (`text_no`), minimum `rank`,
    `n_words`, and run-length encoded window hashes (`starts` and `hashes`)."""

    @arrow_udf("n_words int, starts array<int>, hashes array<bigint>")
    def compute_hash_runs(texts: pa.Array) -> pa.Array:
        word_counts, run_starts, run_hashes = [], [], []
        for words in map(bytes.split, iter_utf8_bytes(texts)):
            hashes = window_hashes(words, window)
            is_run_start = np.ones(len(hashes), bool)
            is_run_start[1:] = hashes[1:] != hashes[:-1]
            word_counts.append(len(words))
            run_starts.append(np.flatnonzero(is_run_start).astype(np.int32))
            run_hashes.append(hashes[is_run_start])
        arrow_types = pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64())
        columns = list(
            map(pa.array, (word_counts, run_starts, run_hashes), arrow_types)
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "starts", "hashes"])

    return (
        keyed_docs.select("key", "rank", compute_hash_runs("text").alias("outline"))
        .groupBy("key")
        .agg(F.min("rank").alias("rank"), any_value("outline").alias("outline"))
        .select(
            "key", monotonically_increasing_id().alias("text_no"), "rank", "outline.*"
        )
    )


def _find_candidate_runs(texts: DataFrame) -> DataFrame:
    """Return the window `runs` estimated to also occur in another text, for texts that have any."""
    sketch = CountMinSketch(texts.select(array_distinct("hashes").alias("hashes")))
    run_idx = col("place")
    run = struct(
        get("starts", run_idx).alias("start"), get("starts", run_idx + 1).alias("end")
    )
    runs = texts.select(
        "text_no", "starts", posexplode("hashes").alias("place", "hash")
    )
    return (
        sketch.with_estimate(
            runs.select("text_no", "hash", run.alias("run")), spread_by="text_no"
        )
        .filter(col("estimate") > 1)
        .groupBy("text_no")
        .agg(collect_list("run").alias("runs"))
        .join(texts.select("text_no", "key", "rank"), "text_no")
    )


def _find_duplicate_spans(
    suspects: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Return, per `text_no`, the word `spans` covered by windows that occur in an earlier text."""
    schema = "high bigint, low bigint, rank bigint, text_no bigint, start int"
    windows = suspects.mapInArrow(partial(_digest_windows, window=window), schema)
    digest_cols = ["high", "low"]
    min_rank = F.min("rank").alias("first")
    max_rank = F.max("rank").alias("last")
    digest_stats = windows.groupBy(*digest_cols).agg(
        min_rank, max_rank, count("*").alias("count")
    )
    shared_digests = materialize(
        digest_stats.filter(col("first") < col("last")).drop("last")
    )
    # Salt the join to handle skew: one passage may appear in a large fraction of all texts.
    joined = salted_join(
        windows,
        shared_digests.drop("count"),
        shared_digests.drop("first"),
        spread_by="text_no",
    )
    duplicates = joined.filter(col("rank") > col("first"))
    # Windows that start less than one window apart overlap, so each bucket merges into one span.
    span = struct(F.min("start").alias("start"), (F.max("start") + window).alias("end"))
    merged_spans = duplicates.groupBy("text_no", floor(col("start") / window)).agg(
        span.alias("span")
    )
    return merged_spans.groupBy("text_no").agg(collect_list("span").alias("spans"))


def _digest_windows(
    suspects: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in suspects:
        digests, starts = [], []
        for text, runs in zip(iter_utf8_bytes(batch["text"]), batch["runs"]):
            words = text.split()
            normalized, offsets = b" ".join(words), sizes_to_offsets(
                np.fromiter(map(len, words), int) + 1
            )
            candidate_starts = np.flatnonzero(
                _span_mask(runs.as_py(), len(words) - window + 1)
            )
            bounds = zip(
                offsets[candidate_starts].tolist(),
                (offsets[candidate_starts + window] - 1).tolist(),
            )
            digests.append(
                b"".join(
                    [xxh3_128_digest(normalized[start:end]) for start, end in bounds]
                )
            )
            starts.append(candidate_starts.astype(np.int32))
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        row_indices = np.repeat(
            np.arange(len(batch)), [len(text_starts) for text_starts in starts]
        )
        id_columns = batch.select(["rank", "text_no"]).take(row_indices).columns
        columns = [high, low, *id_columns, np.concatenate(starts)]
        yield pa.record_batch(columns, ["high", "low", "rank", "text_no", "start"])


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    pairs = zip(iter_utf8_bytes(texts), span_lists.tolist())
    results = [
        _remove_spans(text, spans) if spans else (None, 0) for text, spans in pairs
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "n_removed": pa.int64()}))


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    words = WORD_WITH_WHITESPACE_PATTERN.findall(text)
    removal_mask = _span_mask(spans, len(words))
    indent = text[: len(text) - len(text.lstrip())]
    kept_words = [
        word for word, is_removed in zip(words, removal_mask.tolist()) if not is_removed
    ]
    return indent + b"".join(kept_words) if kept_words else b"", len(words) - len(
        kept_words
    )


def _span_mask(spans: list[dict], size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by `spans`. A null `end` extends to `size`."""
    mask = np.zeros(size, bool)
    for span in spans:
        mask[span["start"] : span["end"]] = True
    return mask
