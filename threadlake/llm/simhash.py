"""SimHash near-duplicate detection using deletion variants of fingerprint segments.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one
segment differs by at most one bit. Each segment is therefore indexed once per bit, with that bit
masked out. Fingerprints that share a variant are verified as candidates, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from threadlake.llm.batches import iter_utf8_bytes, list_offsets
from threadlake.llm.components import connected_components, spanning_edges
from threadlake.llm.frames import (
    Materializer,
    row_key,
    salted_join,
    store,
    text_or_empty,
    workspace,
)
from threadlake.operators.joins import lookup_join
from threadlake.operators.rows import get_unused_column_name

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

BLOCK_SIZE = 512
SHINGLE_BATCH_SIZE = 2**15
PAIR_BATCH_SIZE = 2**20


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row with `doc_id` and `text`.

    Fingerprints match when they differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Null or blank text has fingerprint 0 and is matched
    like any other. Duplicate rows are preserved. Rows with a null id are matched too, but never
    supply the `component_id`, which is null if every id in the component is null. Other columns
    are ignored.
    """
    fingerprints = store(
        documents.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    with workspace(documents.sparkSession) as materialize:
        first_rows = _first_by_fingerprint(
            fingerprints, col("doc_id"), max_distance, block_size, materialize
        )
        component_ids = first_rows.groupBy("root").agg(
            F.min("first").alias("component_id")
        )
        groups = lookup_join(first_rows, component_ids, "root", spread_by="fingerprint")
        groups = store(groups.select("fingerprint", "component_id"))
    grouped = lookup_join(fingerprints, groups, "fingerprint", spread_by="doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept. Null ids sort last and ties are broken by a digest
    of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    sort_key = struct(
        col("doc_id").isNull().alias("last"), "doc_id", row_key().alias("key")
    )
    fingerprints = documents.select(
        sort_key.alias("order"), fingerprint(shingle_words).alias("fingerprint")
    )
    key_col = get_unused_column_name(documents, "key")
    with workspace(documents.sparkSession) as materialize:
        first_rows = _first_by_fingerprint(
            materialize(fingerprints),
            col("order"),
            max_distance,
            block_size,
            materialize,
        )
        retained_keys = store(
            first_rows.groupBy("root")
            .agg(F.min("first")["key"].alias(key_col))
            .select(key_col)
        )
    distinct = documents.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct.join(retained_keys, key_col, "left_semi").drop(key_col)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the `text` column, reinterpreted as a signed 64-bit integer."""

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    return compute_fingerprints(text_or_empty())


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return (`node`, `root`) edges over the distinct `fingerprint` values that form the same
    connected components as all pairs within `max_distance`.

    Fingerprints that share a variant are compared in blocks of about `block_size`. A skewed
    variant is split into multiple blocks, and each pair of blocks is a unit of work for a task.
    """
    # A small fingerprint file explodes into a large index, so its input splits give too few tasks.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    index = repartitioned.select(
        "*", posexplode(_masked_variants(max_distance)).alias("bit", "rest")
    )
    variant_cols = ["bit", "rest"]
    skewed_variants = materialize(
        index.groupBy(*variant_cols).count().filter(col("count") > block_size)
    )
    block_counts = skewed_variants.select(
        *variant_cols, ceil(col("count") / block_size).alias("blocks")
    )
    blocks = materialize(
        salted_join(
            index, block_counts, skewed_variants, spread_by="fingerprint", how="left"
        )
        .fillna({"blocks": 1})
        .groupBy(
            *variant_cols,
            "blocks",
            pmod(xxhash64("fingerprint"), "blocks").alias("block"),
        )
        .agg(collect_list("fingerprint").alias("members"))
        .filter((F.size("members") > 1) | (col("blocks") > 1))
    )

    block, members = col("block"), col("members")
    other_block = explode(sequence(lit(0), col("blocks") - 1)).alias("other")
    replicated = blocks.filter(col("blocks") > 1).select("*", other_block)
    low = replicated.filter(block < col("other")).select(
        *variant_cols, block, "other", members
    )
    high = replicated.filter(block > col("other")).select(
        *variant_cols, "other", block, members
    )
    join_keys = [*variant_cols, "low", "high"]
    cross_block = (
        low.toDF(*join_keys, "left")
        .join(high.toDF(*join_keys, "right"), join_keys)
        .select("left", "right")
    )
    within_block = blocks.select(members.alias("left"), members.alias("right"))
    verify = partial(_verify_candidates, max_distance=max_distance)
    return within_block.union(cross_block).mapInArrow(
        verify, "node bigint, root bigint"
    )


def _first_by_fingerprint(
    fingerprints: DataFrame,
    sort_key: Column,
    max_distance: int,
    block_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each distinct `fingerprint`, its minimum sort key (`first`) and component `root`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance, block_size, materialize),
        materialize,
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _masked_variants(max_distance: int) -> Column:
    """Return the fingerprint's deletion variants: each is one segment with one bit masked out."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    segments = np.array_split(
        np.int64(1) << np.arange(FINGERPRINT_BITS), max_distance // 2 + 1
    )
    masks = []
    if max_distance % 2 == 0:
        # If all other segments differ in two bits, the last must match and needs no wildcard.
        masks.append(segments.pop().sum())
    masks += [segment.sum() ^ bit for segment in segments for bit in segment]
    return array(*(col("fingerprint").bitwiseAND(int(mask)) for mask in masks))


def _verify_candidates(
    block_pairs: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in block_pairs:
        forests = []
        for left, right in _stack_block_pairs(batch["left"], batch["right"]):
            diff_bits = (left[:, :, None] ^ right[:, None, :]).view(np.uint64)
            is_match = (diff_bits != 0) & (np.bitwise_count(diff_bits) <= max_distance)
            pair_idx, left_idx, right_idx = np.nonzero(is_match)
            forests.append(
                spanning_edges(left[pair_idx, left_idx], right[pair_idx, right_idx])
            )
        yield pa.record_batch(
            list(spanning_edges(*np.hstack(forests))), ["node", "root"]
        )


def _stack_block_pairs(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[list[np.ndarray]]:
    """Yield stacks of same-shaped block pairs for vectorized comparison."""
    sides = [(side.flatten().to_numpy(), list_offsets(side)) for side in (left, right)]
    left_sizes, right_sizes = (np.diff(offsets) for _, offsets in sides)
    for shape in set(zip(left_sizes.tolist(), right_sizes.tolist())):
        rows = np.flatnonzero((left_sizes == shape[0]) & (right_sizes == shape[1]))
        for chunk in np.array_split(
            rows, 1 + len(rows) * shape[0] * shape[1] // PAIR_BATCH_SIZE
        ):
            yield [
                values[offsets[chunk, None] + np.arange(size)]
                for (values, offsets), size in zip(sides, shape)
            ]
