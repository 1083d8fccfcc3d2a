"""A count-min sketch that is built per partition, merged by a shuffle and held in a DataFrame.

All counters for a key are in one small block, and the block count scales with the number of keys.
Accuracy is therefore independent of corpus size, and the sketch is queried with a regular join
and never has to fit on one machine.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    least,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    size,
)

from threadlake.llm.frames import salted_join

DEPTH = 3
WIDTH_BITS = 10
WIDTH = 2**WIDTH_BITS
COUNTERS_PER_BLOCK = DEPTH * WIDTH
# At this load factor, about 1 in 170 keys that occur once is overestimated.
KEYS_PER_BLOCK = 200
BLOCKS_PER_SHARD = 1024
COUNTERS_PER_SHARD = BLOCKS_PER_SHARD * COUNTERS_PER_BLOCK
KEYS_PER_SKETCH = 2**20
MAX_COUNTER_VALUE = 127


class CountMinSketch:
    """A count-min sketch over `hashes`, an array column of uniformly distributed 64-bit hashes."""

    def __init__(self, rows: DataFrame):
        num_hashes = rows.agg(F.sum(size("hashes"))).first()[0] or 0
        self.blocks = num_blocks = num_hashes // KEYS_PER_BLOCK + 1

        def build_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_partition_sketch(hashes, num_blocks)
                for hashes in _buffer_hashes(batches)
            )

        def merge_sketches(sketches: pa.Table) -> pa.Table:
            return _merge_shard(sketches, num_blocks)

        partial_sketches = rows.select("hashes").mapInArrow(
            build_sketches, "shard long, cells binary, counts binary"
        )
        self.table = partial_sketches.groupBy("shard").applyInArrow(
            merge_sketches, "block long, counters array<byte>"
        )

    def with_estimate(self, rows: DataFrame, spread_by: str = "hash") -> DataFrame:
        """Add `estimate`, an upper bound on the count of each `hash`, capped at `MAX_COUNTER_VALUE`.

        If many rows may share a hash, set `spread_by` to a column that varies among them to salt
        the join.
        """
        block = shiftrightunsigned("hash", DEPTH * WIDTH_BITS) % self.blocks
        cells = (
            row * WIDTH + pmod(shiftright("hash", row * WIDTH_BITS), lit(WIDTH))
            for row in range(DEPTH)
        )
        counters = (get("counters", cell.cast("int")) for cell in cells)
        keyed_df = rows.withColumn("block", block)
        joined_df = salted_join(
            keyed_df, self.table, keyed_df.groupBy("block").count(), spread_by, "left"
        )
        estimate = coalesce(least(*counters), lit(0))
        return joined_df.select(*rows.columns, estimate.alias("estimate"))


def _buffer_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's hashes in chunks, flushing when the buffer reaches `KEYS_PER_SKETCH`."""
    buffer = np.empty(0, np.uint64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, batch["hashes"].flatten().to_numpy().view(np.uint64)]
        )
        if len(buffer) >= KEYS_PER_SKETCH:
            yield buffer
            buffer = buffer[:0]
    if len(buffer):
        yield buffer


def _build_partition_sketch(hashes: np.ndarray, num_blocks: int) -> pa.RecordBatch:
    """Build a sparse sketch of the non-zero counters, with one row per shard."""
    block_offsets = (hashes >> DEPTH * WIDTH_BITS) % num_blocks * COUNTERS_PER_BLOCK
    cell_indices = [
        block_offsets + row * WIDTH + (hashes >> row * WIDTH_BITS) % WIDTH
        for row in range(DEPTH)
    ]
    cells, counts = np.unique(cell_indices, return_counts=True)
    shards, shard_starts = np.unique(cells // COUNTERS_PER_SHARD, return_index=True)

    def pack_by_shard(values: np.ndarray) -> list[bytes]:
        return [chunk.tobytes() for chunk in np.split(values, shard_starts[1:])]

    return pa.record_batch(
        {
            "shard": shards.astype(np.int64),
            "cells": pack_by_shard((cells % COUNTERS_PER_SHARD).astype(np.int32)),
            "counts": pack_by_shard(
                np.minimum(counts, MAX_COUNTER_VALUE).astype(np.uint8)
            ),
        }
    )


def _merge_shard(sketches: pa.Table, num_blocks: int) -> pa.Table:
    first_block = sketches["shard"][0].as_py() * BLOCKS_PER_SHARD
    block_ids = np.arange(first_block, min(first_block + BLOCKS_PER_SHARD, num_blocks))
    counters = np.zeros(len(block_ids) * COUNTERS_PER_BLOCK, np.uint8)
    for packed_cells, packed_counts in zip(sketches["cells"], sketches["counts"]):
        cells = np.frombuffer(packed_cells.as_py(), np.int32)
        counts = np.frombuffer(packed_counts.as_py(), np.uint8)
        counters[cells] = np.minimum(counters[cells] + counts, MAX_COUNTER_VALUE)
    offsets = np.arange(len(block_ids) + 1, dtype=np.int32) * COUNTERS_PER_BLOCK
    block_counters = pa.ListArray.from_arrays(offsets, counters.view(np.int8))
    return pa.table({"block": block_ids, "counters": block_counters})
