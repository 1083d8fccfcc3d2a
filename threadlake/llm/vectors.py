"""Shared embedding utilities: input validation, bounded sampling and tiled comparison."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from threadlake.llm.batches import list_offsets
from threadlake.llm.frames import draw

# Maximum number of vector components collected to fit an index (64 MB as doubles).
SAMPLE_VALUES = 2**23


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one row per non-null `vec_id`, with a null `embedding` if it has no valid vector.

    A vector is valid if it is non-zero and all its components are finite. If an id has several
    valid vectors, the greatest in array order is kept.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    valid_embedding = when(
        is_finite & exists(embedding, lambda value: value != 0), embedding
    )
    df = vectors.select(
        col("vec_id").cast("bigint"), valid_embedding.alias("embedding")
    )
    return (
        df.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max(embedding).alias("embedding"))
    )


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert the vectors to a matrix of doubles, one per row, zero-padding shorter vectors."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), width))
    mask = np.arange(width) < np.diff(list_offsets(embeddings))[:, None]
    matrix[mask] = embeddings.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class Extent:
    """The number of vectors in a table and their maximum dimension."""

    count: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Extent":
        count, width = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
        return cls(count, width or 1)


def sample_matrix(vectors: DataFrame, extent: Extent, max_rows: int) -> np.ndarray:
    """Collect up to `max_rows` vectors into a matrix, sampled by a hash of their ids."""
    sample = draw(
        vectors.select("vec_id", "embedding"), "vec_id", max_rows, extent.count
    )
    return as_matrix(sample.select("embedding").toArrow()["embedding"], extent.width)


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    num_blocks: tuple[Column, Column],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Call `compare` once for each pair of a `left` block and a `right` block.

    Each side is hash-partitioned by `vec_id` into its `num_blocks` blocks, separately for each
    group of the `within` columns. A task holds only two blocks at a time, regardless of group size.
    """

    def assign_tiles(df: DataFrame, side: int) -> DataFrame:
        block = pmod(xxhash64("vec_id"), num_blocks[side])
        other_blocks = explode(
            sequence(lit(0), num_blocks[1 - side].cast("bigint") - 1)
        )
        return df.withColumn(f"block_{side}", block).withColumn(
            f"block_{1 - side}", other_blocks
        )

    tile_keys = [*within, "block_0", "block_1"]
    pairs = (
        assign_tiles(left, 0)
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(right, 1).groupBy(*tile_keys))
    )
    return pairs.applyInArrow(compare, schema)
