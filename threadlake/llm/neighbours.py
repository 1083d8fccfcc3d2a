"""Maximum inner product search using randomly rotated one-bit codes.

Each vector is quantised to the signs of its rotated offset from a centroid, plus two correction
factors. These give an unbiased estimate of any inner product and an error bound (Gao and Long,
"RaBitQ", 2024). Only vectors whose upper bound could place them in the top k are scored exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, desc, lit, row_number

from threadlake.llm import vectors as vec
from threadlake.llm.batches import unflatten_bytes, flatten_bytes
from threadlake.llm.frames import store

MIN_BITS = 256
# The error bound in standard deviations. About 1 in 160 estimates is too low by more than this.
CONFIDENCE = 2.5
CENTROID_SAMPLE_SIZE = 4096
# The number of vector components per query or index block (8 MB as doubles).
BLOCK_VALUES = 2**20
QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class OneBitCoder:
    """A one-bit quantiser: a `centre`, and a `rotation` into code space with orthonormal rows."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, min_bits: int = MIN_BITS, seed: int = 0
    ) -> "OneBitCoder":
        dim = sample.shape[1]
        num_bits = 8 * math.ceil(max(min_bits, dim) / 8)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, dim))
        )
        return cls(np.median(sample, axis=0) if len(sample) else np.zeros(dim), basis.T)

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Encode each row as packed `bits`, a `scale` factor for estimates, and `spread`, the
        standard error of the estimate for a unit-length query."""
        rotated = (vectors - self.centre) @ self.rotation
        num_bits = rotated.shape[1]
        squared_norm = np.square(rotated).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros_like(l1_norm), where=l1_norm > 0
        )
        std_error = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norm, 0) / (num_bits - 1)
        )
        packed = unflatten_bytes(
            np.packbits(rotated > 0), np.arange(len(vectors) + 1) * (num_bits // 8)
        )
        return pa.StructArray.from_arrays(
            [packed, scale, std_error], ["bits", "scale", "spread"]
        )

    def estimate(
        self, codes: pa.StructArray, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner products with `codes` and their standard errors."""
        bits = np.unpackbits(flatten_bytes(codes.field("bits"))[0]).astype(np.float32)
        signs = 2 * bits.reshape(len(codes), self.rotation.shape[1]) - 1
        scale = codes.field("scale").to_numpy()
        std_error = codes.field("spread").to_numpy()
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[start : start + QUERY_BATCH_SIZE]
            norms = np.linalg.norm(batch, axis=1)
            sign_products = (batch / norms[:, None] @ self.rotation).astype(
                np.float32
            ) @ signs.T
            for sign_product, norm, centroid_product in zip(
                sign_products, norms, batch @ self.centre
            ):
                yield centroid_product + norm * scale * sign_product, norm * std_error


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_values: int = BLOCK_VALUES,
    centroid_sample_size: int = CENTROID_SAMPLE_SIZE,
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query.

    Both inputs have `vec_id` and `embedding`, and a query never matches its own id. Returns
    `query_id`, `rank` (1-based), `vec_id` and `score`, the exact inner product in double precision;
    ties go to the smaller id. The centroid is fitted on `centroid_sample_size` vectors. All vectors
    are encoded, and every index block is compared with every query block.

    Rows with a null id, a null, empty or zero vector, or a null or non-finite component are
    excluded. Shorter vectors are treated as zero-padded. Rows are deduplicated by id (see
    `deduplicate_by_id`), and other columns are ignored.
    """
    queries, vectors = (
        store(vec.deduplicate_by_id(df).dropna()) for df in (queries, vectors)
    )
    query_extent = vec.Extent.of(queries)
    index_extent = vec.Extent.of(vectors)
    dim = max(query_extent.width, index_extent.width)
    sample = vec.sample_matrix(
        vectors, vec.Extent(index_extent.count, dim), centroid_sample_size
    )
    broadcast_coder = vectors.sparkSession.sparkContext.broadcast(
        OneBitCoder.fit(sample)
    )

    @arrow_udf("bits binary, scale double, spread double")
    def encode_udf(embeddings: pa.Array) -> pa.Array:
        return broadcast_coder.value.encode(vec.as_matrix(embeddings, dim))

    def search(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_tile(
            query_block, index_block, broadcast_coder.value, k, confidence
        )

    block_counts = tuple(
        lit(1 + extent.count * dim // block_values)
        for extent in (query_extent, index_extent)
    )
    index = vectors.withColumn("code", encode_udf("embedding"))
    schema = "query_id bigint, vec_id bigint, score double"
    candidates = vec.compare_in_tiles(queries, index, block_counts, search, schema)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_tile(
    queries: pa.Table, index: pa.Table, coder: OneBitCoder, k: int, confidence: float
) -> pa.Table:
    """Return the top `k` matches for each query within one block of the index."""
    dim = len(coder.centre)
    query_matrix, index_matrix = (
        vec.as_matrix(table["embedding"], dim) for table in (queries, index)
    )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = index["vec_id"].to_numpy()
    estimates = coder.estimate(index["code"].combine_chunks(), query_matrix)
    neighbour_ids, scores = [], []
    for query_id, query, (estimate, std_error) in zip(
        query_ids, query_matrix, estimates
    ):
        candidates = np.flatnonzero(vec_ids != query_id)
        if len(candidates) > k:
            # Prune vectors whose upper bound is below every exact score in the estimated top k.
            estimated_top_k = candidates[np.argpartition(estimate[candidates], -k)[-k:]]
            threshold = (index_matrix[estimated_top_k] * query).sum(axis=1).min()
            keep_mask = estimate + confidence * std_error >= threshold - 1e-9 * abs(
                threshold
            )
            keep_mask[estimated_top_k] = True
            candidates = candidates[keep_mask[candidates]]
        # Summing row by row gives equal vectors equal scores, which a matrix product may not.
        exact_scores = (index_matrix[candidates] * query).sum(axis=1)
        top_k = np.lexsort((vec_ids[candidates], -exact_scores))[:k]
        neighbour_ids.append(vec_ids[candidates[top_k]])
        scores.append(exact_scores[top_k])
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(ids) for ids in neighbour_ids]),
            "vec_id": np.concatenate([np.empty(0, np.int64), *neighbour_ids]),
            "score": np.concatenate([np.empty(0), *scores]),
        }
    )
