"""Near-duplicate detection for embeddings, by cosine similarity within spherical k-means cells.

Each vector is a member of its nearest centroid's cell. As a query, it also probes every cell whose
boundary with its own is within half the maximum match distance. When a matching pair straddles a
boundary, at least one of the two is that close to it. No match is therefore missed, even though
queries are only compared with members of the cells they probe.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    xxhash64,
)

from threadlake.llm import vectors as vec
from threadlake.llm.batches import list_offsets, sizes_to_offsets
from threadlake.llm.components import connected_components, spanning_edges
from threadlake.llm.frames import Materializer, store, join_lookup, workspace

MIN_COSINE = 0.95
NUM_PROBES = 6
BLOCK_SIZE = 4096

SAMPLE_PER_CELL = 40
KMEANS_ITERATIONS = 8
DOT_PRODUCTS_PER_BATCH = 2**20
# Floating-point error may add a probe, but must never drop one.
BOUNDARY_TOLERANCE = 1e-6


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cells_visited: int = NUM_PROBES,
    block_size: int = BLOCK_SIZE,
    max_sample_values: int = vec.SAMPLE_VALUES,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows, returning `vec_id`, `n_links`, `component_id`, `kept`.

    Two vectors match if their double-precision cosine similarity is at least `min_cosine`.
    `component_id` is the smallest id in the connected component, and that vector is marked `kept`.
    Centroids are fitted on at most `max_sample_values` scalar values, and each vector probes at
    least its `cells_visited` nearest cells. Both settings affect only performance, not the result.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing.
    Shorter vectors are zero-padded. Duplicate ids count as one vector (see `deduplicate_by_id`),
    rows with a null id are dropped, and other columns are ignored.
    """
    embedding = col("embedding")
    embedding_hash = when(
        embedding.isNotNull(),
        array(*(xxhash64(lit(seed), embedding) for seed in (0, 1))),
    )
    with workspace(vectors.sparkSession) as materialize:
        keyed_df = materialize(
            vec.deduplicate_by_id(vectors).withColumn("key", embedding_hash)
        )
        # Collapse exact duplicates to their smallest id so they are compared only once.
        dedup_aggs = F.min("vec_id").alias("vec_id"), any_value(embedding).alias(
            "embedding"
        )
        distinct_df = materialize(
            keyed_df.dropna()
            .groupBy("key")
            .agg(*dedup_aggs, count("*").alias("copies"))
        )
        edges = materialize(
            _find_similarity_edges(
                distinct_df,
                min_cosine,
                cells_visited,
                block_size,
                max_sample_values,
                materialize,
            )
        )
        groups = (
            distinct_df.select("key", col("vec_id").alias("node"), "copies")
            .join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(connected_components(edges, materialize), "node", "left")
        )
        result = join_lookup(
            keyed_df,
            col("key"),
            materialize(groups),
            _dedup_result_columns,
            spread_by="vec_id",
        )
        return store(result.select("vec_id", "n_links", "component_id", "kept"))


def spherical_kmeans(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit unit-length centroids, each the mean direction of the rows assigned to it."""
    points = _l2_normalise(sample)
    centroids = points[:num_cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_cell(points, centroids), points)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _l2_normalise(sums[is_nonzero])
    return centroids


def _dedup_result_columns(group: Column) -> dict[str, Column]:
    n_links = group["copies"] - 1 + coalesce(group["links"], lit(0))
    component_id = coalesce(group["root"], group["node"], "vec_id")
    return {
        "n_links": coalesce(n_links, lit(0)),
        "component_id": component_id,
        "kept": component_id == col("vec_id"),
    }


def _find_similarity_edges(
    distinct_df: DataFrame,
    min_cosine: float,
    cells_visited: int,
    block_size: int,
    max_sample_values: int,
    materialize: Materializer,
) -> DataFrame:
    """Return a local `root` and partial match count (`links`) per tile and matched `node`."""
    schema = "node bigint, root bigint, links bigint"
    extent = vec.Extent.of(distinct_df)
    if not extent.count:
        return distinct_df.sparkSession.createDataFrame([], schema)
    # About sqrt(n) cells balances the cost of cell assignment and pairwise comparison.
    num_cells = math.isqrt(extent.count)
    sample_size = max(
        1, min(num_cells * SAMPLE_PER_CELL, max_sample_values // extent.width)
    )
    centroids = spherical_kmeans(
        vec.sample_matrix(distinct_df, extent, sample_size), num_cells
    )
    centroids_bc = distinct_df.sparkSession.sparkContext.broadcast(centroids)
    min_probes = min(cells_visited, len(centroids))

    @arrow_udf("struct<home int, cells array<int>>")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        points = _l2_normalise(vec.as_matrix(embeddings, extent.width))
        nearest_cells = _nearest_cell(points, centroids_bc.value)
        probe_cells = _select_probe_cells(
            points, nearest_cells, centroids_bc.value, min_cosine, min_probes
        )
        return pa.StructArray.from_arrays(
            [pa.array(nearest_cells), probe_cells], ["home", "cells"]
        )

    def compare_tile(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _find_tile_edges(members, queries, extent.width, min_cosine)

    vector_cols = "vec_id", "embedding", "copies"
    assigned_df = materialize(
        distinct_df.withColumn("place", assign_cells("embedding")).select(
            *vector_cols, "place.*"
        )
    )
    probes = assigned_df.select(*vector_cols, "home", explode("cells").alias("cell"))
    is_member = col("cell") == col("home")
    # Safe to broadcast: one row per centroid, so no more rows than the sample.
    cell_sizes = probes.groupBy("cell").agg(
        count_if(is_member).alias("lives"), count("*").alias("all")
    )
    cell_sizes = broadcast(materialize(cell_sizes.filter(col("lives") > 0)))
    members = assigned_df.withColumnRenamed("home", "cell").join(cell_sizes, "cell")
    members, queries = members.toDF(*members.columns), probes.join(cell_sizes, "cell")
    block_counts = ceil(col("lives") / block_size), ceil(col("all") / block_size)
    return vec.compare_in_tiles(
        members, queries, block_counts, compare_tile, schema, within=("cell",)
    )


def _find_tile_edges(
    members: pa.Table, queries: pa.Table, dim: int, min_cosine: float
) -> pa.Table:
    combined = pa.concat_tables([members, queries], promote_options="default")
    num_members = len(members)
    ids, nodes = np.unique(combined["vec_id"].to_numpy(), return_inverse=True)
    points = vec.as_matrix(combined["embedding"], dim)
    copy_counts = combined["copies"].to_numpy()
    query_cells, query_cell_indices = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    is_probed = _probe_mask(members["cells"].combine_chunks(), query_cells)
    match_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for member_rows, query_rows, is_match in _iter_similar_pairs(
        points, num_members, min_cosine
    ):
        is_match &= nodes[member_rows, None] != nodes[query_rows]
        # Queries count every match. To avoid double counting, a member only counts queries
        # from cells that it does not probe itself.
        is_one_way = (
            is_match
            & ~is_probed[member_rows][:, query_cell_indices[query_rows - num_members]]
        )
        match_counts[nodes[query_rows]] += copy_counts[member_rows] @ is_match
        match_counts[nodes[member_rows]] += is_one_way @ copy_counts[query_rows]
        roots = _merge_components(
            roots, nodes[member_rows], nodes[query_rows], is_match
        )
    edges = pa.table({"node": ids, "root": ids[roots], "links": match_counts})
    return edges.filter((match_counts > 0) | (ids[roots] != ids))


def _probe_mask(probe_cells: pa.ListArray, target_cells: np.ndarray) -> np.ndarray:
    """Return a mask of which of the sorted `target_cells` each list in `probe_cells` contains."""
    row_indices = np.repeat(
        np.arange(len(probe_cells)), np.diff(list_offsets(probe_cells))
    )
    cell_ids = probe_cells.flatten().to_numpy()
    mask = np.zeros((len(probe_cells), len(target_cells)), bool)
    is_target = np.isin(cell_ids, target_cells)
    mask[row_indices[is_target], np.searchsorted(target_cells, cell_ids[is_target])] = (
        True
    )
    return mask


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, is_match: np.ndarray
) -> np.ndarray:
    """Return each node's root after connecting the `left` and `right` pairs set in `is_match`.

    Each iteration takes one cross-component edge per node, so the full edge list is never built.
    """
    while (is_unmerged := is_match & (roots[left, None] != roots[right])).any():
        row_mask = is_unmerged.any(axis=1)
        column_mask = is_unmerged.any(axis=0)
        src = np.hstack([np.arange(len(roots)), left[row_mask], right[column_mask]])
        dst = np.hstack(
            [
                roots,
                right[is_unmerged.argmax(1)[row_mask]],
                left[is_unmerged.argmax(0)[column_mask]],
            ]
        )
        _, roots = spanning_edges(src, dst)
    return roots


def _iter_similar_pairs(
    points: np.ndarray, num_members: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of member indices, query indices and a mask of pairs reaching `min_cosine`.

    The first `num_members` rows of `points` are members and the rest are queries.
    """
    points = _rescale_rows(points)
    norms = np.linalg.norm(points, axis=1)
    batch_size = max(1, DOT_PRODUCTS_PER_BATCH // max(num_members, 1))
    for start in range(num_members, len(points), batch_size):
        batch = slice(start, start + batch_size)
        cosines = (
            points[:num_members]
            @ points[batch].T
            / np.outer(norms[:num_members], norms[batch])
        )
        is_match = cosines >= min_cosine
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        yield rows, start + columns, is_match[rows][:, columns]


def _nearest_cell(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(points), np.int32)
    batch_size = max(1, DOT_PRODUCTS_PER_BATCH // len(centroids))
    for start in range(0, len(points), batch_size):
        nearest[start : start + batch_size] = (
            points[start : start + batch_size] @ centroids.T
        ).argmax(axis=1)
    return nearest


def _select_probe_cells(
    points: np.ndarray,
    nearest_cells: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    min_probes: int,
) -> pa.ListArray:
    """Return the cells to probe for each point, including its own.

    A point x with nearest centroid h is dot(x, h - c) / |h - c| from the boundary between h and
    centroid c. If y is assigned to c, their distances to that boundary sum to at most |x - y|.
    """
    probe_radius = math.sqrt(max(0.0, 2 - 2 * min_cosine)) / 2
    batch_size = max(1, DOT_PRODUCTS_PER_BATCH // len(centroids))
    chunks = []
    for start in range(0, len(points), batch_size):
        cosines = points[start : start + batch_size] @ centroids.T
        nearest = nearest_cells[start : start + batch_size]
        margins = np.take_along_axis(cosines, nearest[:, None], axis=1) - cosines
        centroid_distances = np.sqrt(
            np.maximum(0, 2 - 2 * centroids[nearest] @ centroids.T)
        )
        is_probed = margins <= probe_radius * centroid_distances + BOUNDARY_TOLERANCE
        np.put_along_axis(
            is_probed,
            margins.argpartition(min_probes - 1)[:, :min_probes],
            True,
            axis=1,
        )
        offsets = pa.array(sizes_to_offsets(is_probed.sum(axis=1)), pa.int32())
        chunks.append(
            pa.ListArray.from_arrays(
                offsets, pa.array(is_probed.nonzero()[1], pa.int32())
            )
        )
    return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()


def _rescale_rows(points: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosines are unchanged."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    points = _rescale_rows(points)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
