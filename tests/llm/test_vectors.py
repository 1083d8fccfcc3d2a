"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.rows import (
    embeddings,
    reference_components,
    stored_rows,
    count_row_occurrences,
)
from threadlake.llm import queries
from threadlake.llm.embedding_dedup import near_duplicate_vectors
from threadlake.llm.neighbours import CONFIDENCE, OneBitCoder, nearest_neighbours

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
]


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def round_to_float32(vectors):
    return vectors.astype(np.float32).astype(np.float64)


def reference_duplicates(vectors) -> Counter:
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    return Counter(
        (n, adjacency[n].sum(), root, root == n) for n, root in roots.items()
    )


def test_skewed_cell_is_split_without_missing_or_duplicate_links(spark, no_broadcast):
    rng = np.random.default_rng(0)
    cluster = 1 + 0.25 * rng.standard_normal((50, 8))
    background = rng.standard_normal((50, 8))
    vectors = round_to_float32(
        np.vstack([background, cluster, cluster[:20], 3 * cluster[:9]])
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = near_duplicate_vectors(df, cells_visited=99, block_size=16)
    assert count_row_occurrences(result_df) == reference_duplicates(vectors)


def test_near_duplicate_cluster_spanning_many_cells_keeps_all_links(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((30_000, 64))
    vectors[::3] = vectors[0] + 0.1 * rng.standard_normal((10_000, 64))
    unit_vectors = l2_normalise(round_to_float32(vectors))
    link_counts = np.hstack(
        [
            (chunk @ unit_vectors.T >= 0.95).sum(axis=1) - 1
            for chunk in np.split(unit_vectors, 100)
        ]
    )
    result_df = near_duplicate_vectors(
        embeddings(spark, list(enumerate(vectors.tolist())))
    )
    rows = sorted(result_df.collect())
    assert sum(row.n_links for row in rows) == link_counts.sum()
    assert [row.n_links for row in rows] == link_counts.tolist()
    assert [row.component_id for row in rows] == [
        n if n % 3 else 0 for n in range(30_000)
    ]


def test_finds_all_pairs_far_from_every_centroid(spark):
    rng = np.random.default_rng(5)
    # A shared direction brings the centroids close to each other, but not close to the vectors.
    bases = l2_normalise(1.3 + rng.standard_normal((2000, 64)))
    noise = rng.standard_normal((2000, 64))
    orthogonal = l2_normalise(
        noise - bases * (noise * bases).sum(axis=1, keepdims=True)
    )
    vectors = round_to_float32(
        np.vstack([bases, 0.9501 * bases + np.sqrt(1 - 0.9501**2) * orthogonal])
    )
    result_df = near_duplicate_vectors(
        embeddings(spark, list(enumerate(vectors.tolist())))
    )
    assert result_df.filter("n_links > 0").count() == 4000
    assert count_row_occurrences(result_df) == reference_duplicates(vectors)


def test_links_pairs_just_above_similarity_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    bases = l2_normalise(rng.standard_normal((2000, 64)))
    noise = rng.standard_normal((2000, 64))
    orthogonal = l2_normalise(
        noise - bases * (noise * bases).sum(axis=1, keepdims=True)
    )
    cosines = np.tile([0.9501, 0.9499], 1000)[:, None]
    vectors = np.vstack([bases, cosines * bases + np.sqrt(1 - cosines**2) * orthogonal])
    rows = near_duplicate_vectors(
        embeddings(spark, list(enumerate(vectors.tolist())))
    ).collect()
    linked_rows = [row for row in rows if row.n_links]
    assert all(row.vec_id % 2 == 0 and row.n_links == 1 for row in linked_rows)
    assert all(row.component_id == row.vec_id % 2000 for row in linked_rows)
    assert len(linked_rows) >= 0.99 * 2000


def test_deduplication_handles_edge_case_vectors(spark):
    rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, None),
        (11, [2.0]),
        (12, [1.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (13, [3e38, -3e38]),
        *enumerate(INVALID_EMBEDDINGS),
        (6, [0.0, -0.0]),
    ]
    singletons = [(n, 0, n, True) for n in [*range(7), 13]]
    duplicates = [(10, 2, 10, True), (11, 2, 10, False), (12, 2, 10, False)]
    assert count_row_occurrences(
        near_duplicate_vectors(embeddings(spark, rows))
    ) == Counter(singletons + duplicates)


def test_stored_embedding_duplicates_match_brute_force(spark, corpus_dir):
    rows = sorted(stored_rows(corpus_dir, "embeddings", "vec_id", "embedding"))
    expected = reference_duplicates(np.array([vector for _, vector in rows]))
    assert (
        count_row_occurrences(queries.embedding_duplicates(spark, corpus_dir))
        == expected
    )


def test_inner_product_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(2)
    vectors = 2 + rng.standard_normal((500, 48)) * rng.uniform(0.1, 5, (500, 1))
    query_vectors = rng.standard_normal((200, 48))
    coder = OneBitCoder.fit(vectors)
    estimates, std_errors = np.stack(
        list(coder.estimate(coder.encode(vectors), query_vectors)), axis=1
    )
    z_scores = (estimates - query_vectors @ vectors.T) / std_errors
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.1
    assert np.mean(z_scores < -CONFIDENCE) < 0.01


def compute_recall(neighbour_rows, vectors, query_ids, k) -> float:
    """Validate the neighbours' scores and ranking, then return recall@k."""
    rows_by_query = defaultdict(list)
    for row in sorted(neighbour_rows, key=lambda row: row.rank):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [r.score for r in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], rel=1e-12
        )
        scores[query_id] = -np.inf
        hits += len(
            {*np.argsort(-scores, kind="stable")[:k]} & {row.vec_id for row in rows}
        )
    return hits / (k * len(rows_by_query))


def test_neighbour_recall_across_blocks_with_duplicates_and_unequal_norms(spark):
    rng = np.random.default_rng(3)
    vectors = round_to_float32(
        0.5 + rng.standard_normal((3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    )
    vectors[::3] = 3 * vectors[0].round()
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = nearest_neighbours(
        df.filter("vec_id % 5 = 0"), df, 10, block_values=32 * 400
    )
    assert compute_recall(result_df.collect(), vectors, range(0, 3000, 5), 10) >= 0.99


def test_neighbour_recall_on_stored_embeddings(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    rows = sorted(stored_rows(data_dir, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    result_df = queries.nearest_vectors(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(result_df.collect(), vectors, range(0, len(rows), 20), 20)
        >= 0.99
    )


def test_neighbour_search_handles_edge_case_vectors(spark):
    rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [2.0]),
        (12, [0.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = embeddings(spark, [*rows, *enumerate(INVALID_EMBEDDINGS)])
    result_df = nearest_neighbours(df.filter("vec_id < 11"), df, 20)
    assert count_row_occurrences(result_df) == Counter(
        [(10, 1, 11, 2.0), (10, 2, 12, 2.0)]
    )


def test_empty_inputs_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert not near_duplicate_vectors(empty_df).collect()
    for query_df, corpus_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert not nearest_neighbours(query_df, corpus_df, 3).collect()
