"""Tests for SimHash and substring deduplication and their helpers, against brute-force references."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    explode,
    least,
    lit,
    when,
    xxhash64,
)

from tests.compare import assert_matches_sql
from tests.llm.rows import (
    documents,
    edge_case_rows,
    generate_text,
    reference_components,
    stored_rows,
    count_row_occurrences,
)
from threadlake.llm import queries, simhash
from threadlake.llm.components import connected_components
from threadlake.llm.count_min import MAX_COUNTER_VALUE, CountMinSketch
from threadlake.llm.frames import store
from threadlake.llm.substring_dedup import remove_repeats, window_hashes


def split_words(text) -> list[bytes]:
    return (text or "").encode().split()


def reference_simhash(text) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hash_counts = Counter(
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = (
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def reference_roots(fingerprints, max_distance=4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = [
        (src, dst)
        for src, dst in pairs
        if ((src ^ dst) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def reference_duplicate_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = reference_roots([value for _, value in fingerprints])
    min_id_by_root = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_root.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, no_broadcast):
    rng = random.Random(1)
    chain = rng.sample(range(-60, 60), 120)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(700, 900)), (5000, 5000)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"), store
    )
    assert count_row_occurrences(components_df) == Counter(
        edge for edge in roots.items() if edge[0] != edge[1]
    )


@pytest.mark.parametrize("distance, block_size", [(4, 512), (4, 3), (3, 3), (0, 3)])
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, distance, block_size
):
    rng, fingerprints = random.Random(distance), set()
    for n_variants in [*[1] * 400, 60]:
        base = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(1, 5)) for _ in range(n_variants)
        )
        fingerprints |= {
            base,
            *(base ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    fingerprints = [value - 2**63 for value in fingerprints]
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = simhash.find_near_duplicate_edges(df, distance, block_size, store).collect()
    assert reference_components(fingerprints, edges) == reference_roots(
        fingerprints, distance
    )


def test_simhash_groups_match_reference_on_corpus(spark, corpus_dir):
    expected = reference_duplicate_groups(
        stored_rows(corpus_dir, "documents", "doc_id", "text")
    )
    actual = count_row_occurrences(queries.simhash_duplicates(spark, corpus_dir))
    assert actual == Counter(
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    )


def test_simhash_groups_match_reference_on_edge_cases(spark, no_broadcast):
    rows = edge_case_rows() + [
        (200 - n, f"{generate_text(1, 900)} END{n}".upper()) for n in range(30)
    ]
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter((n, v % 2**64, min_id) for n, v, min_id in actual) == Counter(
        reference_duplicate_groups(rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 900)
    short_text = generate_text(2, 30)
    expected = [
        (2, long_text),
        (7, short_text),
        (7, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (8, None),
    ]
    duplicates = [
        (3, long_text),
        (4, f"{long_text} more"),
        (None, long_text),
        (7, short_text),
        (9, " "),
    ]
    docs = documents(spark, duplicates + expected)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert count_row_occurrences(deduped_df, "doc_id", "text") == Counter(expected)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates(spark):
    true_count = when(col("id") < 50, col("id") * 4 + 2).otherwise(1).cast("int")
    keys_df = spark.range(0, 250_000, 1, 5).select(
        xxhash64("id").alias("hash"), true_count.alias("uses")
    )
    occurrences_df = keys_df.select(
        explode(array_repeat(array("hash"), "uses")).alias("hashes")
    )
    estimates_df = CountMinSketch(occurrences_df.repartition(5)).with_estimate(keys_df)
    error = col("estimate") - least("uses", lit(MAX_COUNTER_VALUE))
    min_error, n_overestimates = estimates_df.agg(
        F.min(error), count_if(error > 0)
    ).first()
    assert min_error == 0 and n_overestimates < 2500


@pytest.mark.parametrize("window", [1, 2, 7, 50])
def test_window_hash_depends_only_on_window_contents(window):
    words = split_words(generate_text(5, 200))
    isolated_hashes = [
        window_hashes(words[i : i + window], window) for i in range(201 - window)
    ]
    assert [[value] for value in window_hashes(words, window)] == [
        list(hashes) for hashes in isolated_hashes
    ]


def reference_substring_dedup(rows, window) -> Counter:
    ranked_docs = [
        (2**63 if n is None else n, n, tuple(split_words(text))) for n, text in rows
    ]
    first_seen_rank, result = {}, Counter()
    for rank, doc_id, words in sorted(ranked_docs, key=lambda row: row[0]):
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_seen_rank.setdefault(words[i : i + window], rank) < rank
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return result


@pytest.mark.parametrize("window", [4, 50])
def test_removes_repeated_passages_from_later_documents_only(
    spark, no_broadcast, window
):
    rng = random.Random(window)
    passage = generate_text(0, 140).split()
    rows = edge_case_rows() + [
        (300, "the same words " * 40),
        (301, generate_text(90, 70)),
        (20, generate_text(91, 60)),
    ]
    for doc_id in range(100, 160):
        start = rng.randrange(60)
        length = window + rng.randrange(-1, 25)
        shared_text = rng.choice([" ", "\n", " \t"]).join(
            passage[start : start + length]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 7)} {shared_text} {generate_text(-doc_id, doc_id % 3)}",
            )
        )
    deduped_rows = remove_repeats(documents(spark, rows), window).collect()
    actual = (
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text)))
        for r in deduped_rows
    )
    assert Counter(actual) == reference_substring_dedup(rows, window)
    assert {(row.doc_id, row.text) for row in deduped_rows if not row.n_removed} <= set(
        rows
    )
    assert {row.key for row in deduped_rows} == {"extra"}


def test_remove_repeats_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " one\n\ntwo a  b\tc three\n")]
    deduped_df = remove_repeats(documents(spark, rows), window=3)
    assert count_row_occurrences(deduped_df, "text") == Counter(
        [("a b c",), (" one\n\ntwo three\n",)]
    )


def test_repeated_passages_match_reference_sql_on_corpus(spark, corpus_dir):
    sql = Path(queries.__file__).with_name("repeated_passages.sql").read_text()
    assert_matches_sql(queries.repeated_passages(spark, corpus_dir), corpus_dir, sql)


@pytest.mark.parametrize(
    "operator",
    [simhash.near_duplicate_groups, simhash.drop_near_duplicates, remove_repeats],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert not operator(documents(spark, [])).collect()
