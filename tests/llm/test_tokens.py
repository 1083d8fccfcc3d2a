"""Tests for encoding, decoding, token counting and packing, against the reference tokenizers."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, sha2, size, trim

from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    generate_text,
    stored_rows,
    count_row_occurrences,
)
from threadlake.llm import bpe, packing, queries
from threadlake.llm.batches import unpack_ids
from threadlake.llm.token_counts import TokenCountCache, count_tokens
from threadlake.llm.tokenizer import Tokenizer

FRAGMENTS = [
    *" \n\t\r.,!'<|>a1é漢\u00a0\u2003\x85\x1c",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, true_ids, texts):
    packed_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert unpack_ids(packed_ids).tolist() == [true_ids(text) for text in texts]


@pytest.mark.parametrize("common_word_bytes", [0, 200, bpe.COMMON_WORD_BYTES])
def test_token_ids_are_independent_of_broadcast_size(
    spark, no_broadcast, tokenizer, true_ids, common_word_bytes
):
    rows = edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows), tokenizer, common_word_bytes)
    actual = count_row_occurrences(
        bpe.decode(encoded_df, tokenizer), "doc_id", "ids", "decoded", "key"
    )
    assert actual == Counter(
        (doc_id, tuple(true_ids(text)), text or "", "extra") for doc_id, text in rows
    )


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    words_df = bpe.build_word_table(
        documents(spark, [(1, "to be, to be"), (2, "to be")]), tokenizer
    )
    assert count_row_occurrences(words_df, "word", "uses") == Counter(
        [("to", 2), (" be", 3), (",", 1), (" to", 1)]
    )


def test_word_table_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.build_word_table(documents(spark, []), Tokenizer.named("word_bpe_49k.json"))


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, library):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(0, upper_bound, 60).tolist()
        for upper_bound in (256, 256, 50_257, 60_000)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [], None, [None]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        ""
    ] * 3
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == expected


def test_bpe_round_trip_digests_match_reference(spark, corpus_dir, true_ids):
    rows = stored_rows(corpus_dir, "documents", "doc_id", "text")
    reference_rows = [(doc_id, text, true_ids(text)) for doc_id, text in rows]
    expected_df = spark.createDataFrame(
        reference_rows, "doc_id long, text string, ids array<int>"
    ).select(
        "doc_id",
        size("ids").alias("size"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids"),
        sha2("text", 256).alias("text"),
    )
    assert count_row_occurrences(
        queries.bpe_round_trip(spark, corpus_dir)
    ) == count_row_occurrences(expected_df)


def test_count_tokens_matches_reference_and_appends_only_distinct_cache_misses(
    spark, no_broadcast, tmp_path, tokenizer, true_ids
):
    cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    for rows in (edge_case_rows()[:6], edge_case_rows(), edge_case_rows()):
        actual = count_row_occurrences(
            count_tokens(documents(spark, rows), cache), "doc_id", "n_bytes", "n_tokens"
        )
        expected = (
            (doc_id, len((text or "").encode()), len(true_ids(text)))
            for doc_id, text in rows
        )
        assert actual == Counter(expected)
        assert cache.entries().count() == len({text or "" for _, text in rows})


def test_cache_lookup_uses_normalized_text(spark, tmp_path, tokenizer):
    cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    duplicate_entries_df = spark.range(2).selectExpr(
        "unhex(sha2('some text', 256)) AS key", "77L AS n_tokens"
    )
    duplicate_entries_df.write.mode("append").parquet(cache.location.path)
    counts_df = count_tokens(
        documents(spark, [(1, " some text ")]), cache, normalize=trim
    )
    assert [row.n_tokens for row in counts_df.collect()] == [77]


def test_tokenizers_do_not_share_cached_counts(spark, tmp_path, tokenizer):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    count_tokens(docs, TokenCountCache(spark, str(tmp_path), tokenizer))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counts_df = count_tokens(
        docs, TokenCountCache(spark, str(tmp_path), Tokenizer(path))
    )
    expected = Counter(
        (doc_id, len(model.encode(text or "")))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    )
    assert count_row_occurrences(counts_df, "doc_id", "n_tokens") == expected


def test_token_counts_flag_documents_exceeding_context_length(
    spark, corpus_dir, true_ids
):
    rows = stored_rows(corpus_dir, "documents", "doc_id", "text")
    doc_stats = [
        (doc_id, len(text.encode()), len(true_ids(text))) for doc_id, text in rows
    ]
    expected = Counter((*stats, stats[2] > 1024) for stats in doc_stats)
    assert count_row_occurrences(queries.token_counts(spark, corpus_dir)) == expected


def sequence_sizes(pieces, capacity) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous and fit `capacity`."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return list(token_counts.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    bin_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        bin_sizes.sort()
        if bin_sizes and bin_sizes[0] + length <= 24:
            bin_sizes[0] += length
        else:
            bin_sizes.append(length)
    plan = [
        p.lengths
        for p in packing.plan_patterns(histogram, 24)
        for _ in range(p.sequences)
    ]
    assert sorted(map(sum, plan)) == sorted(bin_sizes)
    assert Counter(length for lengths in plan for length in lengths) == histogram


def test_packed_sequences_contain_every_token_exactly_once(
    spark, no_broadcast, tokenizer, true_ids
):
    rows = edge_case_rows() + [
        (100 + n, generate_text(n % 3, n % 3 + 2)) for n in range(300)
    ]
    packed_df = packing.pack_documents(
        documents(spark, rows), tokenizer, end_id=7, capacity=64
    )
    pieces = packed_df.collect()
    sequence_sizes(pieces, 64)
    sequences_df = packing.assemble_sequences(packed_df, pad_id=9, capacity=64)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}
    actual = Counter()
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sum(sequence.lengths) :] == [9] * (64 - sum(sequence.lengths))
        piece_tokens = tuple(ids[piece.offset : piece.offset + piece.length])
        actual[piece.doc_id, piece.doc_tokens, piece.start, piece_tokens] += 1
    docs_with_eos = [(n, (*true_ids(text), 7)) for n, text in rows]
    assert actual == Counter(
        (n, len(ids), start, ids[start : start + 64])
        for n, ids in docs_with_eos
        for start in range(0, len(ids), 64)
    )


@pytest.mark.parametrize("max_padding", [0, 0.01, 0.2, 1])
def test_documents_are_split_only_to_meet_padding_budget(
    spark, tokenizer, true_ids, max_padding
):
    doc_lengths = [59] * 300 + [79] * 60 + [*range(50, 99)] + [2] * 5
    rows = [
        (n, " the" * (length - 1) + f" {n % 10}")
        for n, length in enumerate(doc_lengths)
    ]
    packed_df = packing.pack_documents(
        documents(spark, rows), tokenizer, 0, 100, max_padding
    )
    pieces = packed_df.orderBy("start").collect()
    sequence_lengths = sequence_sizes(pieces, 100)
    assert 100 * (len(sequence_lengths) - 1) <= (1 + max_padding) * sum(
        sequence_lengths
    )
    assert (len(pieces) == len(rows)) == (max_padding == 1)
    reassembled_ids = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(reassembled_ids[piece.doc_id])
        reassembled_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reassembled_ids == {doc_id: [*true_ids(text), 0] for doc_id, text in rows}


def test_corpus_packs_with_little_padding(spark, corpus_dir, true_ids):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert np.mean(sequence_sizes(pieces, 1024)) > 0.98 * 1024
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in stored_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = np.array([*true_ids(text), 0], "<u4")
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(ids)
        for piece in pieces_by_doc[doc_id]:
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer):
    empty_df = documents(spark, [])
    assert not bpe.decode(bpe.encode(empty_df, tokenizer), tokenizer).collect()
    assert not count_tokens(
        empty_df, TokenCountCache(spark, str(tmp_path), tokenizer)
    ).collect()
    assert not packing.pack_documents(empty_df, tokenizer, end_id=0).collect()
