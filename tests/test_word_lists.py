"""Tests that word lists give the same results whether they are inlined in the query or joined."""

import random
import re

import numpy as np
import pytest

from tests import samples
from tests.compare import collect_sorted_rows, fetch_sql_rows
from threadlake import schemas
from threadlake.operators.embeddings import MeanEncoder
from threadlake.operators.entities import count_unlisted
from threadlake.operators.gazetteer import Gazetteer
from threadlake.operators.keywords import KeywordRules, explode_keywords, with_keywords
from threadlake.operators.sentiment import LexiconLabeller
from threadlake.operators.word_maps import MAX_ENTRY_BYTES, collect_if_small
from threadlake.plans import catalog
from threadlake.plans.text.queries import comment_embeddings


@pytest.fixture(params=["inline", "joined"])
def size_limit(request, no_broadcast):
    return 1_000_000 if request.param == "inline" else 0


def reference_entity_mentions(text, entity_types):
    """Find the expected mentions by brute force, trying every name at every token position."""
    valid_names = [
        name
        for name in entity_types
        if re.fullmatch("[A-Za-z0-9]+( [A-Za-z0-9]+)*", name)
    ]
    token_ends = {token.end() for token in re.finditer("[A-Za-z0-9]+", text)}
    mentions, last_match_end = [], 0
    for token in re.finditer("[A-Za-z0-9]+", text):
        start = token.start()
        candidates = [
            name
            for name in valid_names
            if text.startswith(name, start) and start + len(name) in token_ends
        ]
        if candidates and start >= last_match_end:
            name = max(candidates, key=len)
            mentions.append((start + 1, name, entity_types[name]))
            last_match_end = start + len(name)
    return mentions or [(0, None, None)]


def test_collect_if_small_enforces_row_and_byte_limits():
    entries_df = samples.frame("word string", [("a",), ("b",)])
    assert len(collect_if_small(entries_df, 2)) == 2
    assert collect_if_small(entries_df, 1) is None
    assert (
        collect_if_small(samples.frame("word string", [("a" * MAX_ENTRY_BYTES,)]), 2)
        is None
    )


def test_lexicon_labels(size_limit):
    labeller = LexiconLabeller(
        samples.frame(schemas.SENTIMENT_LEXICON, samples.LEXICON), size_limit
    )
    comments_df = samples.make_comments_df(
        "GOOD, fine", "good bad", "good2awful", "up", "...", "good good bad"
    )
    labels = [result for _, _, result in collect_sorted_rows(labeller(comments_df))]
    assert labels == ["pos", "neutral", "neg", "neutral", "neutral", "pos"]


def test_keywords_drop_stop_words_and_lemmatize_once(size_limit):
    stop_words_df = samples.frame(schemas.STOP_WORDS, samples.STOP_WORDS)
    rules = KeywordRules(
        stop_words_df, samples.frame(schemas.LEMMA_FORMS, samples.LEMMAS), size_limit
    )
    comments_df = samples.make_comments_df(
        "Thee was RUNNING, is kind; runs oxen oxen", "the a", "42"
    )
    expected = ["the", "run", "kind", "running", "ox", "ox"]
    keywords_df = with_keywords(comments_df, rules).select("id", "keywords")
    assert collect_sorted_rows(keywords_df) == [(0, expected), (1, []), (2, [])]
    assert collect_sorted_rows(explode_keywords(comments_df, rules, "id")) == [
        (0, word) for word in sorted(expected)
    ]


def test_gazetteer_matches_reference_implementation(size_limit):
    rng = random.Random(3)
    tokens = ["A", "Ab", "AB", "b", "2"]
    phrases = {
        " ".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(25)
    } - {"A", "b"}
    entity_types = dict(samples.ENTITY_NAMES) | {
        phrase: rng.choice(["ORG", "LOC"]) for phrase in sorted(phrases)
    }
    fragments = [*tokens * 2, *" " * 12, "_", ", ", "é", "\N{GRINNING FACE}"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + samples.TEXTS[
        2:5
    ]
    texts.append(samples.TEXTS[6])
    gazetteer = Gazetteer(
        samples.frame(schemas.ENTITY_NAMES, list(entity_types.items())), size_limit
    )
    expected = [
        (i, *mention)
        for i, text in enumerate(texts)
        for mention in reference_entity_mentions(text, entity_types)
    ]
    assert (
        collect_sorted_rows(
            gazetteer(samples.make_comments_df(*texts)).drop("text_clean")
        )
        == expected
    )


def test_finds_all_mentions_in_very_long_text(size_limit):
    gazetteer = Gazetteer(
        samples.frame(schemas.ENTITY_NAMES, samples.ENTITY_NAMES), size_limit
    )
    text = "plain words by Ada Quill or Bo Tarn, " * 10_000 + "Acme"
    mentions = collect_sorted_rows(
        gazetteer(samples.make_comments_df(text)).select("start_pos", "entity_text")
    )
    assert len(mentions) == 10_001 and mentions[-1] == (len(text) - 3, "Acme")
    assert collect_sorted_rows(
        count_unlisted(samples.make_comments_df(text), gazetteer)
    ) == [("Bo Tarn", "MISC", 10_000, 1)]


def test_mean_encoder_skips_unknown_words_and_invalid_vectors(size_limit):
    vector_rows = samples.edge_case_tables()["word_vectors"]
    encoder = MeanEncoder(samples.frame(schemas.WORD_VECTORS, vector_rows), size_limit)
    comments_df = samples.make_comments_df(
        "bad fine awful meh", "GOOD good, the other", "", "the"
    ).coalesce(1)
    rows = collect_sorted_rows(
        encoder(comments_df).select("id", "known_words", "embedding")
    )
    vec_good, vec_the = (
        np.float32(dict(vector_rows)[word]).astype(float) for word in ("good", "the")
    )
    assert [row[1] for row in rows] == [0, 3, 0, 1]
    assert rows[0][2] is None and rows[2][2] is None
    np.testing.assert_allclose(
        [rows[1][2], rows[3][2]], [(2 * vec_good + vec_the) / 3, vec_the], rtol=1e-14
    )


def test_comment_embeddings_match_numpy(spark, test_data):
    data_dir = test_data / "sf0.01"
    vectors = dict(fetch_sql_rows(data_dir, "SELECT word, embedding FROM word_vectors"))
    silver_sql = catalog.load_sql_definition("silver_comments")
    texts = dict(fetch_sql_rows(data_dir, f"SELECT id, text_clean FROM ({silver_sql})"))
    rows = comment_embeddings(spark, str(data_dir)).collect()
    assert sorted(row.id for row in rows) == sorted(texts)
    for row in rows:
        words = [word.lower() for word in re.findall("[A-Za-z]+", texts[row.id])]
        known_vectors = [vectors[word] for word in words if word in vectors]
        assert row.known_words == len(known_vectors)
        if known_vectors:
            np.testing.assert_allclose(
                row.embedding, np.mean(known_vectors, axis=0), rtol=0, atol=1e-12
            )
        else:
            assert row.embedding is None
