"""Tests for the quality and toxicity models, using brute-force checks and held-out labels."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.rows import documents, edge_case_rows, generate_text, stored_rows
from threadlake.llm import queries, text_cnn, toxicity
from threadlake.llm.corpus import QUALITY, TOXICITY, read_table
from threadlake.llm.crf import ChainCrf, ChainLayout
from threadlake.llm.quality import QualityModel
from threadlake.llm.toxicity import ToxicityModel
from threadlake.llm.training import SampleLimits, collect_labelled_sample

LABELS_SCHEMA = "doc_id bigint, label int"


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6])
    crf = ChainCrf(rng.normal(size=2), rng.normal(size=(2, 2)))
    features, expected = rng.normal(size=(10, 2)), []
    for scores in np.split(features @ crf.weights, [3, 4]):
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        path_weights = np.exp(
            paths @ scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected += list(path_weights @ paths / path_weights.sum())
    assert crf.marginals(features, ChainLayout(lengths)) == pytest.approx(expected)


def test_fitted_crf_beats_pointwise_baseline_on_noisy_features():
    rng = np.random.default_rng(1)
    chains = ChainLayout(np.full(100, 30))
    labels = np.cumsum(rng.random(3000) < 0.05) % 2
    features = np.column_stack([np.ones(3000), labels + rng.normal(0, 0.7, 3000)])
    predictions = (
        ChainCrf.fit(features, labels, chains, 0.1).marginals(features, chains) > 0.5
    )
    assert (
        np.mean(predictions == labels)
        > 0.9
        > 0.8
        > np.mean((features[:, 1] > 0.5) == labels)
    )


def test_cnn_detects_word_order_in_long_texts(monkeypatch):
    # Synthetic texts whose label depends only on the order of two words.
    phrases = ["fish cold", "cold fish"]
    texts = [
        f"{'some ' * (n % 7)}{phrases[n % 2]}{' more' * (n % 5)}" for n in range(200)
    ]
    model = text_cnn.TextCnn(texts, np.arange(200) % 2)
    long_texts = [f"{'some ' * 999}{phrase}{' more' * 50}" for phrase in phrases]
    probabilities = model.probabilities(long_texts)
    assert probabilities[0] < 0.3 and probabilities[1] > 0.7
    monkeypatch.setattr(text_cnn, "WORDS_AT_ONCE", 100)
    assert model.probabilities(long_texts) == pytest.approx(probabilities)


def test_labelled_sample_respects_limits_and_excludes_duplicates(spark):
    rows = [(n, generate_text(n, 20)) for n in range(60)] + [
        (n, generate_text(0, 40)) for n in range(60, 90)
    ]
    label_rows = [(n, int(n >= 60)) for n in range(90)] + [
        (500, 1),
        (None, 1),
        (3, None),
    ]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    texts, sampled_labels = collect_labelled_sample(
        docs, labels, SampleLimits(zeros=10, ones=20)
    )
    assert sorted(sampled_labels) == [0] * 10 + [1] and set(texts) <= {
        text for _, text in rows
    }
    texts, _ = collect_labelled_sample(
        docs, labels, SampleLimits(zeros=50, ones=0, text_bytes=1000)
    )
    assert 800 < sum(map(len, texts)) <= 1000


@pytest.mark.parametrize(
    "query, labelling, least_recall",
    [
        (queries.quality_scores, QUALITY, 0.98),
        (queries.toxicity_scores, TOXICITY, 0.85),
    ],
)
def test_held_out_recall_and_false_positive_rate(
    spark, test_data, query, labelling, least_recall
):
    data_dir = str(test_data / "sf0.1")
    true_labels = dict(stored_rows(data_dir, "labels", "doc_id", labelling.column))
    train_ids = {
        row.doc_id for row in labelling.training_labels(spark, data_dir).collect()
    }
    rows = query(spark, data_dir).collect()
    assert len(rows) == len(stored_rows(data_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert {row.doc_id for row in held_out_rows} == true_labels.keys() - train_ids
    preds_on_negatives, preds_on_positives = (
        [row.predicted for row in held_out_rows if true_labels[row.doc_id] == v]
        for v in (0, 1)
    )
    assert (
        np.mean(preds_on_negatives) < 0.02
        and np.mean(preds_on_positives) > least_recall
    )


def test_quality_model_flags_spam_lines_and_weights_scores_by_length(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    labels = QUALITY.training_labels(spark, corpus_dir)
    model = QualityModel.train(docs, labels)
    good_rows = (
        docs.join(labels.filter("label = 1"), "doc_id").orderBy("doc_id").take(9)
    )
    good_lines = [
        line for row in good_rows for line in row.text.splitlines() if len(line) > 200
    ][:6]
    # Insert a synthetic spam line between high-quality lines.
    lines = [*good_lines[:3], " ".join(["BUY!! NOW$$$"] * 80), *good_lines[3:]]
    row = model.score(documents(spark, [(1, "\n\n".join(lines))])).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * 3 + [False] + [
        True
    ] * 3
    byte_lengths = [len(line.encode()) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=byte_lengths))


def test_quality_model_learns_from_words_when_shape_features_are_uninformative():
    texts = [
        f"{generate_text(n, 20)} {['wspam', 'wfine'][n % 2]} {generate_text(-n, 20)}"
        for n in range(1, 221)
    ]
    labels = np.arange(1, 221) % 2
    scores = (
        QualityModel.fit(texts[:200], labels[:200])
        .rate(pa.array(texts[200:]))
        .field("score")
    )
    assert list(scores.to_numpy() >= 0.7) == list(labels[200:])


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
@pytest.mark.parametrize(
    "marks", [[], [(4, 1)], [(n, n % 2) for n in [*range(10), 90]]]
)
def test_scores_depend_only_on_text_with_edge_cases_and_few_labels(spark, model, marks):
    docs = documents(spark, edge_case_rows())
    trained_model = model.train(docs, spark.createDataFrame(marks, LABELS_SCHEMA))
    rows = trained_model.score(docs).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    score_by_text = {row.text or "": row.score for row in rows}
    assert [row.score for row in rows] == [
        score_by_text[row.text or ""] for row in rows
    ]
    assert not trained_model.score(docs.filter(lit(False))).collect()


def test_toxicity_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "sure": (0.1, 0.99),
        "timid": (0.1, 0.42),
        "eager": (0.87, 0.99),
        None: (0.1, 0.4),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 10
    rows += [("rare", 0.4, 1), ("rare", 0.1, 0), ("sure", 0.5, None)]
    scored_df = spark.createDataFrame(rows, "lang string, score double, label int")
    flagged_df = toxicity.apply_thresholds(
        scored_df.withColumn("doc_id", lit(1)), toxicity.calibrate_thresholds(scored_df)
    )
    rows = flagged_df.collect()
    expected = {"sure": 0.7, "timid": 0.4, "eager": 0.9, "rare": 0.7, None: 0.7}
    assert {row.lang: row.threshold for row in rows} == expected
    assert all(row.rejected == (row.score >= expected[row.lang]) for row in rows)
