"""Tests for trained models: holdout metrics and invariants that hold for any fitted model."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import expr

from tests import samples
from tests.compare import sort_rows, collect_sorted_rows, fetch_sql_rows
from threadlake import schemas
from threadlake.models import classifier
from threadlake.models.annotations import annotation_finder, annotation_labeller
from threadlake.models.tagger import NameTagger, fit_tagger
from threadlake.models.word_vectors import learn_word_vectors
from threadlake.plans.catalog import load_sql_definition
from threadlake.plans.inputs import Inputs
from threadlake.plans.learning import queries

HOLDOUT_SQL = "SELECT id, sentiment FROM comment_labels WHERE holdout AND sentiment IN ('pos', 'neg')"


def fetch_reference_rows(data_dir, name, columns="*"):
    return fetch_sql_rows(
        data_dir, f"SELECT {columns} FROM ({load_sql_definition(name)})"
    )


def spans(tags):
    entity_spans = []
    for i, tag in enumerate(tags):
        if tag.startswith("B-"):
            entity_spans.append([i, i, tag[2:]])
        elif (
            entity_spans
            and entity_spans[-1][1] == i - 1
            and tag == f"I-{entity_spans[-1][2]}"
        ):
            entity_spans[-1][1] = i
    return set(map(tuple, entity_spans))


@pytest.fixture(scope="module")
def small(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def learned_labels(spark, small):
    return dict(queries.sentiment_classifier(spark, small).drop("p_pos").collect())


@pytest.mark.parametrize(
    "query", [queries.sentiment_classifier, queries.embedding_sentiment]
)
@pytest.mark.parametrize(("scale", "least_recall"), [("sf0.01", 0.78), ("sf0.1", 0.84)])
def test_classifiers_meet_holdout_recall_threshold(
    spark, test_data, query, scale, least_recall
):
    data_dir = str(test_data / scale)
    rows = collect_sorted_rows(query(spark, data_dir))
    assert [row[:1] for row in rows] == sorted(
        fetch_reference_rows(data_dir, "silver_comments", "id")
    )
    assert all(
        0 <= p <= 1 and label == ("pos" if p > 0.5 else "neg") for _, p, label in rows
    )
    labels = {id_: label for id_, _, label in rows}
    label_pairs = [
        (y_true, labels[id_])
        for id_, y_true in fetch_sql_rows(data_dir, HOLDOUT_SQL)
        if id_ in labels
    ]
    hits = [
        [y_pred == label for y_true, y_pred in label_pairs if y_true == label]
        for label in ("pos", "neg")
    ]
    assert (np.mean(hits[0]) + np.mean(hits[1])) / 2 >= least_recall


def test_classifier_ignores_holdout_labels_and_round_trips(spark, small, tmp_path):
    inputs = Inputs(spark, small)
    comments = inputs.comments()
    ratings = inputs.language.ratings.read()
    corrupted_ratings = ratings.withColumn(
        "sentiment", expr("IF(holdout, 'neg', sentiment)")
    )
    classifier.fit_term_classifier(comments, corrupted_ratings).save(
        str(tmp_path / "model")
    )
    texts = samples.make_comments_df("It is useful", "It isn't useful", "zzz qqq", "")
    reloaded_rows = collect_sorted_rows(
        classifier.TermClassifier.load(str(tmp_path / "model"))(texts)
    )
    baseline_rows = collect_sorted_rows(
        classifier.fit_term_classifier(comments, ratings)(texts)
    )
    assert [row[2] for row in reloaded_rows] == pytest.approx(
        [row[2] for row in baseline_rows]
    )
    assert baseline_rows[0][2] > baseline_rows[1][2]


def test_single_class_training_data_gives_constant_predictions(spark, awkward_dir):
    texts = samples.make_comments_df("good", "bad")
    ratings = samples.frame(
        schemas.COMMENT_LABELS, [(0, "pos", False), (1, "neg", True)]
    )
    vectors = Inputs(spark, awkward_dir).language.vectors.read()
    for model in (
        classifier.fit_term_classifier(texts, ratings),
        classifier.fit_vector_classifier(texts, ratings, vectors),
    ):
        assert collect_sorted_rows(model(texts)) == [
            (0, "good", 0.5, "neg"),
            (1, "bad", 0.5, "neg"),
        ]


def test_model_report_counts_lexicon_and_classifier_labels(
    spark, small, learned_labels
):
    lexicon_labels = dict(
        fetch_reference_rows(small, "gold_comments_sentiment", "id, sentiment_result")
    )
    expected = {"pos": Counter(), "neg": Counter()}
    for id_, true_label in fetch_sql_rows(small, HOLDOUT_SQL):
        if id_ in lexicon_labels:
            columns = [
                "test_comments",
                f"lexicon_{lexicon_labels[id_]}",
                f"learned_{learned_labels[id_]}",
            ]
            expected[true_label].update(columns)
    rows = [
        row.asDict() for row in queries.sentiment_model_report(spark, small).collect()
    ]
    assert {row.pop("true_label"): Counter(row) for row in rows} == expected


def test_learned_domain_report_aggregates_classifier_labels(
    spark, small, learned_labels
):
    domains = dict(fetch_reference_rows(small, "silver_stories", "id, domain"))
    replies = fetch_reference_rows(small, "silver_comments", "id, parent")
    label_counts = Counter(
        (domains.get(parent), learned_labels[id_]) for id_, parent in replies
    )
    expected = [
        (domain, count, label_counts[domain, "pos"], label_counts[domain, "neg"])
        for domain, count, *_ in fetch_reference_rows(small, "gold_sentiment_by_domain")
    ]
    actual_df = queries.learned_sentiment_by_domain(spark, small).drop("positive_pct")
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_streaming_label_counts_match_batch(spark, small, learned_labels):
    window_starts = fetch_reference_rows(
        small, "silver_comments", "id, time_bucket(INTERVAL 5 MINUTE, posted_at)"
    )
    label_counts = Counter((start, learned_labels[id_]) for id_, start in window_starts)
    expected = [
        (start, end, total, label_counts[start, "pos"], label_counts[start, "neg"])
        for start, end, total, *_ in fetch_reference_rows(small, "sentiment_real_time")
    ]
    actual_df = queries.learned_sentiment_stream(spark, small).drop("positive_ratio")
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.92), ("sf0.1", 0.97)])
def test_tagger_meets_holdout_f1_threshold_and_matches_report(
    spark, test_data, scale, least_f1
):
    data_dir = str(test_data / scale)
    true_tags = dict(
        fetch_sql_rows(
            data_dir, "SELECT sentence_id, tags FROM tagged_sentences WHERE holdout"
        )
    )
    rows = queries.entity_tagger(spark, data_dir).collect()
    assert sorted(row.sentence_id for row in rows) == sorted(true_tags)
    annotated = Counter()
    predicted = Counter()
    correct = Counter()
    for sentence_id, tokens, tags in rows:
        true_spans, pred_spans = spans(true_tags[sentence_id]), spans(tags)
        assert len(tags) == len(tokens)
        assert sum(last - first + 1 for first, last, _ in pred_spans) == len(
            tags
        ) - tags.count("O")
        for counter, entities in (
            (annotated, true_spans),
            (predicted, pred_spans),
            (correct, true_spans & pred_spans),
        ):
            counter.update(label for *_, label in entities)
    assert 2 * correct.total() / (annotated.total() + predicted.total()) >= least_f1
    report = collect_sorted_rows(queries.entity_tagger_report(spark, data_dir))
    expected = [
        (label, annotated[label], predicted[label], correct[label])
        for label in sorted(annotated | predicted)
    ]
    assert [row[:4] for row in report] == expected


def test_predicted_mentions_are_valid_spans_and_agree_with_gazetteer(spark, small):
    texts = dict(fetch_reference_rows(small, "silver_comments", "id, text_clean"))
    rows = collect_sorted_rows(queries.learned_entities(spark, small))
    assert {row[0] for row in rows} == texts.keys()
    predicted = {row for row in rows if row[1]}
    min_start_by_id = Counter()
    for id_, start, name, _ in sort_rows(predicted):
        whole_token_pattern = re.compile(
            f"(?<![A-Za-z0-9]){re.escape(name)}(?![A-Za-z0-9])"
        )
        assert start >= min_start_by_id[id_] and whole_token_pattern.match(
            texts[id_], start - 1
        )
        min_start_by_id[id_] = start + len(name)
    gazetteer_rows = fetch_reference_rows(
        small, "comment_entities", "* EXCLUDE (author)"
    )
    gazetteer_mentions = {row for row in gazetteer_rows if row[1]}
    assert len(predicted & gazetteer_mentions) >= max(
        0.9 * len(gazetteer_mentions), 0.75 * len(predicted)
    )
    counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.learned_gold_entities(spark, small))
    }
    assert counts == Counter(row[2:] for row in predicted)


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_reloaded_tagger_detects_unseen_entity(
    spark, awkward_dir, tmp_path, monkeypatch, no_broadcast, broadcast_limit
):
    monkeypatch.setattr("threadlake.models.tagger.MAX_BROADCAST_BYTES", broadcast_limit)
    fit_tagger(Inputs(spark, awkward_dir).language.tagged.read()).save(
        str(tmp_path / "tagger")
    )
    tagger = NameTagger.load(spark, str(tmp_path / "tagger"))
    mentions = collect_sorted_rows(
        tagger(samples.make_comments_df("\N{GRINNING FACE}! I met Zoë Vane.", "..."))
    )
    assert mentions == [(0, 10, "Zoë Vane", "PERSON"), (1, 0, None, None)]


def test_tagger_learns_lowercase_entity():
    tokens = "we moved to redis last year".split()
    tags = ["O", "O", "O", "B-PRODUCT", "O", "O"]
    train_df = samples.frame(
        schemas.TAGGED_SENTENCES, [(n, tokens, tags, False) for n in range(60)]
    )
    mentions = fit_tagger(train_df)(
        samples.make_comments_df(" ".join(tokens), "last year, redis.")
    )
    assert collect_sorted_rows(mentions) == [
        (0, 13, "redis", "PRODUCT"),
        (1, 12, "redis", "PRODUCT"),
    ]


def test_untrained_tagger_predicts_no_entities():
    holdout_df = samples.frame(
        schemas.TAGGED_SENTENCES, [(1, ["Ada"], ["B-PERSON"], True)]
    )
    assert fit_tagger(holdout_df).tag(holdout_df).first().predicted_tags == ["O"]


def test_word_vectors_with_same_sentiment_have_higher_cosine_similarity(
    spark, test_data
):
    data_dir = str(test_data / "sf0.1")
    rows = queries.train_word_vectors(spark, data_dir).collect()
    counts_sql = f"""SELECT normalized, count(*) FROM ({load_sql_definition("comment_tokens")})
        GROUP BY normalized HAVING count(*) >= 5"""
    assert sorted(row[:2] for row in rows) == sorted(
        fetch_sql_rows(data_dir, counts_sql)
    )
    assert np.allclose(np.linalg.norm([row.embedding for row in rows], axis=1), 1)
    weights = dict(
        fetch_sql_rows(data_dir, "SELECT word, weight FROM sentiment_lexicon")
    )
    sentiment_rows = [row for row in rows if weights.get(row.word)]
    vectors = np.array([row.embedding for row in sentiment_rows])
    signs = np.sign([weights[row.word] for row in sentiment_rows])
    agreement = np.outer(signs, signs) - np.eye(len(sentiment_rows))
    cosines = vectors @ vectors.T
    assert vectors.shape[1] == 100
    assert cosines[agreement == 1].mean() - cosines[agreement == -1].mean() >= 0.06


def test_words_with_same_context_get_same_vector():
    comments = samples.make_comments_df(
        *["a red car", "A BLUE car", "we swim there", "alone"] * 5, "rare"
    )
    vectors = {
        word: vector for word, _, vector in learn_word_vectors(comments).collect()
    }
    assert vectors["red"] == vectors["blue"] != vectors["swim"]
    assert vectors["alone"] == [0] * 100 and "rare" not in vectors


def test_external_model_annotations_convert_to_labels_and_mentions():
    # Stub for a pretrained model that annotates the word "Acme".
    model = SQLTransformer(
        statement="""SELECT *, filter(array(named_struct(
            'result', 'Acme', 'begin', instr(text_clean, 'Acme') - 1,
            'metadata', map('entity', 'ORG'))), note -> note.begin >= 0) AS notes FROM __THIS__"""
    )
    texts = samples.make_comments_df("at Acme", "nothing")
    mentions = collect_sorted_rows(annotation_finder(model, "notes")(texts))
    assert mentions == [(0, 4, "Acme", "ORG"), (1, 0, None, None)]
    labels = collect_sorted_rows(annotation_labeller(model, "notes")(texts))
    assert labels == [(0, "at Acme", "Acme"), (1, "nothing", "neutral")]
