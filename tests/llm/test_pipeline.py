"""End-to-end pipeline tests, plus per-stage tests on edge-case and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.rows import (
    documents,
    edge_case_rows,
    generate_text,
    stored_rows,
    count_row_occurrences,
)


def make_corpus_df(spark, rows):
    null_string = lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("bigint"),
    }
    return documents(spark, rows).withColumns(
        metadata_columns | {"row": lit(1), "a.b": lit(2)}
    )


def test_only_clean_distinct_documents_are_packed(spark, corpus_dir):
    text_by_id = dict(stored_rows(corpus_dir, "documents", "doc_id", "text"))
    labels = stored_rows(corpus_dir, "labels", "doc_id", "quality", "toxic")
    pieces = corpus_pipeline.run(spark, corpus_dir).drop("ids").collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert sum(piece.length for piece in pieces) == sum(token_counts.values())
    retained_texts = {text_by_id[doc_id] for doc_id in token_counts}
    assert len(retained_texts) == len(token_counts)
    clean_retained = [
        text_by_id[doc_id] in retained_texts
        for doc_id, quality, toxic in labels
        if quality and not toxic
    ]
    unclean_retained = [
        text_by_id[doc_id] in retained_texts
        for doc_id, quality, toxic in labels
        if toxic or not quality
    ]
    assert sum(clean_retained) > 0.9 * len(clean_retained) and sum(
        unclean_retained
    ) < 0.1 * len(unclean_retained)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_cleaning_stage_preserves_columns_of_edge_case_rows(
    spark, test_data, name, stage
):
    data_dir = str(test_data / "sf0.001")
    docs = make_corpus_df(spark, edge_case_rows())
    result_df = stage(spark, docs, data_dir)
    assert result_df.dtypes == docs.dtypes
    row_counts = Counter(result_df.collect())
    assert row_counts and row_counts <= Counter(docs.collect())
    assert not stage(spark, docs.limit(0), data_dir).collect()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:2])
def test_filter_stage_evaluates_udf_once_without_shuffle(
    spark, test_data, capsys, name, stage
):
    data_dir = str(test_data / "sf0.001")
    stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and " Exchange" not in plan


def test_removing_repeated_passage_updates_n_chars(spark, corpus_dir):
    passage = generate_text(1, 60)
    docs = make_corpus_df(
        spark, [(1, passage), (2, f"own {passage} words"), (3, passage)]
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, corpus_dir)
    expected = [(1, passage, len(passage)), (2, "own words", 9), (3, "", 0)]
    assert count_row_occurrences(deduped_df, "doc_id", "text", "n_chars") == Counter(
        expected
    )
