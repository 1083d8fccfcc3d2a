"""Model evaluation on the holdout set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_position,
    array_union,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from threadlake.models.classifier import join_ratings
from threadlake.models.tagger import NameTagger, filter_valid_sentences
from threadlake.operators.sentiment import NEGATIVE, NEUTRAL, POSITIVE, Labeller


def compare_labellers(
    comments: DataFrame, ratings: DataFrame, lexicon: Labeller, classifier: Labeller
) -> DataFrame:
    """Return holdout confusion matrices for the lexicon and classifier, one row per true label."""
    eval_df = join_ratings(comments, ratings, holdout=True)
    eval_df = lexicon(eval_df).withColumnRenamed("sentiment_result", "lexicon")
    eval_df = classifier(eval_df).withColumnRenamed("sentiment_result", "learned")
    labels_by_method = {
        "lexicon": (POSITIVE, NEGATIVE, NEUTRAL),
        "learned": (POSITIVE, NEGATIVE),
    }

    def build_confusion_row(true_label: str) -> Column:
        has_true_label = col("sentiment") == true_label
        prediction_counts = (
            count_if(has_true_label & (col(method) == label)).alias(f"{method}_{label}")
            for method, labels in labels_by_method.items()
            for label in labels
        )
        support = count_if(has_true_label).alias("test_comments")
        return struct(lit(true_label).alias("true_label"), support, *prediction_counts)

    rows = array(build_confusion_row(POSITIVE), build_confusion_row(NEGATIVE))
    return eval_df.agg(rows.alias("rows")).select(inline("rows"))


def score_tagger(tagged: DataFrame, tagger: NameTagger) -> DataFrame:
    """Return true, predicted and exact-match counts, precision, recall and F1 per entity type."""
    eval_df = tagger.tag(filter_valid_sentences(tagged, holdout=True)).select(
        _extract_entity_spans(col("tags")).alias("marked"),
        _extract_entity_spans(col("predicted_tags")).alias("found"),
    )
    is_actual, is_predicted = (
        array_contains(column, col("span")) for column in ("marked", "found")
    )
    num_actual, num_predicted, num_correct = map(
        col, ("marked_names", "found_names", "correct_names")
    )
    return (
        eval_df.withColumn("span", explode(array_union("marked", "found")))
        .groupBy("span.entity_type")
        .agg(
            count_if(is_actual).alias("marked_names"),
            count_if(is_predicted).alias("found_names"),
            count_if(is_actual & is_predicted).alias("correct_names"),
        )
        .withColumns(
            {
                "span_precision": try_divide(num_correct, num_predicted),
                "span_recall": try_divide(num_correct, num_actual),
                "span_f1": 2 * num_correct / (num_actual + num_predicted),
            }
        )
    )


def _extract_entity_spans(tags: Column) -> Column:
    """Return (start, length, type) for each 'B-' tag and the same-type 'I-' tags that follow."""

    def build_span(tag: Column, start: Column) -> Column:
        entity_type = substr(tag, lit(3))
        remaining = array_append(F.slice(tags, start + 2, size(tags)), "")
        continues_span = transform(
            remaining, lambda x: x == concat(lit("I-"), entity_type)
        )
        length = array_position(continues_span, False)
        span = struct(
            start.alias("at"), length.alias("length"), entity_type.alias("entity_type")
        )
        return when(tag.startswith("B-"), span)

    return array_compact(transform(tags, build_span))
