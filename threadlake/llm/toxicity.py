"""Toxicity scoring with a convolutional text classifier and per-language thresholds.

Scores depend only on the text. The language only selects the decision threshold, since the model
is less confident in languages with less training data.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    when,
)

from threadlake.llm.frames import store, text_or_empty, join_lookup
from threadlake.llm.text_cnn import TextCnn
from threadlake.llm.training import SampleLimits, collect_labelled_sample

SAMPLE_LIMITS = SampleLimits(zeros=3000, ones=2000)
TEXT_BATCH_SIZE = 256

DEFAULT_THRESHOLD = 0.7
CANDIDATE_THRESHOLDS = tuple(step / 20 for step in range(6, 20))
MIN_EXAMPLES = 10


@dataclass(frozen=True)
class ToxicityModel:
    network: TextCnn

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SAMPLE_LIMITS,
    ) -> "ToxicityModel":
        """Train on a sample of the documents labelled 1 (toxic) or 0, capped by `limits`.

        If there are no labels, every text scores 0.5.
        """
        return cls(TextCnn(*collect_labelled_sample(documents, labels, limits)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 based only on the full `text`. No rows are dropped.

        Null or empty text scores the same as a short text with only out-of-vocabulary words.
        """
        broadcast_network = documents.sparkSession.sparkContext.broadcast(self.network)

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = (
                texts.slice(start, TEXT_BATCH_SIZE)
                for start in range(0, len(texts), TEXT_BATCH_SIZE)
            )
            results = (
                broadcast_network.value.probabilities(batch.tolist())
                for batch in batches
            )
            return pa.chunked_array(results, pa.float64()).combine_chunks()

        # Mark the UDF nondeterministic, or Spark copies it into a null filter pushed below a later
        # join and evaluates it twice.
        return documents.withColumn(
            "score", score_texts.asNondeterministic()(text_or_empty())
        )


def calibrate_thresholds(
    examples: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Return, per `lang`, the `threshold` on `score` that minimizes errors against `label`.

    Ties are broken by distance to the default threshold. Languages with fewer than `min_examples`
    of either label are omitted.
    """
    is_toxic = col("label").cast("int") == 1
    candidates = (
        struct(
            count_if((col("score") >= threshold) != is_toxic).alias("errors"),
            lit(abs(threshold - DEFAULT_THRESHOLD)).alias("distance"),
            lit(threshold).alias("threshold"),
        )
        for threshold in CANDIDATE_THRESHOLDS
    )
    has_enough_examples = least(count_if(is_toxic), count_if(~is_toxic)) >= min_examples
    best_threshold = when(
        has_enough_examples, array_min(array(*candidates))["threshold"]
    )
    return store(
        examples.groupBy("lang")
        .agg(best_threshold.alias("threshold"))
        .dropna()
        .hint("rebalance")
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the `threshold` for each row's `lang` and a `rejected` flag for scores at or above it.

    Rows whose language is null or has no calibrated threshold use the default threshold.
    """

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        threshold = coalesce(lookup_row["threshold"], lit(DEFAULT_THRESHOLD))
        return {"threshold": threshold, "rejected": col("score") >= threshold}

    threshold_lookup = thresholds.select(col("lang").alias("key"), "threshold")
    return join_lookup(
        scored, col("lang"), threshold_lookup, build_output_columns, spread_by="doc_id"
    )
