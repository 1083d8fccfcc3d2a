"""Word vectors built from co-occurrence counts in the comments, with no training loop.

Each word is represented by its positive pointwise mutual information (PPMI) with every context
word. That sparse row is projected to `DIMENSIONS` components by signed feature hashing, which
approximately preserves the angles between rows (Weinberger et al., "Feature Hashing for Large
Scale Multitask Learning", 2009). Unlike MLlib's Word2Vec, this never needs the whole vocabulary
on one machine, and it produces the same vectors regardless of partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from threadlake.functions.arrays import array_shift
from threadlake.functions.text import words
from threadlake.operators.embeddings import DIMENSIONS
from threadlake.operators.joins import lookup_join
from threadlake.sources.scratch import materialize


def learn_word_vectors(
    comments: DataFrame, min_occurrences: int = 5, window_size: int = 2
) -> DataFrame:
    """Return `word`, `occurrences` and `embedding` for words seen at least `min_occurrences` times.

    Words co-occur if they are at most `window_size` positions apart. Vectors have unit length, or
    are all zeros for a word with no informative context.
    """
    pairs = _count_cooccurrences(comments, window_size)
    occurrences = (
        (F.sum("count") / (2 * window_size)).cast("bigint").alias("occurrences")
    )
    counts = pairs.groupBy("word").agg(occurrences)
    vocabulary = materialize(counts.filter(col("occurrences") >= min_occurrences))
    cooccurrence_rate = (
        2 * window_size / (vocabulary.agg(F.sum("occurrences")).first()[0] or 1)
    )

    pairs = lookup_join(
        pairs, vocabulary.toDF("other", "other_uses"), "other", spread_by="word"
    )
    pairs = lookup_join(pairs, vocabulary, "word", spread_by="other")
    expected_count = cooccurrence_rate * col("occurrences") * col("other_uses")
    # Scale by sqrt(count) to downweight the many pairs that co-occur once or twice by chance.
    weighted_pmi = log(col("count") / expected_count) * sqrt("count")

    embeddings = _apply_feature_hashing(
        pairs.withColumn("strength", weighted_pmi).filter(col("strength") > 0)
    )
    return vocabulary.join(embeddings, "word", "left").withColumn(
        "embedding",
        coalesce("embedding", array_repeat(lit(0).cast("float"), DIMENSIONS)),
    )


def _count_cooccurrences(comments: DataFrame, window_size: int) -> DataFrame:
    """Count co-occurrences of `word` and `other`. Each pair is counted once, then mirrored.

    Texts are padded with empty strings so that every occurrence has exactly 2 * `window_size`
    neighbours. Word counts can then be derived from the pairs without rescanning the texts.
    """
    padding = array_repeat(lit(""), window_size)
    shifted = [
        array_shift(col("words"), i).alias(f"at{i}") for i in range(window_size + 1)
    ]
    next_word = explode(array(*(f"at{i}" for i in range(1, window_size + 1))))
    pair_counts = materialize(
        comments.select(
            concat(padding, words(col("text_clean")), padding).alias("words")
        )
        .select(inline(arrays_zip(*shifted)))
        .select("at0", next_word.alias("next"))
        .filter(col("next").isNotNull())
        .groupBy(
            least("at0", "next").alias("low"), greatest("at0", "next").alias("high")
        )
        .count()
    )
    symmetric = pair_counts.selectExpr(
        "stack(2, low, high, high, low) AS (word, other)", "count"
    )
    return symmetric.filter(col("word") != "")


def _apply_feature_hashing(weighted_pairs: DataFrame) -> DataFrame:
    """Sum `strength` into unit vectors, using each context word's hash for the axis and sign."""
    bucket = pmod(xxhash64("other"), lit(2 * DIMENSIONS)).cast("int")
    signed_weight = when(bucket < DIMENSIONS, col("strength")).otherwise(
        -col("strength")
    )
    unit_vector = transform(
        sequence(lit(0), lit(DIMENSIONS - 1)),
        lambda axis: coalesce(col("by_axis")[axis], lit(0)) / col("norm"),
    )
    return (
        weighted_pairs.groupBy("word", (bucket % DIMENSIONS).alias("axis"))
        .agg(F.sum(signed_weight).alias("value"))
        .groupBy("word")
        .agg(
            map_from_entries(collect_list(struct("axis", "value"))).alias("by_axis"),
            sqrt(F.sum(col("value") ** 2)).alias("norm"),
        )
        .filter(col("norm") > 0)
        .select("word", unit_vector.cast("array<float>").alias("embedding"))
    )
