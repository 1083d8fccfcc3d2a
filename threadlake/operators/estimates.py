"""Approximate reports computed from fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from threadlake.operators.keywords import (
    TOP_KEYWORDS,
    KeywordRules,
    is_reportable_keyword,
    explode_keywords,
)
from threadlake.sources.scratch import materialize

# Fills a sketch of 2^15 slots, whose count error is at most 3.5 / 2^15 of total occurrences.
TRACKED_KEYWORDS = 24_000
SKETCH_MERGE_PARTITIONS = 256
HASH_BUCKETS_PER_SAMPLE = 64
# 2^14 HyperLogLog registers give a standard error of 0.8%.
AUTHOR_REGISTER_BITS = 14
PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def frequent_keywords(
    comments: DataFrame,
    rules: KeywordRules,
    limit: int = TOP_KEYWORDS,
    tracked: int = TRACKED_KEYWORDS,
) -> DataFrame:
    """Return the top keywords with approximate counts, without shuffling the vocabulary.

    Per-task sketches are merged in two stages so that no reducer reads all of them. A sketch only
    reports keywords whose counts exceed its error bound. If there are too few, the rest are
    indistinguishable within that bound, so any of them can pad the result.
    """
    occurrences = explode_keywords(comments, rules).filter(is_reportable_keyword())
    merge_bucket = spark_partition_id() % SKETCH_MERGE_PARTITIONS
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {limit})"
    )
    estimates = materialize(
        occurrences.groupBy(merge_bucket)
        .agg(expr(f"approx_top_k_accumulate(keyword, {tracked})").alias("sketch"))
        .groupBy(lit("all"))
        .agg(expr(top_k_expr).alias("top"))
        .select(inline_outer("top"))
        .dropna()
        .toDF("keyword", "approx_occurrences")
    )
    num_missing = limit - estimates.count()
    if not num_missing:
        return estimates
    unreported = occurrences.join(broadcast(estimates), "keyword", "left_anti")
    return estimates.union(_count_sampled_keywords(unreported, num_missing))


def _count_sampled_keywords(occurrences: DataFrame, sample_size: int) -> DataFrame:
    """Return exact counts for `sample_size` hash-sampled keywords, without shuffling the rest."""
    hashed = occurrences.withColumn("lot", xxhash64("keyword"))
    min_hashes = hashed.groupBy(
        col("lot") % (HASH_BUCKETS_PER_SAMPLE * sample_size)
    ).agg(F.min("lot").alias("lot"))
    sampled_hashes = broadcast(
        min_hashes.select("lot").orderBy("lot").limit(sample_size)
    )
    return (
        hashed.join(sampled_hashes, "lot", "left_semi")
        .groupBy("keyword")
        .count()
        .limit(sample_size)
    )


def estimate_daily_authors(comments: DataFrame) -> DataFrame:
    """Count comments and approximate distinct authors per UTC day, plus an 'all' total row."""
    # Hash the author because the sketch would otherwise ignore empty strings.
    author_hash = when(col("author").isNotNull(), xxhash64("author"))
    daily = (
        comments.filter(col("posted_at").isNotNull())
        .groupBy(col("posted_at").cast("date").alias("day"))
        .agg(
            count("*").alias("comment_count"),
            hll_sketch_agg(author_hash, AUTHOR_REGISTER_BITS).alias("authors"),
        )
    )
    overall = daily.agg(
        lit("all"), coalesce(F.sum("comment_count"), lit(0)), hll_union_agg("authors")
    )
    return (
        daily.select(
            col("day").cast("string").alias("day_label"), "comment_count", "authors"
        )
        .union(overall)
        .withColumn("approx_authors", hll_sketch_estimate("authors"))
        .drop("authors")
    )


def estimate_percentiles(df: DataFrame, *columns: str) -> DataFrame:
    """Compute the approximate `PERCENTILES` of each given column."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = (
        struct(
            lit(name).alias("column_name"),
            lit(percentile).alias("percentile_no"),
            count(name).alias("value_count"),
            percentile_approx(name, fractions, RANK_ACCURACY)[index]
            .cast("double")
            .alias("approx_value"),
        )
        for name in columns
        for index, percentile in enumerate(PERCENTILES)
    )
    return df.agg(array(*estimates).alias("estimates")).select(inline("estimates"))
