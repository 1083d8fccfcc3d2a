"""Shared DataFrame helpers for the corpus operators: scratch tables, hash keys and lookup joins."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from threadlake.operators.joins import (
    fits_broadcast,
    get_salt_bucket_count,
    lookup_join,
)
from threadlake.operators.rows import get_unused_column_name
from threadlake.sources import scratch
from threadlake.sources.scratch import Materializer

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_key() -> Column:
    """Return an MD5 digest of the text, for identifying exact duplicates."""
    return unhex(md5(text_or_empty()))


def row_key() -> Column:
    """Return a digest of `doc_id` and text, to distinguish rows with null or duplicate ids."""
    return unhex(
        md5(concat_ws(":", md5(text_or_empty()), col("doc_id").cast("string")))
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the `with` block finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory for the lifetime of the application."""
    with freeing_shuffles(rows.sparkSession):
        return scratch.materialize(rows, compression="zstd")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `store` whose tables are deleted when the `with` block exits."""
    with scratch.workspace(spark, compression="zstd") as materialize:
        yield freeing_shuffles(spark)(materialize)


def join_lookup(
    rows: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    spread_by: str | None = None,
) -> DataFrame:
    """Left join `rows` to `lookup_df` and add the columns returned by `build_columns`.

    `lookup_df` must be unique on its `key` column. The matching row is passed to `build_columns`
    as a struct, which is null if there is no match. If the join key may be skewed, set
    `spread_by` to the column to salt on.
    """
    key_col = get_unused_column_name(rows, "key")
    match_col = get_unused_column_name(rows, "found")
    values = struct(*(name for name in lookup_df.columns if name != "key"))
    left_df = rows.withColumn(key_col, join_key)
    right_df = lookup_df.select(col("key").alias(key_col), values.alias(match_col))
    if spread_by:
        joined_df = lookup_join(left_df, right_df, key_col, "left", spread_by)
    else:
        joined_df = left_df.join(right_df, key_col, "left")
    return joined_df.withColumns(build_columns(col(match_col))).drop(key_col, match_col)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a `lookup_df` with unique keys, salting hot keys by a hash of `spread_by`.

    `key_counts` holds the join keys and the row `count` for each. A key is hot if it exceeds one
    salt bucket's share of the rows. There are thus fewer hot keys than buckets, which bounds the
    broadcast, and only their lookup rows are replicated. Unlike `lookup_join`, this scans `rows`
    only once.
    """
    join_keys = key_counts.drop("count").columns
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, join_keys, how)
    salt_col = get_unused_column_name(rows, "lane")
    row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        *join_keys, ceil(row_fraction * get_salt_bucket_count(rows)).alias(salt_col)
    )
    hot_keys = broadcast(store(salt_counts.filter(col(salt_col) > 1)))
    num_salts = coalesce(salt_col, lit(1))
    salted_df = rows.join(hot_keys, join_keys, "left").withColumn(
        salt_col, pmod(xxhash64(spread_by), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        salt_col, all_salts
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def draw(rows: DataFrame, key_col: str, sample_size: int, total_rows: int) -> DataFrame:
    """Deterministically sample up to `sample_size` distinct rows by hashing `key_col`."""
    hash_bucket = pmod(xxhash64(key_col, lit("draw")), lit(max(total_rows, 1)))
    # Pre-filter to about twice the sample size to keep the final sort small.
    return (
        rows.filter(hash_bucket < 2 * sample_size + 64)
        .distinct()
        .orderBy(hash_bucket, key_col)
        .limit(sample_size)
    )


def with_row_struct(rows: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full input as a `row` struct, so added columns cannot overwrite it."""
    return rows.select(*columns, struct("*").alias("row"))
