"""A many-to-one join that handles skewed keys by broadcasting or salting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from threadlake.operators.rows import get_unused_column_name

MAX_BROADCAST_IDS = 2_000_000


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets for a hot key, sized so that each reducer gets a few."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the query planner's size estimate, based on file sizes, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def can_broadcast_ids(df: DataFrame) -> bool:
    """Run a count to check whether `df` has few enough ids to broadcast."""
    return df.count() <= MAX_BROADCAST_IDS


def select_join_ids(df: DataFrame, force_broadcast: bool = False) -> DataFrame:
    """Select ids for a semi or anti join, with a broadcast hint if their count is small enough.

    Spark cannot predict filter selectivity and only learns the size after shuffling the other
    side. Set `force_broadcast` if an earlier count has already shown that the ids fit.
    """
    ids = df.select("id")
    return broadcast(ids) if force_broadcast or can_broadcast_ids(ids) else ids


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    spread_by: str = "id",
    tasks: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per `join_key`.

    A lookup table within the broadcast threshold needs no shuffle and is joined directly.
    Otherwise `df` is salted with a hash of `spread_by`, and each lookup row is replicated only to
    the salt buckets containing its key: hot keys spread over all reducers, rare keys stay one row.

    If `df` is already partitioned by `spread_by`, pass its partition count as `tasks`. Each stage
    then uses that many partitions and at least as many buckets, and the partitioning is restored.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_key, how)

    def maybe_repartition(input_df: DataFrame, *cols: str) -> DataFrame:
        return input_df.repartition(tasks, *cols) if tasks else input_df

    salt_col = get_unused_column_name(df, "lane")
    num_buckets = max(get_salt_bucket_count(df), tasks or 0)
    salted = maybe_repartition(
        df.withColumn(salt_col, pmod(xxhash64(spread_by), lit(num_buckets))),
        join_key,
        salt_col,
    )
    salted_lookup = maybe_repartition(
        salted.select(join_key, salt_col).distinct(), join_key
    ).join(lookup_df, join_key)
    return maybe_repartition(
        salted.join(salted_lookup, [join_key, salt_col], how).drop(salt_col), spread_by
    )
