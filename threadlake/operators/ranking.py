"""Top-N, ranking and running totals that avoid moving a whole table into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from threadlake.sources.scratch import materialize


def get_top_n(df: DataFrame, order_by: list[Column], n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`, numbered from 1 in a leading `place` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def get_top_n_per_group(
    df: DataFrame, group_cols: list[str], order_by: list[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group. Each task shuffles only its local top rows."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, row_number.alias("place"), *other_cols).filter(
        col("place") <= n
    )


def get_top_n_with_ties(
    df: DataFrame, score_cols: list[str], max_rank: int, rank_col: str
) -> DataFrame:
    """Return rows ranked up to `max_rank` by descending non-null `score_cols`; ties share a rank.

    The number of tied rows is unbounded, so ranks are computed on the top distinct scores (at most
    `max_rank` of them) and then broadcast-joined back to the rows.
    """
    df = materialize(df)
    order_by = [desc(score_col) for score_col in score_cols]
    rank = F.sum("count").over(Window.orderBy(*order_by)) - col("count") + 1
    ranks = (
        df.groupBy(*score_cols)
        .count()
        .orderBy(*order_by)
        .limit(max_rank)
        .select(*score_cols, rank.alias(rank_col))
        .filter(col(rank_col) <= max_rank)
    )
    return df.join(broadcast(ranks), score_cols).select(
        *df.columns, col(rank_col).cast("int")
    )


def with_running_total(
    df: DataFrame, order_col: str, block: Column, amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `amount`, ordered by the unique column `order_col`.

    `block` must be non-decreasing in `order_col`. Cumulative sums are computed in parallel within
    each block, so the global window only processes one subtotal per block.
    """
    with_blocks = df.withColumns({"block": block, "amount": amount})
    preceding_total = F.sum("subtotal").over(Window.orderBy("block")) - col("subtotal")
    block_offsets = (
        with_blocks.groupBy("block")
        .agg(F.sum("amount").alias("subtotal"))
        .select("block", preceding_total.alias("carried"))
    )
    block_running_total = F.sum("amount").over(
        Window.partitionBy("block").orderBy(order_col)
    )
    running_total = col("carried") + block_running_total
    return with_blocks.join(block_offsets, "block").select(
        *df.columns, running_total.alias(output_col)
    )
