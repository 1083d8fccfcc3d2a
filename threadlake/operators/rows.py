"""General-purpose DataFrame helpers."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, with each one's key in a leading `label_col` column.

    Missing columns are filled with nulls.
    """
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def prevent_expression_inlining(df: DataFrame, *key_cols: str) -> DataFrame:
    """Add an optimizer barrier so that each column is evaluated exactly once per row.

    Spark inlines a column's expression into the filters and lambdas that use it, regardless of
    cost. Wrapping each row in a struct array and exploding it again blocks that optimization.
    `key_cols` bypass the barrier so that Spark still recognizes any partitioning on them.
    """
    non_key_cols = (name for name in df.columns if name not in key_cols)
    return df.select(*key_cols, inline(array(struct(*non_key_cols))))


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
