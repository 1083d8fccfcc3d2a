"""Rebuild plans: ordered mappings from each table to the function that builds its contents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, lit

from threadlake.operators.rows import union_with_label
from threadlake.sources.versions import VersionedTable

# Each builder is called only after the preceding tables are written, so it can read from them.
RebuildPlan = dict[VersionedTable, Callable[[], DataFrame]]


def execute_rebuild(plan: RebuildPlan) -> None:
    """Overwrite the tables in order. If one fails, it and all later tables are left unchanged."""
    for table, build_df in plan.items():
        table.replace(build_df())


def compute_control_totals(
    aggregations: dict[str, tuple[DataFrame, Column]],
) -> DataFrame:
    """Return the `row_count` and the given aggregate, as `total`, for each `table_name`."""
    metrics = {
        name: df.agg(
            count("*").alias("row_count"), coalesce(total_expr, lit(0)).alias("total")
        )
        for name, (df, total_expr) in aggregations.items()
    }
    return union_with_label("table_name", metrics)
