"""SQL over DataFrames."""

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame

# Temp views are session-scoped, and concurrent statements may use one name for different data.
_views_lock = threading.Lock()


def run_sql_with_views(
    views: Mapping[str, DataFrame], statement: str, **params: object
) -> DataFrame:
    """Register the DataFrames as temp views and run a SQL statement with named parameters."""
    if not views:
        raise ValueError("there is no table to answer from")
    with _views_lock:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return df.sparkSession.sql(statement, args=params)
