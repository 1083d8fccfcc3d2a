"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPE = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "BLOB": "binary",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
    "FLOAT[]": "array<float>",
}


def connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def fetch_sql_rows(data_dir, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted by their non-float values."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [_sort_key(v) for v in row if not isinstance(v, float)]
    )


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    """Assert that `df` matches the query's column names, types and rows, ignoring row order."""
    sql_schema = fetch_sql_rows(data_dir, f"DESCRIBE {sql}")
    assert df.dtypes == [
        (name, DUCKDB_TO_SPARK_TYPE[dtype]) for name, dtype, *_ in sql_schema
    ]
    actual = collect_sorted_rows(df)
    expected = sort_rows(fetch_sql_rows(data_dir, sql))
    for left, right in zip(actual, expected):
        assert left == right or all(map(_values_equal, left, right)), (left, right)
    assert len(actual) == len(expected)


def _sort_key(value):
    return (value is None, repr(value) if isinstance(value, list | tuple) else value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right
