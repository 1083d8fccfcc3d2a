"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. It runs its upstream jobs and writes
their tables to scratch space, so `data_dir` is never modified. Queries that can be expressed in
SQL have an equivalent DuckDB SQL file of the same name in their package.
"""
