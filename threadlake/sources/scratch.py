"""Scratch storage shared by all executors, for results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from threadlake.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return Location(spark, get_shared_folder(spark)).new_temporary_folder().path


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write `df` to a scratch table with the given Parquet `options` and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession), options)


@contextmanager
def workspace(spark: SparkSession, **options: str) -> Iterator[Materializer]:
    """Yield a `materialize` function whose tables are deleted when the `with` block exits."""
    with Location(spark, get_shared_folder(spark)).new_draft() as temp_dir:
        yield lambda df: _write_and_reload(df, temp_dir.path, options)


def _write_and_reload(df: DataFrame, folder: str, options: dict[str, str]) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="threadlake-")
