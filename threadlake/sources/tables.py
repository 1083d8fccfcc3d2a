"""Tables with explicit schemas, stored in a type-preserving file format: Parquet or ORC."""

from collections.abc import Callable, Iterable
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from threadlake.sources.files import Location

PARQUET = "parquet"

Layout = TypeVar("Layout", bound="Table")


class Table:
    """A table stored as the file or directory `<folder>/<name>.<file_format>`."""

    # None uses the session's default codec.
    compression: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        file_format: str = PARQUET,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = name
        self.schema = schema
        self.file_format = file_format
        self.path = f"{self.folder}/{name}.{file_format}"

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.names

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def content(self) -> Location:
        """The file or directory containing the table's current data."""
        return self.location

    @property
    def progress(self) -> Location:
        """The checkpoint and state directory of the stream that writes this table."""
        return Location(self.spark, f"{self.folder}/progress/{self.name}")

    @property
    def checkpoint(self) -> Location:
        return self.progress / "checkpoint"

    def working_table(
        self, layout: type[Layout], name: str, schema: str, **options: int
    ) -> Layout:
        """Return a table where this table's streaming writer persists state between batches."""
        return layout(
            self.spark, self.progress.path, name, schema, self.file_format, **options
        )

    def exists(self) -> bool:
        return self.content.exists()

    def no_rows(self) -> DataFrame:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.fields
        )
        return self.spark.range(0).select(*null_cols)

    def read(self) -> DataFrame:
        """Read the table, raising an error if it does not exist."""
        return self._reader().load(self.content.path).select(*self.columns)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Other errors propagate."""
        return self.read() if self.exists() else self.no_rows()

    def stream(self, progress: Location, **options: object) -> DataFrame:
        """Stream existing and new rows to a consumer that checkpoints under `progress`."""
        # The file stream source accepts a directory or a glob, so use a glob for a single file.
        pattern = f"{self.folder}/{{{self.name}}}.{self.file_format}"
        return self._file_stream(
            pattern if self.location.is_file() else self.path, **options
        )

    def stored_partitions(self, column: str, values: Iterable[int]) -> list[int]:
        """Return the `values` whose partitions exist, without listing other partitions."""
        data_dir = self.content
        return [value for value in values if (data_dir / f"{column}={value}").exists()]

    def read_partitions(self, column: str, values: Iterable[int]) -> DataFrame:
        """Read the given partitions, skipping any that do not exist."""
        base = self.content.path
        paths = [
            f"{base}/{column}={value}"
            for value in self.stored_partitions(column, values)
        ]
        if not paths:
            return self.no_rows()
        return self._reader().load(paths, basePath=base).select(*self.columns)

    def replace_partitions(self, df: DataFrame, column: str) -> None:
        """Overwrite only the partitions present in `df`, committing once all are written."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(column).save(self.content.path, self.file_format)

    def preview(self, row_count: int) -> None:
        """Print the table name and up to `row_count` rows."""
        print(self.name)
        self.read().show(row_count, truncate=40)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).schema(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )

    def _file_stream(self, path: str, **options: object) -> DataFrame:
        df = self.spark.readStream.load(path, self.file_format, self.schema, **options)
        return df.select(*self.columns)


class BatchTable(Table):
    """An append-only table partitioned by `batch_no`, which is also its version number."""

    def as_of(self, version: int) -> DataFrame:
        """Read the table as of batch `version`, pruning later partitions."""
        return self.read().filter(col("batch_no") <= version)

    def next_batch_no(self) -> int:
        return 1 + max(self.location.partition_numbers("batch_no"), default=-1)

    def load(self, history: DataFrame) -> None:
        """Create the table from historical rows that already have a `batch_no`."""
        # Range partitioning limits files per batch; the extra keys split huge batches across tasks.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        range_keys = ("batch_no", "src_offset", spark_partition_id())
        clustered_df = history.select(*self.columns).repartitionByRange(
            num_partitions, *range_keys
        )
        clustered_df.write.partitionBy("batch_no").save(self.path, self.file_format)

    def append_batch(self, batch_no: int, build_df: Callable[[], DataFrame]) -> None:
        """Append a batch idempotently, skipping it if it already exists or is empty.

        Rows are written to a hidden staging directory that is then renamed. Readers therefore see
        each batch atomically, and a replayed batch creates no new files for a stream to pick up.
        """
        target = self.location / f"batch_no={batch_no}"
        if target.exists():
            return
        df = build_df().select(*(name for name in self.columns if name != "batch_no"))
        with self.location.new_draft() as staging_dir:
            batch_dir = staging_dir / "rows"
            df.write.save(batch_dir.path, self.file_format)
            if not self._reader().load(batch_dir.path).isEmpty():
                batch_dir.move_to(target)


class HourlyTable(Table):
    """A table partitioned by `hour`, the number of hours since the epoch."""

    def read_newest_hours(self, min_rows: int) -> DataFrame:
        """Read enough of the latest hourly partitions to get at least `min_rows`, if available."""
        hours = self.location.partition_numbers("hour")
        num_hours = 1
        while True:
            df = self.read_partitions("hour", hours[-num_hours:])
            if num_hours >= len(hours) or len(df.take(min_rows)) == min_rows:
                return df
            num_hours *= 2
