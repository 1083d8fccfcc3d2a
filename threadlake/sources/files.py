"""File operations used by tables, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        ]

    def partition_numbers(self, column: str) -> list[int]:
        """Return the sorted integer values of the `column=value` partition directories."""
        name_parts = (name.partition("=") for name in self.names())
        return sorted(int(value) for name, _, value in name_parts if name == column)

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def new_temporary_folder(self) -> "Location":
        """Create a subdirectory that is deleted when the application exits."""
        temp_dir = self / f"threadlake-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def new_draft(self) -> Iterator["Location"]:
        """Yield a hidden staging path in this directory; delete anything left there on exit."""
        staging = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            staging.discard()

    def discard(self) -> None:
        """Recursively delete this path. Use only on paths created by the running job."""
        self._files.delete(self._hadoop_path, True)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def noted(self, name: str) -> int | None:
        """Read the integer in the metadata file `name`, or return None if it does not exist."""
        metadata_file = self / name
        if not metadata_file.exists():
            return None
        with closing(self._files.open(metadata_file._hadoop_path)) as input_stream:
            return int(input_stream.readLine())

    def note(self, name: str, value: int) -> None:
        """Write an integer to the metadata file `name`, which must not already exist."""
        with self.new_draft() as staging_file:
            with closing(
                self._files.create(staging_file._hadoop_path)
            ) as output_stream:
                output_stream.writeBytes(f"{value}\n")
            staging_file.move_to(self / name)

    def remembered(self, name: str, default_factory: Callable[[], int]) -> int:
        """Return the integer stored in `name`, initializing it from `default_factory` if absent."""
        value = self.noted(name)
        if value is None:
            self.note(name, value := default_factory())
        return value
