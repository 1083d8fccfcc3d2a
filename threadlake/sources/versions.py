"""Versioned tables that support concurrent reads during a rebuild.

A rebuild writes to a hidden staging directory and renames it to the next `version=N` on success.
Readers use the highest version, so they never see a partial write, a failed write has no effect,
and a query that started on the previous version can finish on it.
"""

from collections import Counter, deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    lit,
    spark_partition_id,
)

from threadlake.sources.files import Location
from threadlake.sources.tables import PARQUET, BatchTable, Table

IDS_PER_BLOCK = 2**20
MAX_FILES_PER_BLOCK = 4
# Merges repeatedly rewrite the same text, so a higher compression ratio is worth the cost.
MERGE_COMPRESSION = "zstd"


class VersionedTable(Table):
    """A table that is overwritten atomically by publishing a new version.

    A stream may overwrite it on every trigger, so each writer retains only the latest
    `kept_versions` of the versions it wrote. Versions from earlier runs are never deleted.
    """

    kept_versions: int | None = 3

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        file_format: str = PARQUET,
    ):
        super().__init__(spark, folder, name, schema, file_format)
        self._own_versions: deque[Location] = deque()

    @property
    def version(self) -> int:
        """The current version number, or -1 if no version exists."""
        return max(self.location.partition_numbers("version"), default=-1)

    @property
    def content(self) -> Location:
        return self._folder_of(self.version)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self._publish(self.version + 1, df)
        return self.read()

    def start_empty(self) -> None:
        """Publish an empty version."""
        self._publish(self.version + 1, None)

    def write_once(
        self, build_df: Callable[[], DataFrame], version: int = 0
    ) -> DataFrame:
        """Idempotently write `build_df()` as `version` and return the stored rows."""
        if self.version < version:
            self._publish(version, build_df())
        return self.read()

    def journal(self, merge_name: str, schema: str) -> "Journal":
        """Return the journal that records the named merge's changes to this table."""
        folder = f"{self.folder}/journal/{self.name}"
        return Journal(self.spark, folder, merge_name, schema, self.file_format)

    def _folder_of(self, version: int) -> Location:
        return self.location / f"version={version}"

    def _publish(self, version: int, df: DataFrame | None) -> None:
        with self.location.new_draft() as staging_dir:
            if df is None:
                staging_dir.make_folder()
            else:
                self._write(df.select(*self.columns), staging_dir)
            self._annotate(staging_dir)
            staging_dir.move_to(self._folder_of(version))
        self._own_versions.append(self._folder_of(version))
        if self.kept_versions and len(self._own_versions) > self.kept_versions:
            self._own_versions.popleft().discard()

    def _write(self, df: DataFrame, staging_dir: Location) -> None:
        self._writer(df).save(staging_dir.path, self.file_format)

    def _annotate(self, staging_dir: Location) -> None:
        """Hook for subclasses to write layout metadata alongside a version's data files."""


class Journal(VersionedTable):
    """The change log of a single merge into a table."""

    compression = MERGE_COMPRESSION


class FollowedTable(VersionedTable):
    """A table that can be read as a stream across rebuilds and appends.

    Appends go to a log that rebuilds do not modify; a read returns the current version plus later
    log batches. A stream reads the snapshot that was current when it first started, then the log.
    It therefore receives every append exactly once and none of the rows written by later rebuilds.
    """

    kept_versions = None

    @property
    def appends(self) -> BatchTable:
        schema = f"{self.schema}, batch_no bigint"
        return BatchTable(
            self.spark, f"{self.folder}/appends", self.name, schema, self.file_format
        )

    def read(self) -> DataFrame:
        df = super().read()
        batches = self._batches_since(self.version)
        if not batches:
            return df
        return df.union(
            self.appends.read_partitions("batch_no", batches).drop("batch_no")
        )

    def append(self, df: DataFrame) -> None:
        if not self.exists():
            self.start_empty()
        self.appends.append_batch(self.appends.next_batch_no(), lambda: df)

    def stream(self, progress: Location, **options: object) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"{self.path} has not been written")
        version = progress.remembered(
            f"{self.name}_version", lambda: self._pin(progress)
        )
        offset = progress.remembered(
            f"{self.name}_log", lambda: self._batches_since(version).start
        )
        snapshot = self._file_stream(self._pinned(progress, version), **options)
        appended = self.appends.stream(progress, **options).filter(
            col("batch_no") >= offset
        )
        return snapshot.union(appended.drop("batch_no"))

    def _pin(self, progress: Location) -> int:
        """Return the current version as a stream's snapshot. Its files must stay immutable."""
        return self.version

    def _pinned(self, progress: Location, version: int) -> str:
        # Use a glob pattern so the version can be deleted after the stream has read it.
        return f"{self.path}/{{version={version}}}"

    def _batches_since(self, version: int) -> range:
        first_batch = self._folder_of(version).noted("_first_append") or 0
        return range(first_batch, self.appends.next_batch_no())

    def _annotate(self, staging_dir: Location) -> None:
        self.appends.location.make_folder()
        if first_batch := self.appends.next_batch_no():
            staging_dir.note("_first_append", first_batch)


class MergeableTable(FollowedTable):
    """A streamable table partitioned into id ranges (blocks), so merges rewrite few partitions.

    The site assigns ids sequentially and most changes affect recent items. `ids_per_block` takes
    effect on a rebuild and is stored with the data. This layout is opt-in because it costs an extra
    shuffle per rebuild and a snapshot copy per streaming reader.
    """

    compression = MERGE_COMPRESSION

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        file_format: str = PARQUET,
        ids_per_block: int = IDS_PER_BLOCK,
    ):
        super().__init__(spark, folder, name, schema, file_format)
        self.ids_per_block = ids_per_block

    @property
    def stored_width(self) -> int:
        """The `ids_per_block` that the current version was written with."""
        block_size = self.content.noted("_ids_per_block")
        if block_size is None:
            raise ValueError(
                f"{self.path} must be rebuilt as a mergeable table before a merge"
            )
        return block_size

    def prepare_merge(self) -> None:
        """Create the table if it is missing, or compact any pending appends into blocks."""
        if not self.exists():
            self.start_empty()
        elif self._batches_since(self.version):
            self.replace(self.read())

    def blocks_of(self, df: DataFrame) -> set[int]:
        """Return the blocks that the ids in `df` belong to."""
        return set(df.agg(collect_set(self._stored_block())).first()[0])

    def read_blocks(self, blocks: set[int]) -> DataFrame:
        return self.read_partitions("id_block", blocks)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by block and sort each partition by id."""
        return (
            _rebalance_by_block(df, self._stored_block())
            .sortWithinPartitions("id")
            .drop("id_block")
        )

    def replace_blocks(
        self, blocks: set[int], df: DataFrame, added_df: DataFrame | None = None
    ) -> None:
        """Overwrite `blocks` with `df`, leaving all other partitions untouched.

        Each task writes one file per block it has rows for, so `df` is shuffled only if the average
        file count would exceed `MAX_FILES_PER_BLOCK`. Pass `added_df` when all other rows come
        directly from the blocks' files; only `added_df` is then scanned to estimate the file count.
        """
        version_dir = self.content
        id_block = self._stored_block()
        block_dirs = {block: version_dir / f"id_block={block}" for block in blocks}
        old_files = {
            block: _list_data_files(folder) for block, folder in block_dirs.items()
        }
        if added_df is None:
            file_counts = _count_tasks_per_block(df, id_block)
        else:
            existing_counts = Counter(
                {block: len(names) for block, names in old_files.items()}
            )
            file_counts = existing_counts + _count_tasks_per_block(added_df, id_block)
        if file_counts.total() > MAX_FILES_PER_BLOCK * len(file_counts):
            self.refill_blocks(df)
        else:
            self.replace_partitions(df.withColumn("id_block", id_block), "id_block")
        # File names are unique per write, so a block that still has an old file received no rows.
        for block, names in old_files.items():
            if names and (block_dirs[block] / names[0]).exists():
                self.no_rows().write.save(
                    block_dirs[block].path, self.file_format, mode="overwrite"
                )

    def refill_blocks(self, df: DataFrame) -> None:
        """Rebalance `df` by block and overwrite the blocks it has rows for."""
        self.replace_partitions(
            _rebalance_by_block(df, self._stored_block()), "id_block"
        )

    def _stored_block(self) -> Column:
        return _get_id_block(self.stored_width)

    def _write(self, df: DataFrame, staging_dir: Location) -> None:
        rebalanced = _rebalance_by_block(df, _get_id_block(self.ids_per_block))
        self._writer(rebalanced).partitionBy("id_block").save(
            staging_dir.path, self.file_format
        )

    def _annotate(self, staging_dir: Location) -> None:
        super()._annotate(staging_dir)
        staging_dir.note("_ids_per_block", self.ids_per_block)

    def _pin(self, progress: Location) -> int:
        """Copy the current version for a streaming reader, since merges rewrite files in place."""
        version = self.version
        self._copy_in(progress).replace(
            self._reader().load(self._folder_of(version).path)
        )
        return version

    def _pinned(self, progress: Location, version: int) -> str:
        return self._copy_in(progress).content.path

    def _copy_in(self, progress: Location) -> VersionedTable:
        return VersionedTable(
            self.spark, progress.path, self.name, self.schema, self.file_format
        )


def _get_id_block(block_size: int) -> Column:
    return call_function("div", col("id"), lit(block_size))


def _rebalance_by_block(df: DataFrame, block_col: Column) -> DataFrame:
    return df.withColumn("id_block", block_col).hint("rebalance", "id_block")


def _count_tasks_per_block(df: DataFrame, block_col: Column) -> Counter[int]:
    block_tasks = (
        df.select(block_col.alias("id_block"))
        .select("*", spark_partition_id())
        .distinct()
    )
    return Counter(dict(block_tasks.groupBy("id_block").count().collect()))


def _list_data_files(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
