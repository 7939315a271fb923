"""Parquet tables that support safe appends and rewrites. Data files are immutable."""

import dataclasses
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, max_by, split_part
from pyspark.sql.types import ArrayType, StructType

from orderflow.schemas import BOOLEAN, LONG, TEXT, struct_type
from orderflow.sources.folder import Folder
from orderflow.sources.reclaiming import OwnedFolders, CleanupResult
from orderflow.sources.versions import ConcurrentRewriteError, Mark, Version, Versions

# Number of small writes a table accumulates before a stream compacts them.
MAX_SMALL_WRITES = 32
_STAGED_NAME = re.compile("[0-9a-f]{32}")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Table:
    """A versioned table with a declared schema. Columns omitted from a write read as null."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._versions = Versions(spark, self.path)
        self._own = OwnedFolders(spark, self.path)

    def version(self) -> Version:
        """Return the current version, which can be passed to ``read`` and ``replace``."""
        return self._versions.latest()

    def data_paths(self, version: Version | None = None) -> list[str]:
        """Return the plain Parquet paths of ``version`` (default: current), for use by any tool."""
        folders = (version or self.version()).folders
        return [
            name if _is_attached(name) else f"{self.path}/{name}" for name in folders
        ]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (default: current), isolated from later writes."""
        paths = self.data_paths(version)
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_by_folder(self, version: Version) -> DataFrame:
        """Read ``version`` with a ``folder`` column naming each row's source folder."""
        staged_folders = [name for name in version.folders if not _is_attached(name)]
        sources = [
            ([name], lit(name)) for name in version.folders if _is_attached(name)
        ]
        if staged_folders:
            parent_folder = split_part(F.col("_metadata.file_path"), lit("/"), lit(-2))
            sources.append((staged_folders, parent_folder))
        dfs = (
            self.read(Version(folders=names)).withColumn("folder", col)
            for names, col in sources
        )
        empty_df = empty_frame(self.spark, struct_type(self.schema, folder=TEXT))
        return reduce(DataFrame.unionByName, dfs, empty_df)

    def part_with(self, condition: Column, version: Version) -> Version:
        """Prune ``version`` to the folders with rows matching ``condition``, to limit a rewrite.

        A version with a single folder is returned without being scanned.
        """
        return self._part(lambda df: df.filter(condition), version)

    def part_holding(self, keys: DataFrame, version: Version) -> Version:
        """Prune like ``part_with``, matching rows by a semi join on the columns of ``keys``."""
        return self._part(lambda df: df.join(keys, keys.columns, "left_semi"), version)

    def _part(
        self, row_filter: Callable[[DataFrame], DataFrame], version: Version
    ) -> Version:
        if len(version.folders) < 2:
            return version
        matched = (
            row_filter(self.read_by_folder(version))
            .agg(collect_set("folder"))
            .first()[0]
        )
        return dataclasses.replace(
            version, folders=[n for n in version.folders if n in matched]
        )

    def append(self, df: DataFrame, mark: Mark | None = None) -> None:
        """Append ``df``, unless the write identified by ``mark`` is already committed."""
        if not self.version().includes(mark):
            self.switch_to(self.stage(df), Version(), mark)

    def attach(self, paths: Sequence[str]) -> None:
        """Add external Parquet files or folders to the table without copying them.

        The table never modifies them, and they must remain available until it is next replaced.
        """
        absolute_paths = [Folder(self.spark, path).absolute_path() for path in paths]
        self._versions.switch(add=absolute_paths, drop=[])

    def replace(
        self, df: DataFrame, mark: Mark | None = None, of: Version | None = None
    ) -> None:
        """Replace the rows of version ``of`` with ``df``, preserving rows appended since."""
        version = of or self.version()
        if not version.includes(mark):
            self.switch_to(self.stage(df), version, mark)

    def delete(self, condition: Column) -> int:
        """Delete rows matching ``condition`` and return the count. Concurrent appends are safe."""
        pruned_version = self.part_with(condition, self.version())
        df = self.read(pruned_version)
        deleted_count = df.filter(condition).count()
        if deleted_count:
            self.replace(df.filter(~condition.eqNullSafe(True)), of=pruned_version)
        return deleted_count

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder that is not yet visible to readers, and return its name."""
        name = self._own.new_name()
        _conform_to_schema(df, self.schema).write.parquet(f"{self.path}/{name}")
        return name

    def switch_to(
        self, staged_folder: str, of: Version, mark: Mark | None = None
    ) -> None:
        """Commit a staged folder, replacing the rows of version ``of``."""
        self._versions.switch(add=[staged_folder], drop=of.folders, mark=mark)
        self._own.publish(staged_folder)
        self._own.retire(of.folders)

    def combine_small_writes(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact small writes into one folder of well-sized files once enough have accumulated.

        Older writes that are larger than all later ones combined are skipped, so the cost scales
        with the recent data rather than the size of the table.
        """
        version = self.version()
        if len(version.folders) < MAX_SMALL_WRITES:
            return
        sizes = [Folder(self.spark, path).size() for path in self.data_paths(version)]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), 0
        )
        to_compact = dataclasses.replace(version, folders=version.folders[start_index:])
        with suppress(ConcurrentRewriteError):
            self.replace(
                transform(self.read(to_compact)).hint("rebalance"), of=to_compact
            )

    def obsolete(self, age: timedelta = timedelta(0)) -> list[str]:
        """List the paths that no version has referenced, and no job has written to, for ``age``."""
        recent_versions, superseded_paths = self._versions.split_at(age)
        used = {name for version in recent_versions for name in version.folders}
        old_names = Folder(self.spark, self.path).names_older_than(age)
        unused = [
            name
            for name in old_names
            if _STAGED_NAME.fullmatch(name) and name not in used
        ]
        return [f"{self.path}/{name}" for name in unused] + superseded_paths

    def reclaim(self, age: timedelta) -> CleanupResult:
        """Delete files written by this instance that have been unreferenced for ``age``.

        Current and attached files, uncommitted writes and files from other jobs or earlier runs
        are kept, so a stream can keep writing and an interruption does not affect table contents.
        ``age`` should exceed the duration of the longest read of an earlier version.
        """
        # List committed writes first: one that commits later may look unused but must be kept.
        committed = self._own.published()
        unused = set(self.obsolete(age))
        freed = sum(
            self._own.remove(name)
            for name in committed
            if f"{self.path}/{name}" in unused
        )
        return CleanupResult(freed + self._versions.reclaim(age), self.obsolete(age))


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the ``schema`` columns present in ``df``, matching nested fields by name."""
    actual_types = {column.name: column.dataType for column in df.schema}
    target = StructType([column for column in schema if column.name in actual_types])
    mismatched = [
        column for column in target if column.dataType != actual_types[column.name]
    ]
    if not mismatched:
        return df.select(target.names)
    flat_fields = [
        c for c in mismatched if not isinstance(c.dataType, (StructType, ArrayType))
    ]
    return df.withColumns(
        {c.name: F.col(c.name).cast(c.dataType) for c in flat_fields}
    ).to(target)


def _is_attached(name: str) -> bool:
    return "/" in name


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the rows changed.

    Changes are appended and reads return the latest per key. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.schema = schema
        self.key = list(key)
        self._changes = Table(
            spark, path, struct_type(schema, _sequence=LONG, _removed=BOOLEAN)
        )

    def version(self) -> Version:
        """Return the current version."""
        return self._changes.version()

    def read(
        self, keys: DataFrame | None = None, on: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to ``keys`` on its key columns.

        ``on`` overrides the join condition and may use only the table's key columns. Filters on
        key columns are pushed down to the scan.
        """
        version = self.version()
        df = self._changes.read(version)
        if keys is not None:
            df = df.join(keys, keys.columns if on is None else on, "left_semi")
        if len(version.folders) > 1:
            df = self._latest(df)
        return df.filter(~F.col("_removed")).select(self.schema.names)

    def upsert(
        self,
        df: DataFrame,
        mark: Mark | None = None,
        remove_where: Column | None = None,
    ) -> None:
        """Upsert ``df``, whose keys must be unique. Rows matching ``remove_where`` are deleted."""
        self._changes.combine_small_writes(self._latest)
        metadata_columns = {
            "_sequence": lit(self.version().number + 1),
            "_removed": (
                lit(False) if remove_where is None else remove_where.eqNullSafe(True)
            ),
        }
        self._changes.append(df.withColumns(metadata_columns), mark)

    def reclaim(self, age: timedelta) -> CleanupResult:
        """Delete change files superseded by compaction. See ``Table.reclaim``."""
        return self._changes.reclaim(age)

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_cols = [name for name in changes.columns if name not in self.key]
        return changes.groupBy(self.key).agg(
            *[max_by(c, "_sequence").alias(c) for c in value_cols]
        )
