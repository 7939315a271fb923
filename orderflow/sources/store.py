"""Storage layout and loaders for the shop's tables."""

from collections.abc import Mapping
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow import schemas
from orderflow.sources.archive import Archive
from orderflow.sources.document_schema import DocumentSchema
from orderflow.sources.folder import Folder
from orderflow.sources.table import KeyedTable, Table
from orderflow.sources.versions import VERSIONS_FOLDER

LIVE = "live_orders"
ARCHIVE = "archived_orders"


class Store:
    """The tables maintained by the jobs, each in a subdirectory of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    def path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def table(self, name: str) -> Table:
        """Return a named table other than the archive, such as a dimension."""
        if name not in self._tables:
            schema = (
                self._widened(schemas.LIVE_ORDER)
                if name == LIVE
                else schemas.TABLES[name]
            )
            self._tables[name] = Table(self.spark, self.path(name), schema)
        return self._tables[name]

    @cached_property
    def live(self) -> Table:
        """Recent orders, plus archived orders that have not been purged yet."""
        return self.table(LIVE)

    @cached_property
    def archive(self) -> Archive:
        """Historical orders, partitioned by date."""
        return Archive(
            self.spark, self.path(ARCHIVE), self._widened(schemas.STORED_ORDER)
        )

    @cached_property
    def summaries(self) -> Table:
        """One row of aggregates per archive run."""
        return self.table("archive_summaries")

    @cached_property
    def quarantine(self) -> Table:
        """Messages rejected from the live table, with their raw payload and rejection reason."""
        return Table(self.spark, self.path("quarantine"), schemas.QUARANTINED_MESSAGE)

    @cached_property
    def panels(self) -> Table:
        """Panel data from the latest dashboard refresh."""
        return Table(self.spark, self.path("dashboard_panels"), schemas.PANEL_ROW)

    def rejected_lines(self, name: str) -> KeyedTable:
        """Return the table of CSV lines that failed to load into ``name``, with the reasons."""
        path = self.path(f"{name}_rejected")
        key_columns = ["file_name", "line_no"]
        return KeyedTable(self.spark, path, schemas.REJECTED_LINE, key_columns)

    def add_document_fields(self, fields: Mapping[str, str]) -> None:
        """Let live table and archive hold more message fields, like ``{"order.coupon": "string"}``.

        No stored file changes; its documents read as null in the new fields. Running jobs keep the
        old schema until restarted, so restart those that rewrite tables before the ingest.
        """
        self._document.widen(fields)
        for table in (self.live, self.archive):
            table.schema = self._widened(table.schema)

    @cached_property
    def _document(self) -> DocumentSchema:
        return DocumentSchema(self.spark, self.path("document_schema"))

    def _widened(self, schema: StructType) -> StructType:
        return schemas.with_field_types(schema, self._document.current())

    def copy_table(self, data_dir: str, name: str) -> None:
        """Initialize a table as a copy of the one in ``data_dir``. The source is never modified.

        The archive is copied in full, partitioned by date. Other tables are shallow clones that
        share the source files until first rewritten, so copying is immediate regardless of size.
        """
        if Folder(self.spark, self.root).has(name):
            raise FileExistsError(f"{self.root} already has {name}")
        if name == ARCHIVE:
            self.archive.append(load_table(self.spark, data_dir, name))
        elif snapshot := snapshot_path(self.spark, data_dir, name):
            self.table(name).attach([snapshot])
        else:
            self.table(name).attach(
                _open_existing_store(self.spark, data_dir).table(name).data_paths()
            )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a named table, selecting its declared columns."""
        source = self.archive if name == ARCHIVE else self.table(name)
        return source.read().select(schemas.TABLES[name].names)

    def obsolete(self, min_age: timedelta = timedelta(0)) -> list[str]:
        """List paths unreferenced for ``min_age``. Safe alongside jobs shorter than ``min_age``."""
        folder = Folder(self.spark, self.root)
        paths = self.archive.obsolete(min_age)
        for name in folder.names():
            if name != ARCHIVE and folder.has(f"{name}/{VERSIONS_FOLDER}"):
                paths += Table(
                    self.spark, self.path(name), schemas.struct_type()
                ).obsolete(min_age)
        return paths


def snapshot_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of the ``NAME.parquet`` file or directory in ``data_dir``, if it exists."""
    folder = Folder(spark, data_dir)
    return f"{folder.path}/{name}.parquet" if folder.has(f"{name}.parquet") else None


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a named table from a directory of ``NAME.parquet`` snapshots or from a store's root.

    A store table that has not been written yet loads as an empty DataFrame.
    """
    if snapshot := snapshot_path(spark, data_dir, name):
        return spark.read.schema(schemas.TABLES[name]).parquet(snapshot)
    return _open_existing_store(spark, data_dir).read(name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several named tables lazily. No data is scanned until a query needs it."""
    return [load_table(spark, data_dir, name) for name in names]


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    if set(Folder(spark, root).names()).isdisjoint(schemas.TABLES):
        raise FileNotFoundError(
            f"{root} is neither a store nor has a snapshot of the table"
        )
    return Store(spark, root)
