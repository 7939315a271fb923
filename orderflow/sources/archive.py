"""Archive of complete order documents, stored as plain Parquet partitioned by ``order_date``."""

import uuid
from collections.abc import Callable, Collection
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.schemas import STORED_ORDER
from orderflow.sources.folder import Folder, create_append_writer
from orderflow.sources.swaps import FileSwap
from orderflow.sources.table import empty_frame
from orderflow.sources.versions import ConcurrentRewriteError

DATE_PREFIX = "order_date="
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Archive:
    """Order documents in ``order_date=*`` partitions, readable by any Parquet reader.

    Only one job may write at a time. Rewrites are staged in the sibling directory
    ``PATH_rewrites``, which also retains the replaced files. A concurrent scan of the
    rewritten partitions fails and must be retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = STORED_ORDER
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._folder = Folder(spark, self.path)
        self._rewrites = Folder(spark, f"{self.path}_rewrites")

    def append(self, documents: DataFrame) -> None:
        """Append documents to their date partitions without modifying existing files."""
        self.finish_rewrites()
        self._write(documents, self.path)

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read all rows, or only the partitions for ``dates`` without listing files in the others.

        A ``None`` entry selects orders with a null date. The schema is explicit, so columns
        missing from older files read as null regardless of file order.
        """
        return self._read(self._folder, self._current(dates))

    def read_range(self, start: date, end: date) -> DataFrame:
        """Read the date partitions from ``start`` to ``end``, inclusive."""
        return self.read(
            [start + timedelta(days) for days in range((end - start).days + 1)]
        )

    def rewrite(
        self,
        dates: Collection[date | None],
        change: Callable[[DataFrame], DataFrame],
        verify: Callable[[DataFrame], None],
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``change(df)``, leaving other files intact.

        ``verify`` runs on the staged rows and may raise to abort with the archive unchanged.
        The rewrite is atomic for ``read``, even if interrupted. External readers may see both
        old and new rows until the next write, but never miss a document.
        """
        self.finish_rewrites()
        df = self.read(dates)
        old_files = _list_input_files(df)
        swap = self._swap(uuid.uuid4().hex)
        self._write(change(df), swap.staging.path)
        verify(self._read(swap.staging, swap.staging.names()))
        if _list_input_files(self.read(dates)) != old_files:
            raise ConcurrentRewriteError(f"{self.path} changed during this job")
        swap.decide(old_files)
        swap.finish()

    def finish_rewrites(self) -> None:
        """Complete any rewrite that was interrupted during its file swap."""
        for swap in self._pending():
            swap.finish()

    def obsolete(self, min_age: timedelta = timedelta(0)) -> list[str]:
        """List the directories of rewrites completed or aborted at least ``min_age`` ago."""
        expired = self._rewrites.names_older_than(min_age)
        return [
            f"{self._rewrites.path}/{n}"
            for n in expired
            if not self._swap(n).is_pending()
        ]

    def data_paths(self) -> list[str]:
        """List the partition directories, or their active files while a rewrite is pending."""
        return [f"{self.path}/{name}" for name in self._current()]

    def _swap(self, rewrite_id: str) -> FileSwap:
        return FileSwap(self.spark, self._folder, f"{self._rewrites.path}/{rewrite_id}")

    def _pending(self) -> list[FileSwap]:
        return [
            swap
            for swap in map(self._swap, self._rewrites.names())
            if swap.is_pending()
        ]

    def _current(self, dates: Collection[date | None] | None = None) -> list[str]:
        partitions = [name for name in self._folder.names() if "=" in name]
        if not all(name.startswith(DATE_PREFIX) for name in partitions):
            raise ValueError(
                f"{self.path} isn't partitioned by order_date alone. "
                "Adopt it into a new store as a snapshot, and compact it there."
            )
        if dates is not None:
            requested = {f"{DATE_PREFIX}{day or NULL_DATE_PARTITION}" for day in dates}
            partitions = [name for name in partitions if name in requested]
        if excluded := {name for swap in self._pending() for name in swap.surplus()}:
            return [
                name
                for name in self._folder.names_within(partitions)
                if name not in excluded
            ]
        return partitions

    def _read(self, root: Folder, names: list[str]) -> DataFrame:
        if not names:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", root.path)
        return reader.parquet(*[f"{root.path}/{name}" for name in names]).select(
            self.schema.names
        )

    def _write(self, documents: DataFrame, path: str) -> None:
        # Rebalancing writes one file for a typical day and splits skewed sale days across tasks.
        columns = [name for name in self.schema.names if name in documents.columns]
        rebalanced_df = documents.select(columns).hint("rebalance", "order_date")
        create_append_writer(rebalanced_df).partitionBy("order_date").parquet(path)


def _list_input_files(df: DataFrame) -> list[str]:
    """Return the input files of ``df`` as sorted ``partition/file`` paths."""
    return sorted(unquote("/".join(uri.split("/")[-2:])) for uri in df.inputFiles())
