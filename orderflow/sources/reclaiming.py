"""Cleanup of obsolete data directories written by a long-running job."""

import threading
import time
import uuid
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderflow.sources.folder import Folder

RECLAIM_SETTING = "spark.orderflow.reclaimAfterSeconds"


@dataclass(frozen=True)
class CleanupResult:
    """The bytes freed by a cleanup, and the obsolete paths skipped because it did not own them."""

    freed_bytes: int
    left: list[str]


class OwnedFolders:
    """Tracks the table subdirectories one instance created in this run, and deletes only those.

    Automatic cleanup is disabled unless ``RECLAIM_SETTING`` is set. This retention period must
    exceed the longest read of the table. Leftovers at job exit are listed as obsolete.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark, self._table_path = spark, table_path
        self._staged: set[str] = set()
        self._published: set[str] = set()
        self._retired: deque[tuple[float, str]] = deque()
        self._turn = threading.RLock()

    def new_name(self) -> str:
        """Generate a unique directory name and register it as staged."""
        name = uuid.uuid4().hex
        self._staged.add(name)
        return name

    def publish(self, name: str) -> None:
        """Mark a staged directory as fully written and committed to the table."""
        with self._turn:
            if name in self._staged:
                self._staged.remove(name)
                self._published.add(name)

    def published(self) -> set[str]:
        """Return the owned directories that are or were part of the table."""
        with self._turn:
            return set(self._published)

    def retire(self, names: Iterable[str]) -> None:
        """Mark directories as unreferenced and delete owned ones past the retention period."""
        retention_secs = self._spark.conf.get(RECLAIM_SETTING, None)
        if retention_secs is None:
            return
        with self._turn:
            self._retired.extend((time.monotonic(), name) for name in names)
            while self._retired and time.monotonic() - self._retired[0][0] >= float(
                retention_secs
            ):
                self.remove(self._retired.popleft()[1])

    def remove(self, name: str) -> int:
        """Delete an unreferenced directory if this instance owns it. Return the bytes freed."""
        with self._turn:
            if name not in self._published:
                return 0
            freed_bytes = Folder(self._spark, self._table_path).remove(name)
            self._published.remove(name)
            return freed_bytes
