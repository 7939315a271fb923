"""Directory and small-file operations on any file system that Spark is configured for."""

import secrets
import threading
import time
import uuid
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# A local rename overwrites its target, so serialize renames across the application's threads.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified URI, which resolves identically in any application."""
        return self._files.makeQualified(self._entry("")).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._entry(name))

    def make(self) -> None:
        """Create this directory if it does not exist."""
        if not self.has(""):
            self._files.mkdirs(self._entry(""))

    def names(self, subdir: str = "") -> list[str]:
        """List sorted entry names in this directory or ``subdir``, skipping those Spark hides."""
        if not self.has(subdir):
            return []
        statuses = self._files.listStatus(self._entry(subdir))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def names_within(self, subdirs: Iterable[str]) -> list[str]:
        """List the visible entries of ``subdirs`` as ``subdir/name`` paths."""
        return [f"{subdir}/{name}" for subdir in subdirs for name in self.names(subdir)]

    def names_older_than(self, min_age: timedelta) -> list[str]:
        """List the visible entries last modified at least ``min_age`` ago."""
        cutoff_ms = (time.time() - min_age.total_seconds()) * 1000

        def get_mtime_ms(name: str) -> int:
            return self._files.getFileStatus(self._entry(name)).getModificationTime()

        return [name for name in self.names() if get_mtime_ms(name) <= cutoff_ms]

    def matching(self, pattern: str) -> list[str]:
        """List the full paths that match a glob pattern."""
        statuses = self._files.globStatus(self._entry(pattern)) or ()
        return [status.getPath().toString() for status in statuses]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others."""
        statuses = self._files.globStatus(self._entry(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def size(self) -> int:
        """Return the total size in bytes of all files in this directory."""
        return self._files.getContentSummary(self._entry("")).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small UTF-8 file. Return ``False`` if it already exists."""
        return self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> bool:
        """Atomically create a small file. Return ``False`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            created = not self.has(name) and self._files.rename(
                temp_path, self._entry(name)
            )
        if not created and not self.has(name):
            raise OSError(f"Cannot create {self.path}/{name}")
        return created

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to the same relative path under ``target``, failing if that path exists."""
        destination = target._entry(name)
        self._files.mkdirs(destination.getParent())
        if target.has(name) or not self._files.rename(self._entry(name), destination):
            raise OSError(f"Cannot move {name} from {self.path} to {target.path}")

    def remove(self, name: str) -> int:
        """Delete a file or subdirectory the caller created in this run. Return the bytes freed."""
        if not self.has(name):
            return 0
        size = self._files.getContentSummary(self._entry(name)).getLength()
        if not self._files.delete(self._entry(name), True):
            raise OSError(f"Cannot remove {self.path}/{name}")
        return size

    def make_temporary(self) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        name = f"orderflow-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer with its own staging directory.

    By default, jobs share a staging directory and commit any files left there by a killed job.
    """
    attempt_id = secrets.randbits(31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
