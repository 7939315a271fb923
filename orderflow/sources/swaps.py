"""Crash-safe file replacement in a partitioned directory, so rows are never missing."""

import json

from pyspark.sql import SparkSession

from orderflow.sources.folder import Folder

_PLAN, _FINISHED = "plan.json", "finished"


class FileSwap:
    """A single swap of files under ``root``, staged in the external directory ``path``.

    Files in ``staging`` are moved in before the old files are moved out to ``replaced``,
    where they are retained. A swap never deletes files.
    """

    def __init__(self, spark: SparkSession, root: Folder, path: str):
        self._root = root
        self._notes = Folder(spark, path)
        self._replaced = Folder(spark, f"{path}/replaced")
        self.staging = Folder(spark, f"{path}/staging")

    def decide(self, old_files: list[str]) -> None:
        """Commit a plan to replace ``old_files`` (``partition/file`` paths) with staged files."""
        new_files = self.staging.names_within(self.staging.names())
        self._notes.create_text(_PLAN, json.dumps([new_files, old_files]))

    def is_pending(self) -> bool:
        """Return whether the plan is committed but the swap has not finished."""
        return not self._notes.has(_FINISHED) and self._notes.has(_PLAN)

    def surplus(self) -> list[str]:
        """List the files that readers must exclude for a pending swap to appear atomic."""
        new_files, old_files = self._plan()
        return new_files if any(map(self.staging.has, new_files[-1:])) else old_files

    def finish(self) -> None:
        """Perform the remaining file moves and mark the swap as finished."""
        new_files, old_files = self._plan()
        for name in filter(self.staging.has, new_files):
            self.staging.move(name, self._root)
        for name in filter(self._root.has, old_files):
            self._root.move(name, self._replaced)
        self._notes.create_text(_FINISHED, "")

    def _plan(self) -> list[list[str]]:
        return json.loads(self._notes.read_text(_PLAN))
