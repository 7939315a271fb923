"""Jobs to archive, purge and restore orders."""

import logging
import math
import operator
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit

from orderflow.functions.amounts import amount_aggregates
from orderflow.operators.audits import size_by_date
from orderflow.operators.documents import is_flagged, order_date
from orderflow.operators.history import deduplicate_documents
from orderflow.operators.joins import anti_join
from orderflow.operators.merge import merge_actions, upsert
from orderflow.session import map_concurrently, materialize
from orderflow.sources.store import Store
from orderflow.sources.table import Table
from orderflow.sources.versions import Mark, Version

log = logging.getLogger(__name__)

ARCHIVE_WRITER = "archive-run"
# Default size limit for standalone archive runs, outside the hourly cycle.
SIZE_LIMIT_MB = 5.0


@dataclass(frozen=True)
class ArchivePolicy:
    """Settings for which rows are archived and how they are handled in the live table.

    retention_days: an order expires once it is dated more than this many days before the run date.
    size_limit_mb: if no order has expired but the table exceeds this size as compact JSON, archive
        all orders. Without a limit the size isn't computed, which saves a scan of the documents.
    skip_flagged: skip rows already flagged as archived. Otherwise every run selects and summarises
        them again until they are purged, and recomputes all flags.
    purge: delete the selected rows immediately instead of flagging them.
    search_whole_archive: check all date partitions for duplicates, not just the document's own.
        Only needed for a legacy archive whose rows may be stored under other dates.
    """

    retention_days: int = 1
    size_limit_mb: float | None = None
    skip_flagged: bool = True
    purge: bool = False
    search_whole_archive: bool = False

    def cutoff(self, run_date: date) -> date:
        """Return the earliest order date within the retention period."""
        return run_date - timedelta(self.retention_days)

    def is_old(self, run_date: date) -> Column:
        """Return whether a document is dated before the cutoff. False if its date is null."""
        return (order_date() < self.cutoff(run_date)).eqNullSafe(True)


@dataclass(frozen=True)
class ArchiveReport:
    """Live table statistics at the start of a run, with the archived row count and the reason."""

    live_rows: int
    old_rows: int
    size_mb: float | None
    reason: Literal["age", "size", "none"]
    archived_rows: int


@dataclass(frozen=True)
class ArchiveSelection:
    """The filter condition and order dates of the live rows selected for archiving."""

    report: ArchiveReport
    condition: Column
    dates: set[date | None]


def select_rows_to_archive(
    live_df: DataFrame, run_date: date, policy: ArchivePolicy
) -> ArchiveSelection:
    """Select expired rows or, if there are none, all eligible rows when over the size limit.

    Scans the table once and collects one row per order date to the driver.
    """
    has_limit = policy.size_limit_mb is not None
    sizes_df = size_by_date(live_df)
    daily_stats = (sizes_df if has_limit else sizes_df.drop("size_mb")).collect()
    size_mb = math.fsum(row.size_mb for row in daily_stats) if has_limit else None

    is_eligible = ~is_flagged() if policy.skip_flagged else lit(True)
    eligible_counts = Counter({row.order_date: row.doc_count for row in daily_stats})
    if policy.skip_flagged:
        eligible_counts -= Counter(
            {row.order_date: row.flagged_count for row in daily_stats}
        )
    expired_counts = {
        day: count
        for day, count in eligible_counts.items()
        if day and day < policy.cutoff(run_date)
    }

    if expired_counts:
        reason = "age"
        selected_counts = expired_counts
        condition = is_eligible & policy.is_old(run_date)
    elif eligible_counts and has_limit and size_mb > policy.size_limit_mb:
        reason = "size"
        selected_counts = eligible_counts
        condition = is_eligible
    else:
        reason = "none"
        selected_counts = {}
        condition = lit(False)
    report = ArchiveReport(
        live_rows=sum(row.doc_count for row in daily_stats),
        old_rows=sum(expired_counts.values()),
        size_mb=size_mb,
        reason=reason,
        archived_rows=sum(selected_counts.values()),
    )
    return ArchiveSelection(report, condition, set(selected_counts))


class ArchiveRun:
    """An archive run over one live table snapshot: row selection, three writes and a commit.

    The run is complete once the live table is committed. If it is interrupted before then, the next
    run archives only the documents still missing and replaces the incomplete run's summary.
    """

    def __init__(self, store: Store, run_date: date, policy: ArchivePolicy):
        self._store = store
        self._run_date = run_date
        self._policy = policy
        self._version = store.live.version()
        live_df = store.live.read(self._version)
        self._choice = select_rows_to_archive(live_df, run_date, policy)
        dated_df = live_df.withColumn("order_date", order_date())
        self._chosen = dated_df.filter(self._choice.condition).drop("archived")

    @property
    def report(self) -> ArchiveReport:
        """The row counts and archiving reason for this run."""
        return self._choice.report

    def copy_to_archive(self) -> None:
        """Append the selected documents that are not already in the archive."""
        archive = self._store.archive
        dates = None if self._policy.search_whole_archive else self._choice.dates
        archive.append(anti_join(self._chosen, archive.read(dates), "doc_id"))

    def stage_summary(self) -> Callable[[], None]:
        """Stage the summary under an id shared by all attempts since the last completed run."""
        last_run_id = self._version.steps.get(ARCHIVE_WRITER, self._version.table_id)
        summary_id = f"after-{last_run_id}"
        return stage_summary(
            self._store.summaries, self._chosen, self._run_date, summary_id
        )

    def stage_live_table(self) -> tuple[str, Version]:
        """Stage a rewrite of the affected part of the live table.

        Returns the staged folder and the part it replaces. In most hourly runs, that part holds
        only the rows ingested since the previous run.
        """
        live_table = self._store.live
        is_selected = self._choice.condition
        archived_flag = (
            is_selected | is_flagged() if self._policy.skip_flagged else is_selected
        )
        should_purge = is_selected if self._policy.purge else lit(False)
        is_up_to_date = equal_null("order_date", order_date()) & equal_null(
            "archived", archived_flag
        )
        affected_part = live_table.part_with(
            should_purge | ~is_up_to_date, self._version
        )
        retained_df = live_table.read(affected_part).filter(~should_purge)
        return (
            live_table.stage(
                retained_df.withColumns(
                    {"order_date": order_date(), "archived": archived_flag}
                )
            ),
            affected_part,
        )

    def complete(self, commit_marker: Mark) -> None:
        """Run the writes concurrently; commit summary and flags only after the archive write."""
        write_tasks = (self.copy_to_archive, self.stage_summary, self.stage_live_table)
        _, commit_summary, (staged_folder, affected_part) = map_concurrently(
            self._store.spark, operator.call, write_tasks
        )
        commit_summary()
        self._store.live.switch_to(staged_folder, affected_part, commit_marker)


def run_archive(
    store: Store,
    run_date: date,
    policy: ArchivePolicy = ArchivePolicy(),
    run_id: str | None = None,
) -> ArchiveReport | None:
    """Copy the selected orders to the archive, summarise them, then flag them in the live table.

    Retrying with the ``run_id`` of the last completed run is a no-op and returns ``None``.
    """
    commit_marker = Mark(ARCHIVE_WRITER, run_id or uuid.uuid4().hex)
    if store.live.version().includes(commit_marker):
        log.info("Archive run %s has already finished", run_id)
        return None
    run = ArchiveRun(store, run_date, policy)
    if run.report.archived_rows:
        run.complete(commit_marker)
    log.info("Archive run for %s: %s", run_date, run.report)
    return run.report


def stage_summary(
    summaries: Table, documents: DataFrame, run_date: date, summary_id: str
) -> Callable[[], None]:
    """Stage a summary of a run's documents, if any, and return a callback that commits it.

    The summary is appended, or replaces the one from an earlier attempt with the same id.
    """
    totals_df = documents.agg(
        lit(summary_id).alias("summary_id"),
        F.count("*").alias("total_orders"),
        *amount_aggregates("order_info.total_amount"),
        lit(run_date).alias("archive_date"),
    )
    summary_df = totals_df.filter(col("total_orders") > 0)
    version = summaries.version()
    commit_marker = Mark(ARCHIVE_WRITER, summary_id)
    if version.includes(commit_marker):
        retained_df = summaries.read(version).filter(col("summary_id") != summary_id)
        staged_folder, replaced_version = (
            summaries.stage(retained_df.unionByName(summary_df)),
            version,
        )
    else:
        staged_folder, replaced_version = summaries.stage(summary_df), Version()
    return lambda: summaries.switch_to(staged_folder, replaced_version, commit_marker)


def purge_flagged(live_table: Table) -> int:
    """Delete rows flagged as archived and return the count. Safe to run during ingestion."""
    deleted_count = live_table.delete(is_flagged())
    log.info("Purged %d archived orders from %s", deleted_count, live_table.path)
    return deleted_count


def restore_orders(
    live_table: Table, archive_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Upsert archived orders in an inclusive date range into the live table, flagged as archived.

    Only folders that contain a matching document are rewritten. Returns the ``doc_id`` and
    ``merge_action`` of each restored document.
    """
    in_range_df = archive_df.filter(col("order_date").between(start_date, end_date))
    updates_df = materialize(
        deduplicate_documents(in_range_df).withColumn("archived", lit(True))
    )
    affected_part = live_table.part_holding(
        updates_df.select("doc_id"), live_table.version()
    )
    existing_df = live_table.read(affected_part)
    live_table.replace(upsert(existing_df, updates_df, "doc_id"), of=affected_part)
    return merge_actions(existing_df, updates_df, "doc_id")
