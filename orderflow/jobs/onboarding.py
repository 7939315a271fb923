"""Initial load for a new shop: import its CSV files and populate the dashboard."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from orderflow.jobs.archiving import ArchivePolicy, ArchiveReport, run_archive
from orderflow.jobs.dashboard import refresh_dashboard
from orderflow.jobs.imports import (
    RecordCounts,
    import_order_lines,
    load_dimension_lines,
)
from orderflow.schemas import DIMENSIONS
from orderflow.session import map_concurrently
from orderflow.sources.files import read_text_lines
from orderflow.sources.store import Store

ORDERS = "orders"


@dataclass(frozen=True)
class ShopLoadResult:
    """Record counts for each dataset and the archive run's report."""

    records: dict[str, RecordCounts]
    archived: ArchiveReport


def load_shop_files(
    store: Store, path: str, run_date: date, retention_days: int = 1
) -> ShopLoadResult:
    """Run ``load_shop`` on files or folders in ``path`` matching ``orders*``, ``users*``, etc."""
    datasets = (ORDERS, *DIMENSIONS)
    lines = {
        dataset: read_text_lines(store.spark, f"{path}/{dataset}*")
        for dataset in datasets
    }
    return load_shop(store, lines, run_date, retention_days)


def load_shop(
    store: Store,
    lines: Mapping[str, DataFrame],
    run_date: date,
    retention_days: int = 1,
) -> ShopLoadResult:
    """Load CSV lines for ``orders`` and each dimension, archive, purge, and refresh the dashboard.

    Invalid lines are quarantined. Orders are loaded even if a dimension row is missing. Safe to
    rerun after a failure: orders already live or archived are not imported or summarised again.
    """

    def load_dataset(dataset: str) -> RecordCounts:
        if dataset == ORDERS:
            return import_order_lines(store, lines[dataset])
        return load_dimension_lines(store, dataset, lines[dataset]).records

    record_counts = dict(
        zip(lines, map_concurrently(store.spark, load_dataset, lines), strict=True)
    )
    archive_report = run_archive(
        store, run_date, ArchivePolicy(retention_days, purge=True)
    )
    refresh_dashboard(store.read, store.panels)
    return ShopLoadResult(record_counts, archive_report)
