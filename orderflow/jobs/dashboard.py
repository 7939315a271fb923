"""Write the dashboard datasets: the six panels and a wide sales table for BI tools."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from orderflow.operators.documents import order_facts
from orderflow.operators.history import all_orders
from orderflow.operators.panels import (
    PANEL_TABLES,
    PANEL_AGGREGATE,
    PANEL_AGGREGATE_KEY,
    build_panels,
    aggregate_panel_metrics,
)
from orderflow.operators.sales import SALES_DIMENSIONS, sales_lines
from orderflow.schemas import TEXT, struct_type
from orderflow.sources.files import write_parquet_by_date
from orderflow.sources.store import ARCHIVE, LIVE, Store, load_tables
from orderflow.sources.table import Table
from orderflow.sources.versions import Mark, Version

log = logging.getLogger(__name__)


def refresh_dashboard(read_table: Callable[[str], DataFrame], panels: Table) -> None:
    """Compute all panels in one pass over the live orders and overwrite ``panels``.

    ``read_table`` loads a table by name from a snapshot, a store or a document database.
    """
    live, summaries, *dimensions = map(read_table, (LIVE, *PANEL_TABLES))
    _warn_if_empty(live, summaries)
    panels.replace(
        build_panels(aggregate_panel_metrics(order_facts(live)), summaries, *dimensions)
    )


class StoreDashboard:
    """Refreshes a store's panels incrementally, reading only newly written live orders.

    Table folders are immutable, so each one is aggregated only once.
    """

    def __init__(self, store: Store):
        self._store = store
        self._tallies = Table(
            store.spark,
            store.path("live_tallies"),
            struct_type(PANEL_AGGREGATE, folder=TEXT),
        )

    def refresh(self) -> None:
        """Rebuild the panels if any of their source tables has changed."""
        store = self._store
        live_version = store.live.version()
        version_numbers = [
            live_version.number,
            *(store.table(name).version().number for name in PANEL_TABLES),
        ]
        refresh_mark = Mark("refresh", "-".join(map(str, version_numbers)))
        if store.panels.version().includes(refresh_mark):
            return
        aggregated_folders = set(
            self._tallies.read().agg(collect_set("folder")).first()[0]
        )
        if new_folders := [
            name for name in live_version.folders if name not in aggregated_folders
        ]:
            orders = order_facts(
                store.live.read_by_folder(Version(folders=new_folders))
            )
            self._tallies.append(aggregate_panel_metrics(orders, "folder"))
        self._tallies.combine_small_writes(lambda df: _current(df, live_version))
        aggregates = _current(self._tallies.read(), live_version)
        summaries, *dimensions = map(store.read, PANEL_TABLES)
        _warn_if_empty(aggregates, summaries)
        store.panels.replace(
            build_panels(aggregates, summaries, *dimensions), refresh_mark
        )


def _warn_if_empty(live: DataFrame, summaries: DataFrame) -> None:
    if summaries.isEmpty() and live.isEmpty():
        log.warning("There are neither live orders nor archive summaries")


def _current(aggregates: DataFrame, live_version: Version) -> DataFrame:
    """Return this version's folder aggregates, dropping duplicates from concurrent refreshes."""
    current_aggregates = aggregates.filter(col("folder").isin(live_version.folders))
    return current_aggregates.dropDuplicates(["folder", *PANEL_AGGREGATE_KEY.names])


def export_sales_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write ``sales_lines`` for the full order history to a new folder and return that table."""
    live, archive, *dimensions = load_tables(
        spark, data_dir, LIVE, ARCHIVE, *SALES_DIMENSIONS
    )
    sales = sales_lines(all_orders(live, archive), *dimensions)
    write_parquet_by_date(sales, path)
    return spark.read.schema(sales.schema).parquet(path)
