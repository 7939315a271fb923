"""Dashboard panel queries. All live rows are counted, including flagged rows and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.jobs.dashboard import refresh_dashboard
from orderflow.operators import dashboard
from orderflow.plans.inputs import live_orders, create_scratch_store
from orderflow.sources.store import load_table, load_tables


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and average value over live rows and summaries, plus delivery counts.

    Feeds the dashboard's top row and returns one row even for empty input. Reads the archive
    summaries, never the archive itself. The average is total revenue divided by total orders, not
    a mean of per-run averages.
    """
    summaries = load_table(spark, data_dir, "archive_summaries")
    return dashboard.kpi_totals(live_orders(spark, data_dir), summaries)


def kpi_totals_without_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPI totals without double-counting orders that are archived but not yet purged.

    Between an archive run and the purge, an order is in both a summary and the live table. The
    result has ``live``, ``archived`` and ``combined`` rows; ``live`` excludes these orders.
    """
    summaries = load_table(spark, data_dir, "archive_summaries")
    return dashboard.kpi_totals_without_flagged(live_orders(spark, data_dir), summaries)


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live orders per payment type, with share and rank.

    Types are matched exactly, so a misspelled type forms its own group. Orders without a type are
    excluded, and the shares sum to 1.
    """
    return dashboard.payment_breakdown(live_orders(spark, data_dir))


def top_products(
    spark: SparkSession, data_dir: str, *, top: int = dashboard.TOP_PRODUCTS
) -> DataFrame:
    """Return the top product names by units sold in live orders.

    Products are grouped by name, as a shopper would see them; unknown and unnamed products are
    excluded. Ties are broken by name.
    """
    products = load_table(spark, data_dir, "products")
    return dashboard.top_products(live_orders(spark, data_dir), products, top)


def delivery_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live orders per order hour and delivery status, sorted by time.

    Shows whether a backlog of pending orders is building. Orders without a parseable time or a
    status are excluded, and hours with no orders are omitted.
    """
    return dashboard.delivery_timeline(live_orders(spark, data_dir)).orderBy(
        "hour_start", "status"
    )


def orders_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live orders per known courier.

    Shows the workload distribution. Orders with an unknown courier are excluded;
    ``find_orphan_references`` reports those couriers.
    """
    couriers = load_table(spark, data_dir, "couriers")
    return dashboard.orders_by_courier(live_orders(spark, data_dir), couriers).orderBy(
        "courier_id"
    )


def orders_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live order lines and orders per warehouse location.

    Each line is attributed to its product's warehouse in the catalog, so an order with multiple
    lines can be counted at multiple locations.
    """
    catalog = load_tables(spark, data_dir, "products", "warehouses")
    return dashboard.orders_by_warehouse(
        live_orders(spark, data_dir), *catalog
    ).orderBy("location")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all six panels in one refresh and return the stored rows.

    A front end can then read one small table of ``panel``, ``label`` and ``amount`` instead of
    querying the orders. All panels are computed from the same snapshot of the live table.
    """
    panels = create_scratch_store(spark, data_dir).panels
    refresh_dashboard(lambda name: load_table(spark, data_dir, name), panels)
    return panels.read()
