"""Delivery and inventory reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import delivery, inventory
from orderflow.plans.inputs import RUN_DATE, load_all_orders, live_orders
from orderflow.sources.store import load_table, load_tables


def delivery_delay_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, 95th percentile and maximum delay per courier, in minutes.

    Only delivered orders are included, because the producer populates the actual delivery time
    regardless of status. Early deliveries have a negative delay.
    """
    couriers = load_table(spark, data_dir, "couriers")
    return delivery.delay_by_courier(load_all_orders(spark, data_dir), couriers)


def overdue_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    check_time: datetime = datetime(2025, 4, 30, 18)
) -> DataFrame:
    """Return undelivered live orders past their expected delivery time, ranked per courier.

    Used to prioritise follow-up: ``queue_no`` 1 is the courier's most overdue order.
    """
    couriers = load_table(spark, data_dir, "couriers")
    return delivery.find_overdue_orders(
        live_orders(spark, data_dir), couriers, check_time
    )


def courier_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent deliveries per courier.

    Measures each courier's observed capacity. A delivered order counts as open from its order
    time (inclusive) to its actual delivery time (exclusive).
    """
    return delivery.peak_load(load_all_orders(spark, data_dir))


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping volume by warehouse location and user location.

    Identifies the busiest routes. ``split_orders`` counts orders that must ship from more than one
    warehouse.
    """
    dimensions = load_tables(spark, data_dir, "products", "warehouses", "users")
    return delivery.shipping_lanes(load_all_orders(spark, data_dir), *dimensions)


def inventory_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock, inventory cost and capacity utilisation per warehouse.

    Stock is attributed to the product's warehouse in the catalogue. Empty warehouses are included.
    """
    tables = load_tables(spark, data_dir, "inventory", "products", "warehouses")
    return inventory.stock_by_warehouse(*tables)


def check_inventory_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the product catalogue and the inventory.

    Reports ``no_inventory`` for a product without an inventory record, ``no_product`` for stock
    without a catalogue entry, and ``other_warehouse`` for stock held outside the warehouse that
    orders are routed to.
    """
    return inventory.find_inventory_mismatches(
        *load_tables(spark, data_dir, "inventory", "products")
    )


def stock_cover_days(
    spark: SparkSession, data_dir: str, *, today: date = RUN_DATE
) -> DataFrame:
    """Return days of supply per product, based on the last four weeks of sales.

    The lookback window ends the day before ``today``. Days of supply is null for products with no
    sales in the window.
    """
    stock = load_table(spark, data_dir, "inventory")
    return inventory.days_of_supply(live_orders(spark, data_dir), stock, today)


def stock_run_out_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first stockout order since its last restock, with the shortfall.

    That order and all later orders for the product can't be fulfilled from stock.
    """
    stock = load_table(spark, data_dir, "inventory")
    return inventory.find_stockout_orders(live_orders(spark, data_dir), stock)


def suggest_restock(
    spark: SparkSession, data_dir: str, *, today: date = RUN_DATE, lead_days: int = 7
) -> DataFrame:
    """Return products below their reorder point, with the shortfall in units.

    The reorder point covers expected demand over ``lead_days`` plus safety stock for demand
    variability, based on the last four weeks. Products with no sales in that window or with
    unknown stock are excluded.
    """
    stock = load_table(spark, data_dir, "inventory")
    return inventory.restock_needs(
        live_orders(spark, data_dir), stock, today, lead_days
    )
