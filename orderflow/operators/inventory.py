"""Inventory metrics: stock by warehouse, valuation, days of supply and replenishment."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    equal_null,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from orderflow.functions.arrays import evaluate_once
from orderflow.functions.nulls import not_null
from orderflow.operators.documents import order_lines
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordering import with_window_columns
from orderflow.schemas import DATE, DOUBLE

# Standard deviations of demand held as safety stock: the z-score for a 95% service level.
SAFETY_FACTOR = 1.645


def demand_lines(orders: DataFrame) -> DataFrame:
    """Return the order lines that consume stock: those with a product and a positive quantity."""
    lines = order_lines(orders, "product_id", "quantity")
    return lines.filter(not_null("product_id") & (col("quantity") > 0))


def stock_by_warehouse(
    inventory: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute stock, cost and utilization for every warehouse, as assigned in ``products``."""
    product_stock = inventory.select("product_id", "stock_quantity").join(
        products, "product_id"
    )
    warehouse_totals = product_stock.groupBy("warehouse_id").agg(
        count("*").alias("product_count"),
        F.sum("stock_quantity").alias("stock_units"),
        F.sum(col("stock_quantity") * col("cost")).alias("stock_cost"),
    )
    metric_cols = warehouse_totals.columns[1:]
    fill_ratio = when(col("capacity") > 0, col("stock_units") / col("capacity"))
    return (
        warehouses.join(warehouse_totals, "warehouse_id", "left")
        .fillna(0, metric_cols)
        .select(
            "warehouse_id", "location", *metric_cols, fill_ratio.alias("fill_ratio")
        )
    )


def find_inventory_mismatches(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Find product and inventory rows that are unmatched or disagree on the warehouse."""
    catalogue = products.select(
        "product_id",
        col("warehouse_id").alias("listed_warehouse_id"),
        lit(1).alias("listed"),
    )
    stock = inventory.withColumnRenamed("warehouse_id", "stocked_warehouse_id")
    mismatch_type = (
        when(col("stocked").isNull(), "no_inventory")
        .when(col("listed").isNull(), "no_product")
        .when(
            ~equal_null("listed_warehouse_id", "stocked_warehouse_id"),
            "other_warehouse",
        )
    )
    return (
        catalogue.join(stock.withColumn("stocked", lit(1)), "product_id", "full")
        .select(
            "product_id",
            mismatch_type.alias("finding"),
            "listed_warehouse_id",
            "stocked_warehouse_id",
            "stock_quantity",
        )
        .filter(not_null("finding"))
    )


def _recent_demand(orders: DataFrame, today: date, lookback_days: int) -> DataFrame:
    """Return ``demand_lines`` for the ``lookback_days`` before ``today``, with a ``day`` column."""
    dated_orders = orders.withColumn("day", evaluate_once(col("order_time").cast(DATE)))
    date_range = (today - timedelta(lookback_days), today - timedelta(1))
    return demand_lines(dated_orders.filter(col("day").between(*date_range)))


def days_of_supply(
    orders: DataFrame, inventory: DataFrame, today: date, lookback_days: int = 28
) -> DataFrame:
    """Compute days of supply from mean daily sales over the ``lookback_days`` before ``today``."""
    demand = _recent_demand(orders, today, lookback_days)
    product_sales = demand.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    return (
        inventory.select("product_id", "stock_quantity")
        .join(product_sales, "product_id", "left")
        .fillna(0, "units_sold")
        .withColumn("daily_units", col("units_sold") / lookback_days)
        .withColumn("cover_days", try_divide("stock_quantity", "daily_units"))
    )


def restock_needs(
    orders: DataFrame,
    inventory: DataFrame,
    today: date,
    lead_days: int = 7,
    lookback_days: int = 28,
) -> DataFrame:
    """Find products that may run out before a replenishment ordered ``today`` arrives.

    ``reorder_point`` is the mean demand over ``lead_days`` plus safety stock for daily demand
    variability, both estimated from the prior ``lookback_days``. ``missing_units`` is the shortfall.
    """
    by_product_day = _recent_demand(orders, today, lookback_days).groupBy(
        "product_id", "day"
    )
    units = col("units").cast(DOUBLE)
    mean = F.sum(units) / lookback_days
    # Days without sales have no row but count as zero demand in the variance.
    variance = greatest(F.sum(units * units) / lookback_days - mean * mean, lit(0))
    reorder_point = ceil(mean * lead_days + SAFETY_FACTOR * sqrt(variance * lead_days))
    reorder_points = (
        by_product_day.agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(mean.alias("daily_units"), reorder_point.alias("reorder_point"))
    )
    return (
        inventory.select("product_id", "warehouse_id", "stock_quantity")
        .join(reorder_points, "product_id")
        .withColumn("missing_units", col("reorder_point") - col("stock_quantity"))
        .filter(col("missing_units") > 0)
    )


def find_stockout_orders(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find each product's first order at which demand since the last restock exceeds its stock."""
    stock = inventory.filter(not_null("stock_quantity", "last_restock_time")).drop(
        "warehouse_id"
    )
    lines = demand_lines(orders).select(
        "product_id", "order_time", "doc_id", "quantity"
    )
    demand = (
        lookup_join(lines, stock, ["product_id"])
        .filter(col("order_time") >= col("last_restock_time"))
        .groupBy("product_id", "stock_quantity", "order_time", "doc_id")
        .agg(F.sum("quantity").alias("units"))
    )
    first_order = F.min(struct("order_time", "doc_id"))
    return (
        with_window_columns(
            demand, ["product_id"], ["order_time", "doc_id"], {"taken": col("units")}
        )
        .filter(col("taken") > col("stock_quantity"))
        .groupBy("product_id")
        .agg(
            first_order["doc_id"].alias("doc_id"),
            first_order["order_time"].alias("order_time"),
            count("*").alias("short_orders"),
            F.max(col("taken") - col("stock_quantity")).alias("short_units"),
        )
    )
