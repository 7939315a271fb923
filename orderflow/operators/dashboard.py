"""Metrics for the six dashboard panels.

Aggregation is separate from post-processing (joins, shares, ranks), so the streaming panels can
run the same aggregations on the order stream and post-process them once per micro-batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
)

from orderflow.functions.amounts import money_text, safe_divide, total
from orderflow.functions.arrays import evaluate_once
from orderflow.functions.nulls import not_null
from orderflow.functions.times import hour_start
from orderflow.operators.catalog import with_location
from orderflow.operators.documents import is_flagged, order_lines
from orderflow.schemas import DELIVERED, PENDING

TOP_PRODUCTS = 10


def live_totals(orders: DataFrame) -> DataFrame:
    """Return one row with the order count, revenue, and delivered and pending counts."""
    return orders.agg(
        count("*").alias("total_orders"),
        total("total_amount").alias("total_revenue"),
        count_if(col("status") == DELIVERED).alias("delivered_count"),
        count_if(col("status") == PENDING).alias("pending_count"),
    )


def archived_totals(summaries: DataFrame) -> DataFrame:
    """Return one row with the order count and revenue from the archive run summaries."""
    return summaries.agg(
        total("total_orders").alias("total_orders"),
        total("total_value").alias("total_revenue"),
    )


def headline(totals: DataFrame, summaries: DataFrame) -> DataFrame:
    """Combine ``live_totals`` with archived totals. The average is weighted by orders, not runs."""
    all_totals = totals.unionByName(
        archived_totals(summaries), allowMissingColumns=True
    )
    return all_totals.agg(
        total("total_orders").alias("total_orders"),
        total("total_revenue").alias("total_revenue"),
        safe_divide(F.sum("total_revenue"), F.sum("total_orders")).alias(
            "avg_order_value"
        ),
        total("delivered_count").alias("delivered_count"),
        total("pending_count").alias("pending_count"),
    )


def kpi_totals(orders: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the headline KPIs, with revenue and average order value also formatted for display."""
    return headline(live_totals(orders), summaries).withColumns(
        {
            "revenue_text": money_text("total_revenue"),
            "avg_text": money_text("avg_order_value"),
        }
    )


def kpi_totals_without_flagged(orders: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return live, archived and combined totals, counting flagged orders only as archived."""

    def explode_bases(totals: DataFrame, basis: str) -> DataFrame:
        bases = explode(array(lit(basis), lit("combined"))).alias("basis")
        return totals.select(bases, "total_orders", "total_revenue")

    live = explode_bases(live_totals(orders.filter(~is_flagged())), "live")
    all_totals = live.unionByName(explode_bases(archived_totals(summaries), "archived"))
    return all_totals.groupBy("basis").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_revenue").alias("total_revenue"),
        safe_divide(F.sum("total_revenue"), F.sum("total_orders")).alias(
            "avg_order_value"
        ),
    )


def opening_totals(orders: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return totals per ``basis`` (``stored``, ``archived``). Flagged orders count as archived."""
    stored = live_totals(orders.filter(~is_flagged())).withColumn(
        "basis", lit("stored")
    )
    archived = archived_totals(summaries).withColumn("basis", lit("archived"))
    return stored.unionByName(archived, allowMissingColumns=True)


def with_combined_totals(totals: DataFrame) -> DataFrame:
    """Sum metrics per ``basis`` and add a ``combined`` total row. Missing metrics default to 0."""
    bases = explode(array("basis", lit("combined")))
    sums = [total(name).alias(name) for name in totals.columns if name != "basis"]
    return totals.withColumn("basis", bases).groupBy("basis").agg(*sums)


def count_orders_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Return ``order_count`` grouped by ``keys``, excluding rows where any key is null."""
    return (
        orders.filter(not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("order_count"))
    )


def payment_shares(counts: DataFrame) -> DataFrame:
    """Add ``share`` and ``rank_no`` to the counts per payment type.

    The input has only a few rows, so the unpartitioned windows are safe.
    """
    by_count = Window.orderBy(desc("order_count"), "payment_type")
    all_rows = by_count.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = col("order_count") / F.sum("order_count").over(all_rows)
    return counts.withColumns({"share": share, "rank_no": row_number().over(by_count)})


def payment_breakdown(orders: DataFrame) -> DataFrame:
    """Count orders per payment type, ranking the most used type first."""
    return payment_shares(count_orders_by(orders, "payment_type"))


def units_by_product(orders: DataFrame) -> DataFrame:
    """Sum the ``units`` ordered per ``product_id``."""
    lines = order_lines(orders, "product_id", "quantity").filter(not_null("product_id"))
    return lines.groupBy("product_id").agg(total("quantity").alias("units"))


def rank_product_names(
    units: DataFrame, products: DataFrame, top: int = TOP_PRODUCTS
) -> DataFrame:
    """Rank product names by ``units_by_product``. Products with the same name are combined."""
    named_units = units.join(products.filter(not_null("name")), "product_id")
    by_units = (desc("units"), "name")
    top_names = (
        named_units.groupBy("name")
        .agg(F.sum("units").alias("units"))
        .orderBy(*by_units)
        .limit(top)
    )
    return top_names.withColumn("rank_no", row_number().over(Window.orderBy(*by_units)))


def top_products(
    orders: DataFrame, products: DataFrame, top: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the best-selling product names. Lines are pre-aggregated to avoid hot join keys."""
    return rank_product_names(units_by_product(orders), products, top)


def delivery_timeline(orders: DataFrame) -> DataFrame:
    """Count orders by order hour and delivery status."""
    hourly = orders.withColumn(
        "hour_start", evaluate_once(hour_start(col("order_time")))
    )
    return count_orders_by(hourly, "hour_start", "status")


def join_courier_details(counts: DataFrame, couriers: DataFrame) -> DataFrame:
    """Join courier details to the counts per ``courier_id``, dropping unknown couriers."""
    return couriers.join(counts, "courier_id")


def orders_by_courier(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Count orders per known courier, regardless of delivery status."""
    return join_courier_details(count_orders_by(orders, "courier_id"), couriers)


def orders_by_warehouse(
    orders: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Count lines and distinct orders per location, combining warehouses in the same location."""
    lines = order_lines(orders, "product_id").select("doc_id", "product_id")
    return (
        with_location(lines, products, warehouses)
        .filter(not_null("location"))
        .groupBy("location")
        .agg(
            count("*").alias("line_count"),
            count_distinct("doc_id").alias("order_count"),
        )
    )
