"""Delivery analytics: courier delays, overdue orders, peak load and shipping lanes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from orderflow.functions.amounts import total
from orderflow.functions.nulls import not_null
from orderflow.functions.times import HOUR, MINUTE, time_literal, whole_units_between
from orderflow.operators.catalog import with_location
from orderflow.operators.documents import order_lines
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordering import (
    with_window_columns,
    percentile_of,
    row_counter,
    value_distribution,
)
from orderflow.schemas import DELIVERED, PENDING, SHIPPED


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Return delivered orders.

    ``actual_time`` is only meaningful for these, although the producer sets it for every status.
    """
    return orders.filter(col("status") == DELIVERED)


def filter_undelivered(orders: DataFrame) -> DataFrame:
    """Return orders whose status is pending or shipped."""
    return orders.filter(col("status").isin(PENDING, SHIPPED))


def delay_by_courier(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Compute delay statistics per courier, in whole minutes from the expected delivery time.

    The percentile is exact. It is computed from counts per minute of delay, whose cardinality is
    bounded by the time range rather than the number of deliveries.
    """
    delay = whole_units_between(col("expected_time"), col("actual_time"), MINUTE)
    deliveries = filter_delivered(orders).filter(
        not_null("courier_id", "expected_time", "actual_time")
    )
    delays = deliveries.withColumn("delay", delay)
    delay_stats = (
        value_distribution(delays, ["courier_id"], "delay", few_values=True)
        .groupBy("courier_id")
        .agg(
            F.sum("copies").alias("delivery_count"),
            total(when(col("delay") > 0, col("copies"))).alias("late_count"),
            (F.sum(col("delay") * col("copies")) / F.sum("copies")).alias("avg_delay"),
            percentile_of("delay", 95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    return couriers.select("courier_id", "name", "rating").join(
        delay_stats, "courier_id", "right"
    )


def find_overdue_orders(
    orders: DataFrame, couriers: DataFrame, check_time: datetime
) -> DataFrame:
    """Find undelivered orders past their expected time, ranked per courier, most overdue first."""
    now = time_literal(check_time)
    overdue = filter_undelivered(orders).filter(col("expected_time") < now)
    ranked = with_window_columns(
        overdue.select("doc_id", "status", "courier_id", "expected_time"),
        group=["courier_id"],
        order=["expected_time", "doc_id"],
        running={"queue_no": row_counter()},
    )
    courier_names = couriers.select("courier_id", col("name").alias("courier_name"))
    return lookup_join(ranked, courier_names, ["courier_id"], "left").select(
        "doc_id",
        "status",
        "courier_id",
        "courier_name",
        whole_units_between(col("expected_time"), now, HOUR).alias("hours_overdue"),
        "queue_no",
    )


def peak_load(orders: DataFrame) -> DataFrame:
    """Return each courier's peak number of concurrent deliveries and when it was first reached.

    Uses a sweep line (+1 at order time, -1 at delivery) to avoid comparing orders pairwise.
    """
    intervals = filter_delivered(orders).filter(col("actual_time") > col("order_time"))
    events = stack(lit(2), "order_time", lit(1), "actual_time", lit(-1))
    deltas = (
        intervals.filter(not_null("courier_id"))
        .select("courier_id", events.alias("instant", "change"))
        .groupBy("courier_id", "instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
    )
    load = with_window_columns(
        deltas, ["courier_id"], ["instant"], {"open": col("change")}
    )
    return load.groupBy("courier_id").agg(
        F.sum("opened").alias("delivery_count"),
        F.max("open").alias("peak_open"),
        min_by("instant", struct(-col("open"), "instant")).alias("peak_time"),
    )


def shipping_lanes(
    orders: DataFrame, products: DataFrame, warehouses: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate orders, lines and units per lane (warehouse location to user location).

    ``split_orders`` counts the lane's orders that are fulfilled by more than one warehouse.
    """
    users_with_location = users.filter(not_null("location"))
    destinations = users_with_location.select(
        "user_id", col("location").alias("to_location")
    )
    baskets = orders.select("doc_id", "user_id", "line_product_id", "line_quantity")
    lines = order_lines(
        lookup_join(baskets, destinations, ["user_id"]), "product_id", "quantity"
    )
    lane_lines = (
        with_location(
            lines, products, warehouses, skewed_like=order_lines(orders, "product_id")
        )
        .filter(not_null("location"))
        .withColumnRenamed("location", "from_location")
    )
    # All lines of an order come from one row, so each window partition is bounded in size.
    by_origin = Window.partitionBy("doc_id").orderBy("from_location")
    whole_order = by_origin.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flags = {
        "opens_lane": ~lag("from_location")
        .over(by_origin)
        .eqNullSafe(col("from_location")),
        "is_split": F.min("warehouse_id").over(whole_order)
        != F.max("warehouse_id").over(whole_order),
    }
    return (
        lane_lines.withColumns(flags)
        .groupBy("from_location", "to_location")
        .agg(
            count_if("opens_lane").alias("order_count"),
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            count_if(col("opens_lane") & col("is_split")).alias("split_orders"),
        )
    )
