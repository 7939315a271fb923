"""Compute all six dashboard panels in a single pass over the orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from orderflow.functions.amounts import safe_divide, total
from orderflow.functions.nulls import not_null
from orderflow.functions.times import hour_start
from orderflow.operators.dashboard import TOP_PRODUCTS, archived_totals
from orderflow.operators.joins import lookup_join
from orderflow.schemas import (
    DELIVERED,
    DOUBLE,
    LONG,
    PANEL_ROW,
    PENDING,
    TEXT,
    TIME,
    struct_type,
)

# The tables that ``build_panels`` takes after the aggregated metrics, in argument order.
PANEL_DIMENSIONS = ("products", "couriers", "warehouses")
PANEL_TABLES = ("archive_summaries", *PANEL_DIMENSIONS)
# An order is counted once under each of these subjects, and each of its lines under ``product``.
ORDER_COUNT_SUBJECTS = ["timeline", "payment", "courier"]
PANEL_AGGREGATE_KEY = struct_type(
    subject=TEXT,
    hour_start=TIME,
    status=TEXT,
    payment_type=TEXT,
    courier_id=LONG,
    product_id=LONG,
)
PANEL_AGGREGATE = struct_type(
    PANEL_AGGREGATE_KEY, count=LONG, revenue=DOUBLE, units=LONG
)


def aggregate_panel_metrics(orders: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count orders or lines per ``subject`` and its keys, and sum their revenue or units.

    This is a single aggregation, so it scans the input once and can be a stream's only state.
    """
    # Non-negative indices refer to order lines; negative ones to the order-level subjects.
    start_index = -len(ORDER_COUNT_SUBJECTS)
    indices = sequence(lit(start_index), col("line_count") - 1)
    subject = get(lit(ORDER_COUNT_SUBJECTS), col("place") - start_index)
    exploded = (
        orders.withColumn("hour_start", hour_start(col("order_time")))
        .withColumn("place", explode(indices))
        .withColumn("subject", coalesce(subject, lit("product")))
    )

    def build_group_key(subject_name: str, key_col: str) -> Column:
        return when(col("subject") == subject_name, col(key_col)).alias(key_col)

    return exploded.groupBy(
        *extra_group_cols,
        "subject",
        build_group_key("timeline", "hour_start"),
        build_group_key("timeline", "status"),
        build_group_key("payment", "payment_type"),
        build_group_key("courier", "courier_id"),
        get("line_product_id", "place").alias("product_id"),
    ).agg(
        F.count("*").alias("count"),
        total("total_amount").alias("revenue"),
        total(get("line_quantity", "place")).alias("units"),
    )


def build_panels(
    metrics: DataFrame,
    summaries: DataFrame,
    products: DataFrame,
    couriers: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Build rows of ``panel``, ``label`` and ``amount`` from ``aggregate_panel_metrics`` output."""
    courier_labels = couriers.select(
        "courier_id", col("courier_id").cast(TEXT).alias("courier")
    )
    # Salt null product ids to avoid skew; the join condition keeps those rows unmatched.
    salted_key = coalesce("product_id", xxhash64(*PANEL_AGGREGATE_KEY.names))
    catalogue = products.select(
        col("product_id").alias("listed_id"), "name", "warehouse_id"
    )
    enriched = metrics.join(
        catalogue, (salted_key == col("listed_id")) & not_null("product_id"), "left"
    )
    enriched = lookup_join(
        enriched,
        warehouses.select("warehouse_id", "location"),
        ["warehouse_id"],
        "left",
    )
    enriched = lookup_join(enriched, courier_labels, ["courier_id"], "left")
    # Treat archived orders as live orders with an unknown hour and status.
    archived = archived_totals(summaries).toDF("count", "revenue")
    archived = archived.withColumn("subject", lit("timeline"))

    is_average = (col("panel") == "kpi") & (col("label") == "avg_order_value")
    amount = when(is_average, safe_divide(F.sum("amount"), F.sum("count"))).otherwise(
        total("amount")
    )
    # The top-N limit applies only to products; every other label gets its own window partition.
    rank_window = Window.partitionBy(
        "panel", when(col("panel") != "product", col("label"))
    )
    return (
        enriched.unionByName(archived, allowMissingColumns=True)
        .select("count", inline(_panel_contributions()))
        .filter(not_null("label"))
        .groupBy("panel", "label")
        .agg(amount.alias("amount"))
        .withColumn(
            "place", row_number().over(rank_window.orderBy(desc("amount"), "label"))
        )
        .filter(col("place") <= TOP_PRODUCTS)
        .drop("place")
    )


def _panel_contributions() -> Column:
    """Return an enriched metric row's contribution to each panel, with a null label if none."""
    count = col("count")
    revenue = col("revenue")
    status = col("status")
    hour = substring(col("hour_start").cast(TEXT), 1, len("yyyy-MM-dd HH"))

    def make_panel_row(panel: str, label: Column, amount: Column) -> Column:
        return struct(lit(panel), label, amount).cast(PANEL_ROW)

    def make_kpi_row(name: str, amount: Column) -> Column:
        return make_panel_row("kpi", when(col("subject") == "timeline", name), amount)

    return array(
        make_kpi_row("total_orders", count),
        make_kpi_row("total_revenue", revenue),
        make_kpi_row("avg_order_value", revenue),
        make_kpi_row("delivered", when(status == DELIVERED, count)),
        make_kpi_row("pending", when(status == PENDING, count)),
        make_panel_row("payment", col("payment_type"), count),
        make_panel_row("product", col("name"), col("units")),
        make_panel_row("timeline", concat(hour, lit(" "), status), count),
        make_panel_row("courier", col("courier"), count),
        make_panel_row("warehouse", col("location"), count),
    )
