"""Revenue and margin by day, category and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    row_number,
    unix_date,
    weekday,
)

from orderflow.functions.amounts import (
    cents,
    total,
    valid_discount_or,
    amount_aggregates,
)
from orderflow.functions.nulls import not_null
from orderflow.functions.times import month_label
from orderflow.operators.catalog import with_location
from orderflow.operators.documents import order_lines
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordering import with_window_columns, row_counter
from orderflow.schemas import DATE

# Dimension tables passed to ``sales_lines`` after ``orders``, in argument order.
SALES_DIMENSIONS = ("products", "warehouses", "users", "couriers")


def daily_sales_metrics(orders: DataFrame) -> DataFrame:
    """Return order count, distinct buyers and amount statistics per stored ``order_date``."""
    return orders.groupBy("order_date").agg(
        count("*").alias("order_count"),
        count_distinct("user_id").alias("buyer_count"),
        *amount_aggregates("total_amount"),
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return daily order count and revenue, with rolling 7-day and cumulative revenue."""
    daily_totals = (
        orders.withColumn("order_date", col("order_time").cast(DATE))
        .filter(not_null("order_date"))
        .groupBy("order_date")
        .agg(count("*").alias("order_count"), total("total_amount").alias("revenue"))
    )
    # An unpartitioned window is safe here: the aggregation leaves only one row per day.
    date_window = Window.orderBy(unix_date("order_date"))
    return daily_totals.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(
                date_window.rangeBetween(-6, Window.currentRow)
            ),
            "running_revenue": F.sum("revenue").over(date_window),
        }
    )


def category_margins(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return discounted revenue, cost and margin per month and category; null marks a subtotal."""
    orders_with_month = orders.withColumn("order_month", month_label(col("order_time")))
    monthly_sales = (
        order_lines(orders_with_month, "product_id", "quantity", "price")
        .filter(not_null("order_month", "quantity", "price"))
        .groupBy("order_month", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(_line_revenue()).alias("revenue"),
        )
    )
    return (
        monthly_sales.join(products.filter(not_null("category", "cost")), "product_id")
        .cube("order_month", "category")
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum(col("cost") * col("units")).alias("goods_cost"),
        )
        .withColumn("margin", col("revenue") - col("goods_cost"))
    )


def weekly_top_products_by_category(
    orders: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by units sold per category and week (starting Monday)."""
    orders_with_week = orders.withColumn(
        "week_start", date_sub("order_date", weekday("order_date"))
    )
    weekly_sales = (
        order_lines(
            orders_with_week.filter(not_null("order_date")), "product_id", "quantity"
        )
        .filter(not_null("quantity"))
        .groupBy("week_start", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    # Spark applies the rank limit before the shuffle, so a large category doesn't cause skew.
    rank_window = Window.partitionBy("week_start", "category").orderBy(
        desc("units"), "product_id"
    )
    return (
        weekly_sales.join(products.filter(not_null("category")), "product_id")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("week_start", "category", "rank_no", "product_id", "name", "units")
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank products by descending sales value and compute their cumulative share of the total."""
    product_sales = (
        order_lines(orders, "product_id", "quantity", "price")
        .filter(not_null("product_id"))
        .groupBy("product_id")
        .agg(F.sum(cents(col("price")) * col("quantity")).alias("value_cents"))
        .filter(col("value_cents") > 0)
    )
    ranked = with_window_columns(
        product_sales.withColumn("descending", -col("value_cents")),
        group=[],
        order=["descending", "product_id"],
        running={"rank_no": row_counter(), "value_so_far": col("value_cents")},
        totals={"all_value": col("value_cents")},
    )
    share = col("value_so_far") / col("all_value")
    return ranked.select(
        "product_id", "value_cents", "rank_no", share.alias("running_share")
    )


def sales_lines(
    orders: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    users: DataFrame,
    couriers: DataFrame,
) -> DataFrame:
    """Denormalize order lines that have a product id. Unmatched dimension keys yield nulls."""
    order_columns = [
        "doc_id",
        "order_time",
        "payment_type",
        "status",
        "user_id",
        "courier_id",
    ]
    order_details = orders.select(
        *order_columns, "discount", "line_product_id", "line_quantity", "line_price"
    )
    user_locations = users.select("user_id", col("location").alias("user_location"))
    courier_names = couriers.select("courier_id", col("name").alias("courier_name"))
    order_details = lookup_join(order_details, courier_names, ["courier_id"], "left")
    order_details = lookup_join(order_details, user_locations, ["user_id"], "left")
    lines = order_lines(order_details, "product_id", "quantity", "price").filter(
        not_null("product_id")
    )
    product_columns = ["product_name", "category", "cost"]
    all_lines = order_lines(orders, "product_id")
    return with_location(
        lines, products, warehouses, product_columns, skewed_like=all_lines
    ).select(
        *order_columns,
        "user_location",
        "courier_name",
        "product_id",
        "product_name",
        "category",
        col("location").alias("warehouse_location"),
        "quantity",
        "price",
        _line_revenue().alias("revenue"),
        (col("cost") * col("quantity")).alias("goods_cost"),
        col("order_time").cast(DATE).alias("order_date"),
    )


def _line_revenue() -> Column:
    return col("price") * col("quantity") * (1 - valid_discount_or())
