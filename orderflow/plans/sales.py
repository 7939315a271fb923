"""Revenue, product performance and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import baskets, estimates, sales
from orderflow.operators.baskets import Baskets
from orderflow.plans.inputs import load_all_orders, archived_orders
from orderflow.sources.store import load_table


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders and revenue over the full history, with 7-day and cumulative totals.

    Dates are based on order time. ``revenue_7d`` spans calendar days, including days with no
    sales.
    """
    return sales.revenue_trend(load_all_orders(spark, data_dir))


def category_margin_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost and margin per month and category, with subtotals and a grand total.

    Revenue is net of the order discount when the discount is between 0 and 1. A null month or
    category marks a subtotal.
    """
    products = load_table(spark, data_dir, "products")
    return sales.category_margins(load_all_orders(spark, data_dir), products)


def top_products_per_category(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Return the best-selling products per category and week in the archive.

    Weeks start on Monday. Products are ranked by units sold, with ties broken by ID. Products that
    share a name are ranked separately.
    """
    products = load_table(spark, data_dir, "products")
    return sales.weekly_top_products_by_category(
        archived_orders(spark, data_dir), products, top
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by archived revenue, with their cumulative revenue share.

    Supports Pareto analysis of product revenue. Amounts are in integer cents before discounts.
    """
    return sales.revenue_concentration(archived_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of order amount per payment type.

    Unlike the mean, these are robust to outliers such as wholesale orders. Each estimate is an
    observed amount with a rank error of at most 0.05 percent.
    """
    return estimates.order_value_quantiles(load_all_orders(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three archived orders, with their lift.

    These are cross-selling candidates: a lift above 1 means that a pair co-occurs more often than
    expected by chance.
    """
    return baskets.find_frequent_pairs(Baskets(archived_orders(spark, data_dir)))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product triples that co-occur in at least three archived orders.

    ``best_confidence`` is the share of orders containing the triple's least frequent pair that
    also contain the third product.
    """
    return baskets.find_frequent_triples(Baskets(archived_orders(spark, data_dir)))


def copurchase_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the co-purchase graph to identify products to stock together.

    Two products share an edge if they co-occur in at least three baskets and in at least 10 percent
    of each product's baskets. Each component is labelled with its lowest product ID; an isolated
    product forms its own component.
    """
    return baskets.product_groups(Baskets(archived_orders(spark, data_dir)))


def copurchase_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph.

    A central product is bought together with many others. The score is weighted PageRank after 20
    iterations over the pairs that co-occur in at least three orders.
    """
    return baskets.product_centrality(Baskets(archived_orders(spark, data_dir)))
