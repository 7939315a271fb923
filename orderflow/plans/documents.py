"""Flattened views of the nested order documents, for tools that need tabular data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.operators import catalog, documents, history
from orderflow.schemas import DATE
from orderflow.sources.store import load_table, load_tables


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each live document into one row with underscore-separated column names.

    Values are unchanged and the order lines remain an array. The added ``order_time`` column is
    the parsed timestamp, or null if parsing fails.
    """
    return documents.flatten_orders(load_table(spark, data_dir, "live_orders"))


def list_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode live orders into one row per line, keeping one row for each order without lines.

    ``line_no`` starts at 1 and is 0 for an order without lines, so no order is dropped.
    """
    return documents.list_lines(load_table(spark, data_dir, "live_orders"))


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live order lines with product and warehouse attributes.

    Lines with an unknown product or warehouse are kept with null attributes. ``price`` is the
    price charged and ``list_price`` is the catalog price.
    """
    tables = load_tables(spark, data_dir, "live_orders", "products", "warehouses")
    return catalog.enrich_lines(*tables)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, deduplicated, with their source: live, archive or both.

    All long-term reports build on this, so archiving and purging don't affect them. If a document
    is in both tables, the live row takes precedence.
    """
    tables = load_tables(spark, data_dir, "live_orders", "archived_orders")
    return history.all_orders_with_source(*tables).select(
        "doc_id",
        "held_in",
        "archived",
        col("order_time").cast(DATE).alias("order_date"),
        "order_id",
        "user_id",
        "total_amount",
        "status",
    )
