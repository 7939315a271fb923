"""Data quality checks for stored orders and the order topic."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import message_drift, quality, topic_health
from orderflow.plans.inputs import load_all_orders, live_orders
from orderflow.sources.store import load_table, load_tables


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live orders whose total can't be reconciled with their line items to within a cent.

    The expected total is the sum of price times quantity, less the discount. A ``mismatch``
    indicates a pricing error; an ``uncheckable`` order is missing one of those values.
    """
    return quality.find_unreconciled_totals(live_orders(spark, data_dir))


def check_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live orders whose declared and actual line item counts differ.

    The order's ``quantity`` counts line items, not units. A mismatch indicates missing or
    duplicate line items.
    """
    return quality.find_line_count_mismatches(
        load_table(spark, data_dir, "live_orders")
    )


def validate_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation rule violations for each live document.

    Ingestion stores messages without validation, so this check detects invalid IDs, timestamps,
    amounts, discounts, payment types, statuses and line items. Valid documents produce no rows.
    """
    return quality.find_rule_violations(load_table(spark, data_dir, "live_orders"))


def weekly_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly violation rate of each validation rule over the full history.

    A baseline rate is expected; a spike shows when a faulty producer version was released. Weeks
    start on Monday, and undated documents are grouped under a null week.
    """
    return quality.rule_violation_rates(
        *load_tables(spark, data_dir, "live_orders", "archived_orders")
    )


def find_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user, courier, product and warehouse IDs missing from their dimension tables.

    The panels exclude orders with these IDs. Each ID is reported with its references and affected
    orders, to help prioritise the missing dimension rows.
    """
    dimensions = load_tables(
        spark, data_dir, "users", "products", "couriers", "warehouses"
    )
    return quality.find_orphan_ids(live_orders(spark, data_dir), *dimensions)


def find_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order documents and match each to its original.

    Duplicates inflate revenue. They share the same order ID, user and raw order time string; the
    document with the lowest ``doc_id`` is treated as the original.
    """
    return quality.find_resent_duplicates(load_all_orders(spark, data_dir))


def find_reused_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs reused for different orders after a producer restart.

    Shows where ``order_id`` is ambiguous as a join or lookup key. Resent duplicates are included
    in ``doc_count`` but not in ``order_count``.
    """
    return quality.reused_order_ids(load_all_orders(spark, data_dir))


def find_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose price in live orders differs from the list price.

    Drift means that either the catalogue or the shop is out of date. The tolerance is half a cent.
    """
    products = load_table(spark, data_dir, "products")
    return quality.price_drift(live_orders(spark, data_dir), products)


def recover_text_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items per product in the raw messages, including IDs sent as strings or floats.

    Ingestion stores these IDs as null. ``recovered_lines`` shows how much demand is undercounted
    as a result.
    """
    return message_drift.lines_by_lenient_product_id(
        load_table(spark, data_dir, "order_messages")
    )


def infer_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field paths and JSON types observed in the topic, with their frequencies.

    Detects producer schema drift, which ingestion hides by dropping undeclared fields and nulling
    values of the wrong type. Paths have the form ``order_items[].price``.
    """
    return message_drift.observed_schema(load_table(spark, data_dir, "order_messages"))


def message_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between order time and message arrival, per arrival hour.

    Helps choose the allowed lateness for hourly windows. A message is early if it arrives before
    its order time and late if it arrives more than an hour after it. The median is exact.
    """
    return topic_health.lag_by_hour(load_table(spark, data_dir, "order_messages"))


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise offsets, arrival times, bytes and offset gaps per topic partition.

    Offset gaps are messages missing from the recording, and skewed byte counts indicate a hot
    partition.
    """
    return topic_health.partition_coverage(
        load_table(spark, data_dir, "order_messages")
    )
