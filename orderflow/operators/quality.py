"""Data quality checks for order documents: field validation and consistency with the dimensions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    lit,
    trunc,
    when,
    zip_with,
)

from orderflow.functions.arrays import evaluate_once
from orderflow.functions.nulls import not_null
from orderflow.functions.times import parse_time
from orderflow.operators.documents import count_elements, order_date, order_lines
from orderflow.operators.history import merge_live_and_archive
from orderflow.operators.joins import lookup_join
from orderflow.schemas import PAYMENT_TYPES, STATUSES
from orderflow.session import materialize


def _is_violated(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)


def field_rules() -> dict[str, Column]:
    """Map each validation rule's name to its violation condition."""
    order = col("order_info")
    lines = col("order_items")
    delivery = col("delivery")

    def is_invalid_line(line: Column) -> Column:
        return (
            line["product_id"].isNull()
            | line["price"].isNull()
            | _is_violated(line["quantity"] >= 1)
        )

    def has_order_id_mismatch(struct_col: Column) -> Column:
        return struct_col["order_id"] != order["order_id"]

    return {
        "missing_id": order["order_id"].isNull() | order["user_id"].isNull(),
        "bad_time": parse_time(order["order_time"]).isNull(),
        "bad_amount": _is_violated(order["total_amount"] >= 0),
        "bad_discount": _is_violated(order["discount"].between(0, 1)),
        "bad_payment": _is_violated(order["payment_type"].isin(*PAYMENT_TYPES)),
        "bad_status": _is_violated(delivery["status"].isin(*STATUSES)),
        "no_lines": _is_violated(array_size(lines) > 0),
        "bad_line": exists(lines, is_invalid_line),
        "id_mismatch": has_order_id_mismatch(delivery)
        | exists(lines, has_order_id_mismatch),
    }


def find_rule_violations(documents: DataFrame) -> DataFrame:
    """Return one row per document and violated field rule."""
    violated_rules = [
        when(is_violated, name) for name, is_violated in field_rules().items()
    ]
    violations = documents.select(
        "doc_id", explode(array(*violated_rules)).alias("rule_name")
    )
    return violations.filter(not_null("rule_name"))


def rule_violation_rates(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the count and share of distinct documents violating each rule, per order week.

    Rules with no violations are included. Rules are evaluated before deduplication, so only their
    boolean results are shuffled rather than the full documents.
    """
    rules = field_rules()
    violation_flags = [is_violated.alias(name) for name, is_violated in rules.items()]
    week = trunc(order_date(), "week").alias("week_start")
    columns = ["doc_id", week, *violation_flags]
    return (
        merge_live_and_archive(live.select(columns), archive.select(columns))
        .groupBy("week_start")
        .agg(
            count("*").alias("doc_count"),
            *[count_if(name).alias(name) for name in rules],
        )
        .unpivot(["week_start", "doc_count"], None, "rule_name", "fault_count")
        .withColumn("fault_share", col("fault_count") / col("doc_count"))
    )


def find_line_count_mismatches(documents: DataFrame) -> DataFrame:
    """Return documents whose stated line count differs from their actual number of lines."""
    counts = documents.select(
        "doc_id",
        "order_info.order_id",
        col("order_info.quantity").alias("stated_lines"),
        coalesce(array_size("order_items.quantity"), lit(0)).alias("actual_lines"),
    )
    return counts.filter(col("stated_lines") != col("actual_lines"))


def find_unreconciled_totals(orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return orders whose total differs from the discounted line sum or can't be checked."""
    line_amounts = zip_with(
        "line_price", "line_quantity", lambda price, units: price * units
    )
    gross = aggregate(line_amounts, lit(0.0), lambda acc, amount: acc + amount)
    has_data = (col("line_count") > 0) & col("total_amount").isNotNull()
    expected = when(has_data, gross * (1 - col("discount")))
    difference = col("total_amount") - col("expected_amount")
    finding = when(difference.isNull(), "uncheckable")
    finding = finding.when(F.abs(difference) > tolerance, "mismatch")
    return (
        orders.withColumn("expected_amount", evaluate_once(expected))
        .withColumns({"finding": finding, "difference": difference})
        .select("doc_id", "finding", "total_amount", "expected_amount", "difference")
        .filter(not_null("finding"))
    )


def find_orphan_ids(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    couriers: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Return foreign keys missing from their dimension, with reference and order counts."""

    def find_orphans(
        kind: str, reference_counts: DataFrame, dimension: DataFrame
    ) -> DataFrame:
        key = f"{kind}_id"
        missing = reference_counts.filter(not_null(key)).join(
            dimension, key, "left_anti"
        )
        return missing.select(
            lit(kind).alias("kind"),
            col(key).alias("missing_id"),
            col("occurrences").alias("reference_count"),
            col("holders").alias("order_count"),
        )

    def count_references(df: DataFrame, key: str, order_count: Column) -> DataFrame:
        return df.groupBy(key).agg(
            count("*").alias("occurrences"), order_count.alias("holders")
        )

    product_warehouses = products.filter(not_null("warehouse_id")).select(
        "product_id", "warehouse_id"
    )
    known_warehouses = warehouses.select("warehouse_id", lit(True).alias("listed"))
    orphan_products = lookup_join(
        product_warehouses, known_warehouses, ["warehouse_id"], "left"
    ).filter(col("listed").isNull())
    lines = order_lines(orders, "product_id").select("doc_id", "product_id")
    orphan_lines = lookup_join(lines, orphan_products, ["product_id"])
    orphan_dfs = [
        find_orphans("user", count_references(orders, "user_id", count("*")), users),
        find_orphans(
            "courier", count_references(orders, "courier_id", count("*")), couriers
        ),
        find_orphans(
            "product", count_elements(orders, "line_product_id", "product_id"), products
        ),
        find_orphans(
            "warehouse",
            count_references(orphan_lines, "warehouse_id", count_distinct("doc_id")),
            warehouses,
        ),
    ]
    return reduce(DataFrame.unionByName, orphan_dfs)


def find_resent_duplicates(orders: DataFrame) -> DataFrame:
    """Return duplicate documents by order id, user and raw order time.

    The document with the lowest ``doc_id`` in each group is the original and is excluded.
    """
    dedup_keys = ["order_id", "user_id", "order_time_text"]
    documents = materialize(
        orders.select(*dedup_keys, "doc_id", "total_amount").filter(
            not_null(*dedup_keys)
        )
    )
    duplicate_groups = materialize(
        documents.groupBy(dedup_keys)
        .agg(F.min("doc_id").alias("original_doc_id"), count("*").alias("copy_count"))
        .filter(col("copy_count") > 1)
    )
    return (
        lookup_join(documents, duplicate_groups, dedup_keys)
        .filter(col("doc_id") != col("original_doc_id"))
        .select("doc_id", "original_doc_id", "copy_count", "total_amount")
    )


def reused_order_ids(orders: DataFrame) -> DataFrame:
    """Return order ids shared by multiple orders that differ in user or order time."""
    order_keys = ["order_id", "user_id", "order_time"]
    return (
        orders.filter(not_null(*order_keys))
        .groupBy(order_keys)
        .count()
        .groupBy("order_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("count").alias("doc_count"),
            F.min("order_time").alias("first_time"),
            F.max("order_time").alias("last_time"),
        )
        .filter(col("order_count") > 1)
    )


def price_drift(
    orders: DataFrame, products: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return price statistics for products sold above or below list price at least once."""
    lines = order_lines(orders, "product_id", "price").filter(
        not_null("product_id", "price")
    )
    price_counts = lines.groupBy("product_id", "price").agg(count("*").alias("lines"))
    priced_products = products.filter(not_null("price"))
    list_prices = priced_products.select("product_id", col("price").alias("list_price"))
    is_price_mismatch = F.abs(col("price") - col("list_price")) > tolerance
    return (
        lookup_join(price_counts, list_prices, ["product_id"])
        .groupBy("product_id", "list_price")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(is_price_mismatch, col("lines"))).alias("off_price_lines"),
            F.min("price").alias("min_price"),
            (F.sum(col("price") * col("lines")) / F.sum("lines")).alias("avg_price"),
            F.max("price").alias("max_price"),
        )
        .filter(col("off_price_lines") > 0)
    )
