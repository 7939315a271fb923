"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from orderflow.operators import estimates
from orderflow.plans.customers import approx_active_buyers
from orderflow.plans.inputs import load_all_orders, archived_orders
from orderflow.plans.sales import approx_order_value_quantiles
from tests.support import values


def high_cardinality_orders(spark):
    """Generate orders on alternate days, with too many buyers and amounts to sketch exactly."""
    return spark.range(120_000).select(
        expr("DATE '2025-01-01' + CAST(id % 10 * 2 AS INT)").alias("order_date"),
        pmod(xxhash64("id"), lit(70_000)).alias("user_id"),
        when(col("id") % 3 == 0, "Cash").otherwise("Wallet").alias("payment_type"),
        (F.hash("id") / 100).alias("total_amount"),
    )


def assert_buyer_counts_are_close(estimates_df, orders_df):
    buyers_by_day = {}
    for day, user_id in orders_df.select("order_date", "user_id").dropna().collect():
        buyers_by_day.setdefault(day, set()).add(user_id)
    rows = values(estimates_df)
    assert [day for day, *_ in rows] == sorted(buyers_by_day)
    for day, *counts in rows:
        for count, window_days in zip(counts, (1, 7, 10**6), strict=True):
            exact_buyers = set().union(
                *(
                    buyers_by_day[d]
                    for d in buyers_by_day
                    if 0 <= (day - d).days < window_days
                )
            )
            assert abs(count - len(exact_buyers)) <= max(0.03 * len(exact_buyers), 1)


def assert_quantiles_are_close(estimates_df, orders_df):
    amounts_by_type = {}
    for payment_type, amount in sorted(
        orders_df.select("payment_type", "total_amount").dropna().collect()
    ):
        amounts_by_type.setdefault(payment_type, []).append(amount)
    rows = values(estimates_df)
    assert [row[:2] for row in rows] == [
        (payment_type, len(amounts))
        for payment_type, amounts in amounts_by_type.items()
    ]
    for payment_type, count, *quantiles in rows:
        sorted_amounts = amounts_by_type[payment_type]
        tolerance = count / 1000 + 1
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_amounts, amount) + 1
            max_rank = bisect_right(sorted_amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_estimates_on_high_cardinality_orders(spark):
    orders_df = high_cardinality_orders(spark)
    assert_buyer_counts_are_close(estimates.active_buyers(orders_df), orders_df)
    assert_quantiles_are_close(estimates.order_value_quantiles(orders_df), orders_df)


def test_estimates_on_edge_case_orders(spark, awkward_dir):
    source_args = (spark, awkward_dir)
    assert_buyer_counts_are_close(
        approx_active_buyers(*source_args), archived_orders(*source_args)
    )
    assert_quantiles_are_close(
        approx_order_value_quantiles(*source_args), load_all_orders(*source_args)
    )
