"""Approximate metrics from mergeable sketches, which shuffle only a few kilobytes per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from orderflow.functions.nulls import not_null

# 2**14 registers give a standard error below 1 percent.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def active_buyers(orders: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct buyers. Unaffected by duplicates."""
    daily_sketches = (
        orders.filter(not_null("order_date", "user_id"))
        .groupBy("order_date")
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"))
    )
    # An unpartitioned window is safe: there is one sketch per day, regardless of order volume.
    cumulative_window = Window.orderBy(unix_date("order_date"))
    rolling_7d_window = cumulative_window.rangeBetween(-6, Window.currentRow)
    return daily_sketches.select(
        "order_date",
        hll_sketch_estimate("buyers").alias("buyers_1d"),
        hll_sketch_estimate(hll_union_agg("buyers").over(rolling_7d_window)).alias(
            "buyers_7d"
        ),
        hll_sketch_estimate(hll_union_agg("buyers").over(cumulative_window)).alias(
            "buyers_to_date"
        ),
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order amounts per payment type."""
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.filter(not_null("payment_type", "total_amount"))
        .groupBy("payment_type")
        .agg(
            count("*").alias("order_count"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )
