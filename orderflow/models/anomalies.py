"""Rank orders by anomaly score against a baseline of normal orders."""

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile,
    rint,
    signum,
    sqrt,
    struct,
    when,
)

from orderflow.functions.amounts import clamp, valid_discount_or
from orderflow.operators.documents import order_lines
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordering import with_window_columns, row_counter

# Minimum standard deviation per feature. Without this floor, any small deviation in a
# near-constant feature would get an unbounded z-score.
MIN_STDDEVS = {
    "amount": 0.25,
    "lines": 0.25,
    "units": 0.25,
    "discount": 0.05,
    "pricing": 0.25,
}
# The 10th and 90th percentiles of a normal distribution are this many standard deviations apart.
INTERDECILE_RANGE_STDDEVS = 2.563
# Features are clamped to this magnitude, so even an infinite amount has a finite score.
FEATURE_LIMIT = 50


class FeatureBaseline(NamedTuple):
    """The median and estimated standard deviation of a feature."""

    centre: float
    spread: float


def extract_order_features(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the features of each order, null where unknown. Size features are log-scaled.

    ``pricing`` compares the amount with the discounted list total, if every line has a list value.
    """
    order_columns = ["doc_id", "total_amount", "line_count", "discount"]
    lines = order_lines(orders, "product_id", "quantity", keep_empty=True)
    lines = lines.select(*order_columns, "product_id", "quantity")
    list_value = col("price") * col("quantity")
    all_priced = count(list_value) == col("line_count")
    expected_amount = when(all_priced, F.sum(list_value) * (1 - valid_discount_or()))
    log_amount = _signed_log(col("total_amount"))
    return (
        lookup_join(
            lines, products.select("product_id", "price"), ["product_id"], "left"
        )
        .groupBy(order_columns)
        .agg(
            log_amount.alias("amount"),
            log1p("line_count").alias("lines"),
            _signed_log(F.sum("quantity")).alias("units"),
            (log_amount - _signed_log(expected_amount)).alias("pricing"),
        )
    )


def fit_baselines(features: DataFrame) -> dict[str, FeatureBaseline]:
    """Fit a baseline for each feature from ``extract_order_features`` using outlier-robust deciles.

    Deciles come from a histogram with bin width 0.01, whose size is bounded by ``FEATURE_LIMIT``.
    """
    deciles = (
        features.unpivot([], list(MIN_STDDEVS), "trait", "value")
        .groupBy("trait", rint(_clamp_feature("value") * 100).alias("hundredths"))
        .count()
        .groupBy("trait")
        .agg(percentile(col("hundredths") / 100, [0.1, 0.5, 0.9], col("count")))
    )
    deciles_by_feature = dict(deciles.collect())
    baselines = {}
    for name, min_stddev in MIN_STDDEVS.items():
        p10, median, p90 = deciles_by_feature.get(name) or (0, 0, 0)
        baselines[name] = FeatureBaseline(
            median, max((p90 - p10) / INTERDECILE_RANGE_STDDEVS, min_stddev)
        )
    return baselines


def rank_anomalies(
    orders: DataFrame, normal_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Score and rank orders by their distance from the baseline, in standard deviations.

    ``main_reason`` is the feature with the largest absolute z-score. Null features contribute 0.
    """
    z_scores = {
        name: coalesce(
            F.abs(_clamp_feature(name) - baseline.centre) / baseline.spread, lit(0.0)
        )
        for name, baseline in fit_baselines(
            extract_order_features(normal_orders, products)
        ).items()
    }
    score = sqrt(reduce(add, [z**2 for z in z_scores.values()]))
    top_feature = greatest(
        *[
            struct(z.alias("far"), lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    scored = extract_order_features(orders, products).select(
        "doc_id",
        "total_amount",
        "line_count",
        "discount",
        score.alias("unusual_score"),
        when(score > 0, top_feature["name"]).alias("main_reason"),
        (-score).alias("descending"),
    )
    ranked = with_window_columns(
        scored, [], ["descending", "doc_id"], {"rank_no": row_counter()}
    )
    return ranked.drop("descending")


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _clamp_feature(feature: str) -> Column:
    return when(
        col(feature).isNotNull(), clamp(col(feature), -FEATURE_LIMIT, FEATURE_LIMIT)
    )
