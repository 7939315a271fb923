"""Models trained on the archive. Orders on or after ``held_out_from`` are held out of training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.models import anomalies, delivery, demand, recommendations, segments
from orderflow.operators import history
from orderflow.plans.inputs import archived_orders, live_orders
from orderflow.sources.store import load_table, load_tables

HELD_OUT_FROM = date(2025, 3, 18)


def predict_late_delivery(
    spark: SparkSession, data_dir: str, *, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the probability that each holdout delivery is late, with the actual outcome.

    Backtests the model behind ``score_open_deliveries``, which uses only features available at
    order time.
    """
    dimensions = load_tables(spark, data_dir, "couriers", "users")
    return delivery.backtest_lateness(
        archived_orders(spark, data_dir), *dimensions, held_out_from
    )


def predict_delivery_hours(
    spark: SparkSession, data_dir: str, *, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the predicted and actual duration of each holdout delivery, in hours.

    Backtests a model with courier, town and basket size as features. The expected delivery time
    isn't used.
    """
    dimensions = load_tables(spark, data_dir, "couriers", "users")
    return delivery.backtest_hours(
        archived_orders(spark, data_dir), *dimensions, held_out_from
    )


def score_open_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for each pending or shipped live order.

    The model is trained on all archived deliveries. Use the scores to notify buyers or switch
    couriers in time.
    """
    live = live_orders(spark, data_dir)
    archived = archived_orders(spark, data_dir)
    dimensions = load_tables(spark, data_dir, "couriers", "users")
    return delivery.open_delivery_risks(live, archived, *dimensions)


def forecast_category_units(
    spark: SparkSession, data_dir: str, *, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Return forecast and actual daily demand per category over a two-week horizon.

    Used for inventory and staff planning. The forecast reflects recent demand and day-of-week
    seasonality, and is robust to a one-day sales spike.
    """
    products = load_table(spark, data_dir, "products")
    return demand.forecast_units(
        archived_orders(spark, data_dir), products, held_out_from
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date = HELD_OUT_FROM,
    min_baskets: int = recommendations.MIN_RULE_BASKETS,
    min_confidence: float = recommendations.MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend ten products per buyer, excluding those they have already purchased.

    Products co-purchased with the buyer's past purchases rank first, followed by the most popular.
    An association rule needs a support count of at least ``min_baskets`` and a confidence of at
    least ``min_confidence``.
    """
    archive = load_table(spark, data_dir, "archived_orders")
    training_orders = history.archived_orders(
        archive.filter(col("order_date") < held_out_from)
    )
    return recommendations.recommend(
        training_orders, min_baskets=min_baskets, min_confidence=min_confidence
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into four segments by order frequency, basket size and discounts.

    Uses k-means, with the three features scaled to equal weight. Segment numbers are arbitrary
    labels.
    """
    return segments.segment_buyers(archived_orders(spark, data_dir))


def score_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all live orders by how far amount, basket and discount deviate from the archive baseline.

    The top-ranked orders may indicate fraud or producer errors. ``main_reason`` names the most
    anomalous feature.
    """
    products = load_table(spark, data_dir, "products")
    baseline_orders = archived_orders(spark, data_dir)
    return anomalies.rank_anomalies(
        live_orders(spark, data_dir), baseline_orders, products
    )
