"""Buyer segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from orderflow.functions.amounts import valid_discount_or
from orderflow.functions.nulls import not_null
from orderflow.session import materialize

# K-means can converge to a poor local optimum, so retry with other seeds until the clusters
# leave at most this fraction of the total variance unexplained.
TARGET_SILHOUETTE = 0.45
SEEDS = range(5)
# A standard deviation this small is floating-point noise in a constant feature.
MIN_STDDEV = 1e-12


def build_buyer_profiles(orders: DataFrame) -> DataFrame:
    """Compute each buyer's order count, mean line count and mean valid discount."""
    return (
        orders.filter(not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            avg("line_count").alias("avg_lines"),
            coalesce(avg(valid_discount_or(otherwise=None)), lit(0.0)).alias(
                "avg_discount"
            ),
        )
    )


def segment_buyers(orders: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each buyer profile a 0-based ``segment`` by frequency, basket size and discount."""
    profiles = materialize(build_buyer_profiles(orders))
    features = [log1p("order_count"), log1p("avg_lines"), col("avg_discount")]
    scaled_features = _standardize_features(profiles, features)
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))

    points = profiles.withColumn("features", array_to_vector(array(*scaled_features)))
    total_sum_of_squares = len(scaled_features) * profiles.count()
    models = []
    for seed in SEEDS:
        models.append(
            KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
                points
            )
        )
        if models[-1].summary.trainingCost <= TARGET_SILHOUETTE * total_sum_of_squares:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones."""
    moments = df.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments, strict=True)
        if stddev and stddev > MIN_STDDEV
    ]
