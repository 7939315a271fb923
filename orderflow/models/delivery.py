"""Predict delivery duration and lateness at order time.

Both models are linear over hashed features, so their size doesn't grow with the number of
couriers or locations, and unseen values contribute nothing. They are standard Spark ML pipelines,
which one job can fit and save and another can load.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, percentile, rint

from orderflow.functions.amounts import clamp
from orderflow.functions.nulls import not_null
from orderflow.functions.times import HOUR, seconds_between
from orderflow.operators.delivery import filter_delivered, filter_undelivered
from orderflow.operators.joins import lookup_join
from orderflow.schemas import DOUBLE, TEXT
from orderflow.session import materialize

NUM_HASHED_FEATURES = 2**14
# The hours model is meant to produce the expected time, so only the lateness model may use it.
HOURS_FEATURES = ("courier", "region", "location", "rating_offset", "basket_size")
LATENESS_FEATURES = (*HOURS_FEATURES, "promise_offset")
TYPICAL_RATING = 4
TYPICAL_PROMISE_DAYS = 1.5
HOURS_PER_YEAR = 365 * 24
# L2 regularization strength, relative to the loss summed over all examples. Features aren't
# standardized, since that would leave couriers or locations with few deliveries unregularized.
SHRINKAGE = 2.0
FIT_PARAMS = {"standardization": False, "maxIter": 20, "tol": 1e-4}


def delivery_features(
    orders: DataFrame, couriers: DataFrame, users: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the features available at order time, keeping ``doc_id`` and ``extra_columns``."""
    promised_days = coalesce(
        _hours_since_order("expected_time") / 24, lit(TYPICAL_PROMISE_DAYS)
    )
    rating = coalesce("rating", lit(TYPICAL_RATING))
    features = orders.select(
        "doc_id",
        "courier_id",
        "user_id",
        *extra_columns,
        col("courier_id").cast(TEXT).alias("courier"),
        log1p("line_count").alias("basket_size"),
        (clamp(promised_days, 0, 7) - TYPICAL_PROMISE_DAYS).alias("promise_offset"),
    )
    features = lookup_join(
        features,
        couriers.select("courier_id", "region", "rating"),
        ["courier_id"],
        "left",
    )
    features = lookup_join(
        features, users.select("user_id", "location"), ["user_id"], "left"
    )
    features = features.withColumn(
        "rating_offset", clamp(rating, 1, 5) - TYPICAL_RATING
    )
    return features.drop("user_id", "rating").fillna(
        "", ["courier", "region", "location"]
    )


def lateness_examples(
    orders: DataFrame, couriers: DataFrame, users: DataFrame
) -> DataFrame:
    """Return features, ``order_date`` and the ``is_late`` label for dated, delivered orders."""
    is_late = col("actual_time") > col("expected_time")
    return _build_examples(
        orders.withColumn("is_late", is_late), couriers, users, "is_late"
    )


def hours_examples(
    orders: DataFrame, couriers: DataFrame, users: DataFrame
) -> DataFrame:
    """Return features, ``order_date`` and ``actual_hours`` for dated, delivered orders."""
    hours = _hours_since_order("actual_time")
    return _build_examples(
        orders.withColumn("actual_hours", hours), couriers, users, "actual_hours"
    )


def fit_lateness(examples: DataFrame) -> PipelineModel | None:
    """Fit a classifier on ``lateness_examples``, or return ``None`` if there are none."""
    count = examples.count()
    if not count:
        return None
    estimator = LogisticRegression(regParam=SHRINKAGE / count, **FIT_PARAMS)
    return _fit_pipeline(
        estimator, examples, LATENESS_FEATURES, col("is_late").cast(DOUBLE)
    )


def fit_hours(examples: DataFrame) -> PipelineModel | None:
    """Fit a regression model on ``hours_examples``, or return ``None`` if there are none."""
    # Whole hours within a year have low enough cardinality for exact, order-independent percentiles.
    hours = clamp(rint("actual_hours"), -HOURS_PER_YEAR, HOURS_PER_YEAR)
    count, label_bounds = examples.agg(
        F.count("*"), percentile(hours, [0.01, 0.99])
    ).first()
    if not count:
        return None
    # Spark divides the penalty by the label's standard deviation, about a fifth of its range.
    label_stddev = (label_bounds[1] - label_bounds[0]) / 5
    estimator = LinearRegression(
        regParam=SHRINKAGE * label_stddev / count, solver="l-bfgs", **FIT_PARAMS
    )
    # Clamp the labels so that a few misdated orders don't skew the fit.
    return _fit_pipeline(
        estimator, examples, HOURS_FEATURES, clamp(col("actual_hours"), *label_bounds)
    )


def score_lateness(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``late_probability``, defaulting to 0.5 if there is no model."""
    if model is None:
        return features.withColumn("late_probability", lit(0.5))
    probability = vector_to_array("probability")[1]
    return model.transform(features).withColumn("late_probability", probability)


def score_hours(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``predicted_hours``, defaulting to the typical promised time if there is no model."""
    if model is None:
        return features.withColumn("predicted_hours", lit(24 * TYPICAL_PROMISE_DAYS))
    return model.transform(features).withColumnRenamed("prediction", "predicted_hours")


def backtest_lateness(
    orders: DataFrame, couriers: DataFrame, users: DataFrame, first_scored: date
) -> DataFrame:
    """Train on orders before ``first_scored`` and compute ``late_probability`` for the rest."""
    train_df, test_df = _split_by_date(
        lateness_examples(orders, couriers, users), first_scored
    )
    scored = score_lateness(fit_lateness(train_df), test_df)
    return scored.select("doc_id", "is_late", "late_probability")


def backtest_hours(
    orders: DataFrame, couriers: DataFrame, users: DataFrame, first_scored: date
) -> DataFrame:
    """Train on orders before ``first_scored`` and compute ``predicted_hours`` for the rest."""
    train_df, test_df = _split_by_date(
        hours_examples(orders, couriers, users), first_scored
    )
    scored = score_hours(fit_hours(train_df), test_df)
    return scored.select("doc_id", "actual_hours", "predicted_hours")


def open_delivery_risks(
    orders: DataFrame, past_orders: DataFrame, couriers: DataFrame, users: DataFrame
) -> DataFrame:
    """Train on ``past_orders`` and return the ``late_probability`` of each undelivered order."""
    model = fit_lateness(lateness_examples(past_orders, couriers, users))
    features = delivery_features(
        filter_undelivered(orders), couriers, users, "status", "expected_time"
    )
    scored = score_lateness(model, features)
    return scored.select(
        "doc_id", "status", "courier_id", "expected_time", "late_probability"
    )


def _hours_since_order(time_column: str) -> Column:
    return seconds_between(col("order_time"), col(time_column)) / HOUR


def _build_examples(
    orders: DataFrame, couriers: DataFrame, users: DataFrame, label: str
) -> DataFrame:
    labelled_orders = filter_delivered(orders).filter(not_null("order_date", label))
    return materialize(
        delivery_features(labelled_orders, couriers, users, "order_date", label)
    )


def _split_by_date(
    examples: DataFrame, first_scored: date
) -> tuple[DataFrame, DataFrame]:
    is_train = col("order_date") < first_scored
    return examples.filter(is_train), examples.filter(~is_train)


def _fit_pipeline(
    estimator: Estimator, examples: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(examples.withColumn("label", label))
