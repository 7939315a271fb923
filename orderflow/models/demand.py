"""Forecast daily demand per category as a recent level multiplied by weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    explode,
    least,
    lit,
    median,
    sequence,
    weekday,
    when,
)

from orderflow.functions.amounts import safe_divide
from orderflow.functions.nulls import not_null
from orderflow.operators.inventory import demand_lines
from orderflow.session import materialize

HALF_LIFE_DAYS = 10
# Cap daily units at this multiple of the median non-zero day to dampen promotional spikes.
MAX_DAY_FACTOR = 2.5


def forecast_units(
    orders: DataFrame, products: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Compute ``forecast_units`` from orders before ``start_date``, with ``actual_units`` to date.

    Weekday seasonality is pooled across categories, since per-category estimates are noisy. A
    category's level is the exponentially weighted mean of its daily history.
    """
    daily_units = _fill_missing_dates(
        _units_per_day(orders, products), start_date, horizon_days
    )
    in_history = (col("order_date") < start_date) & (
        col("order_date") >= col("first_sale")
    )

    # From here on there is one row per category and day.
    category_window = Window.partitionBy("category")
    median_units = median(when(col("units") > 0, col("units"))).over(category_window)
    history = daily_units.filter(in_history).withColumns(
        {
            "units": least("units", median_units * MAX_DAY_FACTOR),
            "weight": F.pow(
                0.5, date_diff(lit(start_date), "order_date") / HALF_LIFE_DAYS
            ),
        }
    )
    weekday_means = dict(history.groupBy(weekday("order_date")).avg("units").collect())
    fallback = (
        sum(weekday_means.values()) / len(weekday_means) if weekday_means else 0.0
    )
    seasonal = lit([weekday_means.get(day, fallback) for day in range(7)])[
        weekday("order_date")
    ]

    level = safe_divide(
        F.sum(col("weight") * col("units")), F.sum(col("weight") * seasonal)
    )
    levels = history.groupBy("category").agg(level.alias("level"))
    horizon = daily_units.filter(col("order_date") >= start_date).join(
        levels, "category"
    )
    return horizon.select(
        "category",
        "order_date",
        col("units").alias("actual_units"),
        (col("level") * seasonal).alias("forecast_units"),
    )


def _units_per_day(orders: DataFrame, products: DataFrame) -> DataFrame:
    return materialize(
        demand_lines(orders.filter(not_null("order_date")))
        .groupBy("order_date", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(products.filter(not_null("category")), "product_id")
        .groupBy("category", "order_date")
        .agg(F.sum("units").alias("units"))
    )


def _fill_missing_dates(
    daily_units: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Zero-fill missing dates from each category's first sale to the end of the horizon."""
    dates = sequence("first_sale", lit(start_date + timedelta(horizon_days - 1)))
    return (
        daily_units.groupBy("category")
        .agg(F.min("order_date").alias("first_sale"))
        .filter(col("first_sale") < start_date)
        .withColumn("order_date", explode(dates))
        .join(daily_units, ["category", "order_date"], "left")
        .fillna(0, "units")
    )
