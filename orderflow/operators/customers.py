"""Customer analytics: RFM scores, order intervals, cohort retention and revenue by segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    months_between,
    trunc,
    unix_date,
    when,
)

from orderflow.functions.amounts import cents, total
from orderflow.functions.nulls import not_null
from orderflow.functions.times import SECOND, month_label, whole_units_between
from orderflow.operators.ordering import (
    with_window_columns,
    row_counter,
    value_distribution,
)
from orderflow.schemas import DATE, INT
from orderflow.session import materialize

SCORE_LEVELS = 5


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score buyers 1 to 5 on recency, frequency and spend by the share of buyers below them.

    Ties get the same score, so each score's minimum value serves as its threshold. These fifteen
    thresholds come from the exact distributions, which avoids sorting the buyers.
    """
    buyers = materialize(
        orders.filter(not_null("user_id", "order_time"))
        .groupBy("user_id")
        .agg(
            F.max("order_time").cast(DATE).alias("last_order_date"),
            count("*").alias("order_count"),
            total(cents(col("total_amount"))).alias("spend_cents"),
        )
    )
    measures = {
        "recency_score": unix_date("last_order_date"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend_cents"),
    }
    values = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    score = expr(f"1 + {SCORE_LEVELS} * (reached - copies) DIV population")
    thresholds = (
        value_distribution(values, ["measure"], "value")
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value"))
    )
    scores = dict.fromkeys(measures, lit(1))
    for name, level, threshold in sorted(thresholds.collect()):
        scores[name] = when(measures[name] >= threshold, level).otherwise(scores[name])
    return buyers.withColumns(scores)


def order_gaps(orders: DataFrame) -> DataFrame:
    """Number each user's orders and compute the whole seconds since the previous order."""
    numbered = with_window_columns(
        orders.filter(not_null("user_id", "order_time")).select(
            "doc_id", "user_id", "order_time"
        ),
        group=["user_id"],
        order=["order_time", "doc_id"],
        running={"order_no": row_counter()},
        previous={"previous_doc_id": col("doc_id"), "previous_time": col("order_time")},
        mostly_small=True,
    )
    gap = whole_units_between(col("previous_time"), col("order_time"), SECOND)
    return numbered.select(
        "doc_id", "user_id", "order_no", "previous_doc_id", gap.alias("gap_seconds")
    )


def cohort_retention(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each signup cohort that orders in each month from signup onwards."""
    cohort = trunc("signup_date", "month").alias("cohort")
    user_cohorts = users.filter(not_null("signup_date")).select("user_id", cohort)
    cohort_sizes = user_cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    order_month = trunc(col("order_time").cast(DATE), "month")
    activity = (
        orders.filter(not_null("user_id", "order_time"))
        .groupBy("user_id", order_month.alias("month"))
        .count()
        .join(user_cohorts, "user_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_users"), F.sum("count").alias("order_count"))
    )
    return activity.join(cohort_sizes, "cohort").select(
        month_label(col("cohort")).alias("cohort_month"),
        months_between("month", "cohort").cast(INT).alias("months_since"),
        "cohort_size",
        "active_users",
        "order_count",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def revenue_by_location_and_age(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by location and ten-year age band.

    Unknown locations and ages are grouped under null.
    """
    user_totals = orders.groupBy("user_id").agg(
        count("*").alias("orders"), F.sum("total_amount").alias("spend")
    )
    age_band = when(col("age") >= 0, col("age") - col("age") % 10)
    return (
        user_totals.join(users, "user_id", "left")
        .groupBy("location", age_band.alias("age_band"))
        .agg(
            F.sum("orders").alias("order_count"),
            count("user_id").alias("buyer_count"),
            total("spend").alias("revenue"),
        )
        .withColumn("avg_order_value", col("revenue") / col("order_count"))
    )
