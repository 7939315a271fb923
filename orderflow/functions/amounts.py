"""Column expressions for sums, ratios and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    format_number,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from orderflow.schemas import LONG


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 on null input or division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents for exact sums. Non-finite amounts become null."""
    return F.round(amount * 100).try_cast(LONG)


def money_text(amount: Column | str) -> Column:
    """Format an amount as currency for the dashboard, e.g. ``$1,234.56``."""
    return concat(lit("$"), format_number(amount, 2))


def amount_aggregates(amount: Column | str) -> list[Column]:
    """Return the sum, average, min and max of the non-null amounts, each null if there are none."""
    return [
        F.sum(amount).alias("total_value"),
        avg(amount).alias("avg_value"),
        F.min(amount).alias("min_value"),
        F.max(amount).alias("max_value"),
    ]


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a non-null ``value`` to the range from ``lower`` to ``upper``."""
    return least(greatest(value, lit(lower)), lit(upper))


def valid_discount_or(otherwise: float | None = 0.0) -> Column:
    """Return the order's ``discount`` if it is between 0 and 1 inclusive, else ``otherwise``."""
    return when(col("discount").between(0, 1), col("discount")).otherwise(otherwise)
