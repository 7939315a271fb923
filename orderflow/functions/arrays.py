"""Column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, coalesce, explode, lit, transform

from orderflow.schemas import LONG


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not re-evaluate it."""
    return explode(array(value))


def sum_of_counts(counts: Column | str) -> Column:
    """Sum the non-null integers in an array, returning null if there are none."""
    return aggregate(
        counts,
        lit(None).cast(LONG),
        lambda acc, count: coalesce(acc + count, acc, count.cast(LONG)),
    )
