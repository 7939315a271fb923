"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null.

    Unlike ``dropna``, this predicate is pushed down to the Parquet scan and keeps NaN values.
    """
    return reduce(and_, [col(name).isNotNull() for name in columns])
