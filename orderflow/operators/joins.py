"""Join strategies for large dimension tables and skewed join keys.

Most reports aggregate by the key first and only need a plain join. These helpers are for
row-level lookups. A table is broadcast only after its size is checked.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderflow.functions.amounts import total
from orderflow.schemas import TEXT
from orderflow.session import materialize, shuffle_partitions

BROADCAST_SETTING = "spark.orderflow.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
# Milder skew is left to Spark's adaptive query execution.
HOT_KEY_INVERSE_SUPPORT = 500
# With fewer salt buckets, hash collisions would concentrate rows in too few partitions.
MIN_SALT_BUCKETS = 64

LookupJoin = Callable[..., DataFrame]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a flat ``table`` with few rows per key, by broadcasting or salting.

    Hot key detection scans ``rows``. If that is expensive to compute, pass a DataFrame with the
    same hot keys as ``skewed_like``; it only affects performance, never the result.
    """
    if _spark_would_broadcast(table):
        return rows.join(table, list(on), how)
    return choose_lookup_join(table)(rows, table, on, how, skewed_like)


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Like ``lookup_join``, but always salted, for wide or nested tables not worth a size check."""
    return _lookup(False, rows, table, on, how, skewed_like)


def choose_lookup_join(table: DataFrame) -> LookupJoin:
    """Measure ``table`` once and return a lookup join function for any table up to that size."""
    return partial(_lookup, _fits_broadcast_limit(table))


def prepare_repeated_join(
    rows: DataFrame, first_table: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner joins ``rows`` to any table the size of ``first_table``.

    The size check and hot key detection run once instead of on every iteration.
    """
    if _fits_broadcast_limit(first_table):
        return lambda table: rows.join(broadcast(table), list(on))
    hot_key_hashes = _find_hot_key_hashes(rows, on)
    return lambda table: _salted_join(rows, table, on, "inner", hot_key_hashes)


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique ``key`` doesn't occur in ``other``.

    Matching keys are found by shuffling only the key column. There are usually few enough to
    broadcast, so the wide rows are filtered without a shuffle.
    """
    excluded_keys = other.select(key)
    if not _spark_would_broadcast(excluded_keys):
        excluded_keys = materialize(
            excluded_keys.distinct().join(rows.select(key), key, "left_semi")
        )
        if _fits_broadcast_limit(excluded_keys):
            excluded_keys = broadcast(excluded_keys)
    return rows.join(excluded_keys, key, "left_anti")


def _lookup(
    is_small: bool,
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    if is_small:
        return rows.join(broadcast(table), list(on), how)
    hot_key_hashes = _find_hot_key_hashes(
        rows if skewed_like is None else skewed_like, on
    )
    return _salted_join(rows, table, on, how, hot_key_hashes)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    hot_key_hashes: list[int],
) -> DataFrame:
    """Shuffle join with salting to spread each hot key, including null, across all partitions.

    Only the table's rows for hot keys are replicated. The salt is a hash of the row, not a random
    number, so a retried task sends its rows to the same partitions.
    """
    num_salt_buckets = max(shuffle_partitions(rows.sparkSession), MIN_SALT_BUCKETS)
    buckets_per_key = when(
        xxhash64(*on).isin(hot_key_hashes), num_salt_buckets
    ).otherwise(1)
    # This name is longer than every existing column name, so it cannot collide.
    salt_col = max(rows.columns + table.columns, key=len) + "_salt"
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype
    ]
    salted_rows = rows.withColumn(
        salt_col, pmod(F.hash(*hashable_cols), buckets_per_key)
    )
    replicated_table = table.withColumn(
        salt_col, explode(sequence(lit(0), buckets_per_key - 1))
    )
    return salted_rows.join(replicated_table, [*on, salt_col], how).drop(salt_col)


def _find_hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Find the hashes of hot keys in one pass, using a fixed-size frequent-items sketch."""
    sketch = expr(
        f"approx_top_k(key, {HOT_KEY_INVERSE_SUPPORT}, {20 * HOT_KEY_INVERSE_SUPPORT})"
    )
    key_hashes = rows.select(xxhash64(*key).alias("key"))
    top_keys, row_count = key_hashes.agg(sketch, F.count("*")).first()
    return [
        key_hash
        for key_hash, count in top_keys
        if count * HOT_KEY_INVERSE_SUPPORT >= row_count
    ]


def _fits_broadcast_limit(table: DataFrame) -> bool:
    """Return whether the table fits the broadcast limit. Runs a Spark job to estimate its size."""
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    row_bytes = lit(8 * (len(table.columns) + 1))
    for field in table.schema:
        if field.dataType == TEXT:
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return table.agg(total(row_bytes)).first()[0] <= max_bytes


def _spark_would_broadcast(table: DataFrame) -> bool:
    """Return whether the table is known to be empty or its files fit the auto-broadcast threshold.

    This avoids a job to measure it. Other estimates without input files are ignored as unreliable.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes == 0 or (
        estimated_bytes <= threshold and bool(table.inputFiles())
    )
