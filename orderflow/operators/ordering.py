"""Running totals, ranks and exact quantiles within groups of any size.

A window function processes each group in one task, which fails for global rankings and hot keys
such as the guest user or a best seller. Here rows are range-partitioned about evenly, the window
runs within each range, and each group's carry-over from other ranges is added afterwards.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from orderflow.schemas import LONG
from orderflow.session import materialize, shuffle_partitions

# A group is small if this many of its size fit in a partition, keeping hash partitions balanced.
SMALL_GROUPS_PER_PARTITION = 50
# Fraction of rows sampled to estimate group sizes. It does not affect results.
SIZE_ESTIMATE_FRACTION = 0.01


def with_window_columns(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    mostly_small: bool = False,
) -> DataFrame:
    """Add window columns to ``df``. ``order`` must sort each ``group`` without ties.

    Each mapping is keyed by output column: ``running`` for cumulative sums including the current
    row, ``totals`` for group sums and ``previous`` for values lagged by one row. Summed
    expressions must not be null. Null group keys form a group; no keys mean one global group.

    Range partitioning shuffles each row twice. Set ``mostly_small`` if most rows belong to small
    groups: only large groups are then range-partitioned, and all other rows are shuffled once.
    """
    totals, previous = totals or {}, previous or {}
    if not mostly_small:
        return _window_by_range(df, group, order, running, totals, previous)
    small_group_rows, large_group_rows = _split_by_group_size(materialize(df), group)
    small_result = _window_by_group(
        small_group_rows, group, order, running, totals, previous
    )
    return small_result.unionByName(
        _window_by_range(large_group_rows, group, order, running, totals, previous)
    )


def _split_by_group_size(
    df: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of small groups and the rows of large groups."""
    group_key = struct(*group)
    group_sizes = (
        df.sample(SIZE_ESTIMATE_FRACTION, seed=0)
        .groupBy(group_key.alias("_group"))
        .count()
    )
    # The number of large groups is bounded regardless of the row count.
    max_large_groups = SMALL_GROUPS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    is_large = (
        col("count") * max_large_groups >= group_sizes.agg(F.sum("count")).scalar()
    )
    # Materialize so that both joins see the same groups.
    large_groups = broadcast(materialize(group_sizes.filter(is_large).select("_group")))
    join_condition = group_key == col("_group")
    return df.join(large_groups, join_condition, "left_anti"), df.join(
        large_groups, join_condition, "left_semi"
    )


def _window_by_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Implement ``with_window_columns`` with a plain window, for groups that fit in one task."""
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy(*order)
    running_frame = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.select(
        "*",
        *[
            F.sum(expr).over(running_frame).alias(name)
            for name, expr in running.items()
        ],
        *[F.sum(expr).over(group_window).alias(name) for name, expr in totals.items()],
        *[
            lag(expr).over(ordered_window).alias(name)
            for name, expr in previous.items()
        ],
    )


def _window_by_range(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Implement ``with_window_columns`` with range partitioning, for groups of any size."""
    # Range bounds come from a sample, so materialize the partitions before using them twice.
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn("_range", spark_partition_id())
    )
    segment_key = struct("_range", *group)
    segment_window = Window.partitionBy("_range", *group).orderBy(*order)
    running_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    window_cols = {}
    for frame, sum_exprs in ((running_frame, running), (full_frame, totals)):
        for name, expr in sum_exprs.items():
            window_cols[name] = F.sum(expr).over(frame) + coalesce(
                f"_carried.{name}", lit(0)
            )
    for name, expr in previous.items():
        boundary_lag = when(
            row_number().over(segment_window) == 1, col(f"_carried.{name}")
        )
        window_cols[name] = boundary_lag.otherwise(lag(expr).over(segment_window))

    # Only a range's first and last groups can span ranges, so this has at most two rows per range.
    carries = broadcast(
        _compute_range_carries(partitioned, group, order, running, totals, previous)
    )
    joined = partitioned.join(carries, segment_key == col("_piece"), "left")
    by_range = joined.repartitionById(shuffle_partitions(df.sparkSession), "_range")
    return by_range.withColumns(window_cols).select(*df.columns, *window_cols)


def _compute_range_carries(
    partitioned: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute the carry-over from other ranges for each segment of a group that spans ranges."""
    segments = partitioned.groupBy("_range", *group).agg(
        *[F.sum(expr).alias(name) for name, expr in {**running, **totals}.items()],
        *[max_by(expr, struct(*order)).alias(name) for name, expr in previous.items()],
    )
    group_window = Window.partitionBy(*group).orderBy("_range")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = struct(
        *[F.sum(name).over(preceding_frame).alias(name) for name in running],
        *[(F.sum(name).over(full_frame) - col(name)).alias(name) for name in totals],
        *[lag(name).over(group_window).alias(name) for name in previous],
    )
    carries = segments.select(
        struct("_range", *group).alias("_piece"),
        carry.alias("_carried"),
        count("*").over(full_frame).alias("_pieces"),
    )
    return carries.filter(col("_pieces") > 1).drop("_pieces")


def value_distribution(
    df: DataFrame, group: Sequence[str], value_col: str, few_values: bool = False
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct value, including null.

    ``copies`` counts the rows with that value, ``reached`` the non-null values up to and
    including it, and ``population`` all non-null values in the group. Set ``few_values`` to use a
    plain window when the cardinality doesn't grow with the row count.
    """
    non_null_count = when(col(value_col).isNotNull(), col("copies")).otherwise(0)
    histogram = df.groupBy(*group, value_col).agg(count("*").alias("copies"))
    if not few_values:
        return with_window_columns(
            histogram,
            group,
            [value_col],
            {"reached": non_null_count},
            {"population": non_null_count},
        )
    window = Window.partitionBy(*group)
    cumulative_count = F.sum(non_null_count).over(window.orderBy(value_col))
    population = F.sum(non_null_count).over(window)
    return histogram.withColumns(
        {"reached": cumulative_count, "population": population}
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Aggregate a ``value_distribution`` to its nearest-rank percentile at ``percent``."""
    return F.min(
        when(col("reached") * 100 >= col("population") * percent, col(value_col))
    )


def median_of(value_col: str) -> Column:
    """Aggregate a ``value_distribution`` to its median, averaging two middle values if needed."""
    upper_median = F.min(when(col("reached") * 2 > col("population"), col(value_col)))
    return (percentile_of(value_col, 50) + upper_median) / 2


def row_counter() -> Column:
    """Return an expression whose running total is the 1-based row number."""
    return lit(1).cast(LONG)
