"""Test range-partitioned running totals and quantiles against a native window or sorted list."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, spark_partition_id, struct

from orderflow.operators import ordering
from orderflow.operators.customers import order_gaps
from orderflow.schemas import LONG, struct_type
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    make_df,
    make_order,
    make_orders_df,
    count_rows_per_shuffle,
    settings,
    values,
)

EVENT_SCHEMA = struct_type(owner=LONG, step=LONG, amount=LONG, note=LONG)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": "16"}
    ):
        yield


def skewed_events():
    """Generate events where about 50% share one owner and 20% have a null owner."""
    rng = random.Random(11)
    return [
        {
            "owner": rng.choices([1, None, rng.randint(2, 300)], [5, 2, 3])[0],
            "step": step,
            "amount": rng.randint(-9, 9),
            "note": rng.choice([None, rng.randint(0, 200)]),
        }
        for step in rng.sample(range(3_000), 3_000)
    ]


@pytest.mark.parametrize("group", [["owner"], []])
def test_window_columns_match_native_window_without_partition_skew(spark, group):
    events_df = make_df(spark, skewed_events(), EVENT_SCHEMA)
    amount = col("amount")
    running_totals = {"number": ordering.row_counter(), "so_far": amount}
    result_df = ordering.with_window_columns(
        events_df,
        group,
        ["step"],
        running_totals,
        {"all": amount},
        {"before": col("note")},
    )
    window = Window.partitionBy(*group).orderBy("step")
    expected_df = events_df.select(
        "*",
        row_number().over(window),
        F.sum(amount).over(window),
        F.sum(amount).over(Window.partitionBy(*group)),
        lag("note").over(window),
    )
    rows = values(result_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in rows] == values(expected_df)
    partition_ids = [row[-1] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 10


@pytest.mark.parametrize("group", [["owner"], []])
def test_small_group_optimization_preserves_results_and_splits_large_groups(
    spark, group
):
    events_df = make_df(spark, skewed_events(), EVENT_SCHEMA)
    amount = col("amount")
    running_totals = {"number": ordering.row_counter(), "so_far": amount}
    args = (
        events_df,
        group,
        ["step"],
        running_totals,
        {"all": amount},
        {"before": col("note")},
    )
    result_df = ordering.with_window_columns(*args, mostly_small=True)
    expected_df = ordering.with_window_columns(*args)
    rows = values(result_df.withColumn("task", spark_partition_id()))
    assert result_df.schema == expected_df.schema
    assert [row[:-1] for row in rows] == values(expected_df)
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 10


def test_order_gaps_reshuffles_only_hot_keys(spark):
    user_ids = [0] * 1_000 + [*range(1, 2_001)] * 2
    orders_df = make_orders_df(
        spark, [make_order(f"{n:04d}", user_id=user) for n, user in enumerate(user_ids)]
    )
    assert sum(
        count_rows_per_shuffle(spark, lambda: order_gaps(orders_df))
    ) < 1.3 * len(user_ids)


def test_order_gaps_keeps_duplicate_and_null_doc_ids_but_requires_user_and_time(spark):
    invalid = [
        make_order("c", user_id=None),
        make_order("d", None),
        make_order("e", ""),
        {"doc_id": "blank"},
    ]
    valid = [
        make_order(None),
        make_order("a"),
        make_order("a"),
        make_order("b", "2025-04-01T12:00:01.9"),
    ]
    assert values(order_gaps(make_orders_df(spark, valid + invalid))) == [
        (None, 1, 1, None, None),
        ("a", 1, 2, None, 0),
        ("a", 1, 3, "a", 0),
        ("b", 1, 4, "a", 1),
    ]
    assert values(order_gaps(make_orders_df(spark, invalid))) == []


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_are_exact(spark, few_values):
    notes_by_owner = {}
    for row in skewed_events():
        notes_by_owner.setdefault(row["owner"], []).extend(
            [] if row["note"] is None else [row["note"]]
        )
    expected = {
        owner: (
            (
                statistics.median(notes),
                sorted(notes)[math.ceil(len(notes) * 95 / 100) - 1],
            )
            if notes
            else (None, None)
        )
        for owner, notes in notes_by_owner.items()
    }
    events_df = make_df(spark, skewed_events(), EVENT_SCHEMA)
    quantiles_df = (
        ordering.value_distribution(events_df, ["owner"], "note", few_values)
        .groupBy("owner")
        .agg(struct(ordering.median_of("note"), ordering.percentile_of("note", 95)))
    )
    assert dict(quantiles_df.collect()) == expected
