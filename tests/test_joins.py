"""Test that skew-aware joins match standard joins and broadcast only small tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat, spark_partition_id, when

from orderflow.operators import joins
from tests.support import CLUSTER_LIKE_SETTINGS, settings, values

NUM_ROWS = 9_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the join keys are 1 and a third are null.

    Some of the remaining keys have no match in the dimension table.
    """
    remainder = col("id") % 3
    return spark.range(NUM_ROWS).withColumn(
        "key", when(remainder == 0, 1).when(remainder == 1, col("id"))
    )


@pytest.fixture
def dimension(spark):
    return spark.range(6_000).select(col("id").alias("key"), F.hex("id").alias("name"))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_matches_standard_join_without_skew(
    spark, facts, dimension, how
):
    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": "12"}
    ):
        joined_df = joins.lookup_join(facts, dimension, ["key"], how)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert values(joined_df) == values(facts.join(dimension, "key", how))
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_incorrect_skew_hint_does_not_affect_results(
    spark, cluster_like, facts, dimension
):
    unrelated_df = spark.range(10).toDF("key")
    joined_df = joins.lookup_join(
        facts, dimension, ["key"], "left", skewed_like=unrelated_df
    )
    assert values(joined_df) == values(facts.join(dimension, "key", "left"))


def test_broadcast_depends_on_measured_size(spark, facts, dimension):
    large_dimension_df = dimension.withColumn("name", repeat("name", 100))
    with settings(spark, CLUSTER_LIKE_SETTINGS | {joins.BROADCAST_SETTING: "500000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.lookup_join(facts, dimension, ["key"])
        )
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(facts, large_dimension_df, ["key"])
        )


@pytest.mark.parametrize("limit", ["-1", "500000"])
def test_anti_join_returns_unmatched_rows(spark, facts, limit):
    with settings(spark, CLUSTER_LIKE_SETTINGS | {joins.BROADCAST_SETTING: limit}):
        unmatched_df = joins.anti_join(spark.range(8).toDF("key"), facts, "key")
        assert values(unmatched_df, "key") == [0, 2, 3, 5, 6]


def test_anti_join_is_skipped_for_unwritten_table(facts, store, monkeypatch):
    monkeypatch.delattr(joins, "materialize")
    documents_df = facts.select(F.hex("id").alias("doc_id"))
    assert "Join" not in get_physical_plan(
        joins.anti_join(documents_df, store.live.read(), "doc_id")
    )
