"""Upserts by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from orderflow.operators.joins import anti_join


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target`` by unique ``key``, replacing matched rows entirely."""
    return anti_join(target, updates, key).unionByName(
        updates, allowMissingColumns=True
    )


def partial_upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Like ``upsert``, but columns missing from ``updates`` keep their existing values."""
    changes = updates.select(key, struct("*").alias("change"))
    has_change = col("change").isNotNull()
    update_cols = [
        name for name in updates.columns if name != key and name in target.columns
    ]
    merged_values = {
        c: when(has_change, col("change")[c]).otherwise(col(c)) for c in update_cols
    }
    return target.join(changes, key, "full").withColumns(merged_values).drop("change")


def merge_actions(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return each update's key and its ``merge_action``: ``updated`` or ``inserted``."""
    existing_keys = target.select(key, lit("updated").alias("merge_action"))
    return (
        updates.select(key)
        .join(existing_keys, key, "left")
        .fillna("inserted", "merge_action")
    )


def with_merge_action(merged: DataFrame, actions: DataFrame, key: str) -> DataFrame:
    """Label the rows of a merged table with their ``merge_actions``, defaulting to ``kept``."""
    return merged.join(actions, key, "left").fillna("kept", "merge_action")


def summarize_upsert_effects(
    target: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Preview an upsert's changes as a ``row_count`` per ``column_name`` and ``effect``."""
    existing_rows = target.select(key, struct("*").alias("old"))

    def classify_change(name: str) -> Column:
        old_value = col("old")[name]
        new_value = col(name)
        return (
            when(col("old").isNull(), "inserted")
            .when(old_value.eqNullSafe(new_value), "unchanged")
            .when(old_value.isNull(), "filled")
            .when(new_value.isNull(), "cleared")
            .otherwise("changed")
        )

    return (
        updates.join(existing_rows, key, "left")
        .select(
            [
                classify_change(name).alias(name)
                for name in updates.columns
                if name != key
            ]
        )
        .unpivot([], None, "column_name", "effect")
        .groupBy("column_name", "effect")
        .agg(count("*").alias("row_count"))
    )
