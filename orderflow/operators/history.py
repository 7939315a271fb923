"""Deduplicated views of live and archived orders, with one row per document.

Each view takes a single shuffle by ``doc_id``. Duplicates are reduced map-side, so even a
document that was archived a million times causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, when

from orderflow.operators.documents import order_facts


def deduplicate_documents(
    df: DataFrame, order_by: Column | str = "doc_id", within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row by ``order_by`` for each combination of ``doc_id`` and ``within``.

    Filtering on rank keeps rows intact, whereas ``dropDuplicates`` would aggregate every column.
    """
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", *within).orderBy(order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def archived_orders(archive: DataFrame) -> DataFrame:
    """Return archived orders without the exact duplicates caused by repeated archiving."""
    return deduplicate_documents(order_facts(archive))


def all_orders(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Merge live and archived orders, preferring the live row."""
    return merge_live_and_archive(order_facts(live), order_facts(archive))


def merge_live_and_archive(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the live row for each ``doc_id``, falling back to an archived row."""
    return deduplicate_documents(
        _union_live_and_archive(live, archive), desc("is_live")
    ).drop("is_live")


def all_orders_with_source(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Return ``all_orders`` with a ``held_in`` column: ``live``, ``archive`` or ``both``."""
    combined = _union_live_and_archive(order_facts(live), order_facts(archive))
    value_cols = [
        name for name in combined.columns if name not in ("doc_id", "is_live")
    ]
    source = (
        when(F.min("is_live"), "live")
        .when(F.max("is_live"), "both")
        .otherwise("archive")
    )
    return combined.groupBy("doc_id").agg(
        source.alias("held_in"),
        *[max_by(name, "is_live").alias(name) for name in value_cols]
    )


def _union_live_and_archive(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Union both inputs with an ``is_live`` flag, filling missing columns with null."""
    flagged_archive = archive.withColumn("is_live", lit(False))
    return live.withColumn("is_live", lit(True)).unionByName(
        flagged_archive, allowMissingColumns=True
    )
