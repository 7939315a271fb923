"""Reconciliation checks across the live table, the archive and the archive summaries."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    expr,
    length,
    lit,
    struct,
    to_json,
    when,
)

from orderflow.functions.amounts import total
from orderflow.functions.nulls import not_null
from orderflow.operators.documents import is_flagged, order_date
from orderflow.schemas import STORED_ORDER


def size_by_date(live: DataFrame) -> DataFrame:
    """Return the document count, flagged count and compact JSON size in MiB per order date."""
    json_length = length(to_json(struct(*STORED_ORDER.names)))
    return live.groupBy(order_date().alias("order_date")).agg(
        count("*").alias("doc_count"),
        count_if(is_flagged()).alias("flagged_count"),
        (F.sum(json_length) / 2**20).alias("size_mb"),
    )


def size_by_cutoff(live: DataFrame) -> DataFrame:
    """Extend ``size_by_date`` with the count and size retained if all earlier dates are purged.

    Documents without an order date are always retained.
    """
    newest_first = Window.orderBy(desc_nulls_first("order_date"))
    return size_by_date(live).withColumns(
        {
            "kept_count": F.sum("doc_count").over(newest_first),
            "kept_mb": F.sum("size_mb").over(newest_first),
        }
    )


def with_archive_row_count(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Add ``archive_rows``, the number of times each live document appears in the archive."""
    archive_counts = archive.groupBy("doc_id").agg(count("*").alias("archive_rows"))
    return live.join(archive_counts, "doc_id", "left").fillna(0, "archive_rows")


def find_archive_flag_issues(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Find live documents whose flag contradicts the archive or that are duplicated in it."""
    archive_rows = col("archive_rows")
    finding = (
        when(is_flagged() & (archive_rows == 0), "flagged_not_archived")
        .when(is_flagged() & (archive_rows > 1), "archived_repeatedly")
        .when(~is_flagged() & (archive_rows > 0), "archived_not_flagged")
    )
    return (
        with_archive_row_count(live, archive)
        .select(
            "doc_id",
            finding.alias("finding"),
            "archive_rows",
            "order_info.total_amount",
        )
        .filter(not_null("finding"))
    )


def reconcile_archive_summaries(archive: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compare archive totals computed from its summaries, its rows and its distinct documents."""
    amount = col("total_amount")
    documents = archive.groupBy("doc_id", "order_info.total_amount").count()
    counts_by_basis = expr("stack(2, 'archive_rows', count, 'archive_documents', 1L)")
    actual = documents.select(
        counts_by_basis.alias("basis", "total_orders"), amount
    ).select(
        "basis",
        "total_orders",
        (amount * col("total_orders")).alias("total_value"),
        amount.alias("min_value"),
        amount.alias("max_value"),
    )
    reported = summaries.withColumn("basis", lit("summaries")).select(actual.columns)
    basis_names = lit(["summaries", "archive_rows", "archive_documents"])
    placeholder_rows = archive.sparkSession.range(1).select(
        explode(basis_names).alias("basis")
    )
    totals = (
        actual.unionByName(reported)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("basis")
        .agg(
            total("total_orders").alias("order_count"),
            total("total_value").alias("total_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    distinct_count = F.max(
        when(col("basis") == "archive_documents", col("order_count"))
    )
    all_rows = (
        Window.partitionBy()
    )  # Only three rows, so an unpartitioned window is safe.
    return totals.withColumn(
        "excess_orders", col("order_count") - distinct_count.over(all_rows)
    )


def closing_balance(live: DataFrame, summaries: DataFrame, run_date: date) -> DataFrame:
    """Return one row with the totals archived on ``run_date``, the live count and grand totals.

    Archiving with a purge moves live orders to the archive and must not change the grand totals.
    """
    live_amounts = live.select(
        lit(1).alias("total_orders"),
        col("order_info.total_amount").alias("total_value"),
    )
    is_run_date = col("archive_date") == run_date
    return summaries.unionByName(live_amounts, allowMissingColumns=True).agg(
        lit(run_date).alias("run_date"),
        total(when(is_run_date, col("total_orders"))).alias("archived_count"),
        total(when(is_run_date, col("total_value"))).alias("archived_value"),
        count_if(col("summary_id").isNull()).alias("live_count"),
        total("total_orders").alias("total_orders"),
        total("total_value").alias("total_revenue"),
    )
