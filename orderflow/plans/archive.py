"""Dry runs of the archive jobs on copies of the tables, and archive audits."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, equal_null, lit

from orderflow.functions.amounts import total
from orderflow.functions.nulls import not_null
from orderflow.jobs import archiving, compaction
from orderflow.jobs.archiving import SIZE_LIMIT_MB, ArchivePolicy
from orderflow.jobs.daily_totals import DailyTotals
from orderflow.operators import audits, history, sales
from orderflow.operators.documents import is_flagged, order_date, order_facts
from orderflow.operators.joins import anti_join
from orderflow.operators.merge import with_merge_action
from orderflow.plans.inputs import (
    RUN_DATE,
    archived_orders,
    live_orders,
    create_scratch_store,
)
from orderflow.schemas import DATE, LONG
from orderflow.sources.store import load_table, load_tables


def archive_old_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    retention_days: int = 1,
) -> DataFrame:
    """Archive old orders, flagged or not, and return the live rows with their archive row counts.

    This keeps the live table small. An order is old if it is dated more than ``retention_days``
    before ``run_date``. If no orders are old and the table exceeds 5 MiB, all are archived.
    """
    store = create_scratch_store(spark, data_dir, "live_orders")
    policy = ArchivePolicy(retention_days, SIZE_LIMIT_MB, skip_flagged=False)
    archiving.run_archive(store, run_date, policy)
    return audits.with_archive_row_count(
        store.live.read(), store.archive.read()
    ).select(
        "doc_id", "order_date", "archived", "order_info.total_amount", "archive_rows"
    )


def archive_on_size_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    size_limit_mb: float = SIZE_LIMIT_MB,
) -> DataFrame:
    """Run the archive job with one-year retention to exercise the size limit; return its report.

    Size is measured on the rows serialized as compact JSON. ``reason`` is ``age`` if any order is
    past retention, ``size`` if the limit caused all orders to be archived, and ``none`` otherwise.
    """
    store = create_scratch_store(spark, data_dir, "live_orders")
    policy = ArchivePolicy(
        retention_days=365, size_limit_mb=size_limit_mb, skip_flagged=False
    )
    report = archiving.run_archive(store, run_date, policy)
    return store.archive.read().agg(
        lit(report.live_rows).cast(LONG).alias("live_rows"),
        lit(report.old_rows).cast(LONG).alias("old_rows"),
        lit(report.size_mb).alias("size_mb"),
        lit(report.reason).alias("reason"),
        count("*").alias("archived_rows"),
    )


def archive_resume_after_stop(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Interrupt a run after its archive write, resume it, and count each table's rows by date.

    The second run completes the work and the third is a no-op. ``archived_count`` is the number of
    flagged rows for the live table, distinct documents for the archive, and reported orders for
    the summaries.
    """
    store = create_scratch_store(
        spark, data_dir, "live_orders", "archived_orders", "archive_summaries"
    )
    policy = ArchivePolicy(search_whole_archive=True)
    archiving.ArchiveRun(store, run_date, policy).copy_to_archive()
    for _ in range(2):
        archiving.run_archive(store, run_date, policy)

    def count_by_date(
        table_name: str, df: DataFrame, date_col: Column, archived_count: Column
    ) -> DataFrame:
        grouped = df.groupBy(
            lit(table_name).alias("table_name"), date_col.alias("row_date")
        )
        return grouped.agg(
            count("*").alias("row_count"), archived_count.alias("archived_count")
        )

    live = store.live.read()
    archive = store.archive.read()
    summaries = store.summaries.read()
    return (
        count_by_date("live", live, order_date(), count_if(is_flagged()))
        .union(
            count_by_date(
                "archive", archive, col("order_date"), count_distinct("doc_id")
            )
        )
        .union(
            count_by_date(
                "summary", summaries, col("archive_date"), F.sum("total_orders")
            )
        )
    )


def archive_run_summary(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Append a run summary covering all old orders, and return the updated summaries table.

    The summaries keep archived orders in the dashboard totals. ``is_new`` marks the appended row;
    a run with no orders appends nothing.
    """
    store = create_scratch_store(spark, data_dir, "archive_summaries")
    live = load_table(spark, data_dir, "live_orders")
    old_orders = live.filter(ArchivePolicy().is_old(run_date))
    summary_id = uuid.uuid4().hex
    publish = archiving.stage_summary(store.summaries, old_orders, run_date, summary_id)
    publish()
    is_new = col("summary_id") == summary_id
    return store.summaries.read().withColumn("is_new", is_new).drop("summary_id")


def purge_archived_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete flagged rows from the live table, and return the rest with the deleted row count.

    Only rows whose flag is true are deleted. Unlike ``purge_without_loss``, this doesn't verify
    that they exist in the archive.
    """
    live = create_scratch_store(spark, data_dir, "live_orders").live
    deleted_count = archiving.purge_flagged(live)
    return live.read().select(
        "doc_id",
        "order_date",
        "archived",
        "order_info.order_id",
        "order_info.total_amount",
        lit(deleted_count).cast(LONG).alias("deleted_count"),
    )


def restore_archived_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2025, 3, 20),
    last: date = date(2025, 4, 1),
) -> DataFrame:
    """Restore a date range from the archive, and return the live rows with their merge actions.

    Useful for investigating purged orders. Restored rows are flagged, so they aren't archived or
    summarized again, and the next purge removes them.
    """
    live = create_scratch_store(spark, data_dir, "live_orders").live
    archive = load_table(spark, data_dir, "archived_orders")
    actions = archiving.restore_orders(live, archive, first, last)
    return with_merge_action(live.read(), actions, "doc_id").select(
        "doc_id", "order_date", "archived", "order_info.total_amount", "merge_action"
    )


def read_archive_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2025, 2, 10),
    last: date = date(2025, 2, 16),
) -> DataFrame:
    """Return daily sales metrics for a date range of the archive, using partition pruning.

    Only the partitions from ``first`` to ``last`` are listed and read, so the cost doesn't grow
    with the archive's history. Documents archived more than once are deduplicated.
    """
    archive = create_scratch_store(spark, data_dir, "archived_orders").archive
    return sales.daily_sales_metrics(
        history.archived_orders(archive.read_range(first, last))
    )


def read_archive_mixed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append archive files with an extra ``archived`` column, and aggregate across both schemas.

    Demonstrates schema evolution: writers can add a column without rewriting older files, where
    it reads as null.
    """
    archive = create_scratch_store(spark, data_dir, "archived_orders").archive
    archive.append(
        load_table(spark, data_dir, "live_orders").filter(not_null("archived"))
    )
    return (
        archive.read()
        .groupBy("order_date", "archived")
        .agg(
            count("*").alias("row_count"),
            count_distinct("doc_id").alias("doc_count"),
            total("order_info.total_amount").alias("total_value"),
        )
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive, and compare each partition's row count before and after.

    Hourly appends create small files, and reruns before a purge create duplicate rows. Rewritten
    partitions replace the originals only once verified to contain exactly the same documents.
    """
    archive = create_scratch_store(spark, data_dir, "archived_orders").archive
    before = compaction.compact_archive(archive)
    before = before.select(
        col("order_date").alias("day"), col("rows").alias("rows_before")
    )
    after = (
        order_facts(archive.read())
        .groupBy("order_date")
        .agg(
            count("*").alias("rows_after"),
            F.sum("line_count").alias("line_count"),
            total("total_amount").alias("total_value"),
        )
    )
    comparison = after.join(before, equal_null("order_date", "day"))
    return comparison.select("order_date", "rows_before", *after.columns[1:])


def merge_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily totals from the archive, then merge in live orders that aren't archived yet.

    Late-arriving orders update the totals for their order dates, and only those dates are written.
    ``added_orders`` is the number of orders added by the merge.
    """
    totals = DailyTotals(create_scratch_store(spark, data_dir))
    totals.merge(archived_orders(spark, data_dir))
    # In a legacy archive, a document's partition date may not match its order time.
    archive = load_table(spark, data_dir, "archived_orders")
    unarchived_orders = anti_join(live_orders(spark, data_dir), archive, "doc_id")
    totals.merge(
        unarchived_orders.withColumn("order_date", col("order_time").cast(DATE))
    )
    return totals.read()


def audit_archived_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live orders whose flag is inconsistent with the archive, for review before a purge.

    A purge would lose ``flagged_not_archived`` orders. ``archived_not_flagged`` indicates an
    interrupted run, and ``archived_repeatedly`` indicates a missed purge.
    """
    return audits.find_archive_flag_issues(
        *load_tables(spark, data_dir, "live_orders", "archived_orders")
    )


def audit_archive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summary totals with the archive's rows and distinct documents.

    The dashboard relies on the summaries. ``excess_orders`` is the amount by which each order
    count exceeds the distinct document count.
    """
    tables = load_tables(spark, data_dir, "archived_orders", "archive_summaries")
    return audits.reconcile_archive_summaries(*tables)


def live_size_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table's size per order date, and the size retained at each cutoff date.

    Useful for tuning the retention and size limit of the archive job, which measures size the same
    way. ``kept_count`` and ``kept_mb`` cover the cutoff date, all later dates and undated orders.
    """
    return audits.size_by_cutoff(load_table(spark, data_dir, "live_orders"))
