"""Dry runs of the data retention, compaction and erasure jobs."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from orderflow.functions.amounts import total
from orderflow.jobs import erasure
from orderflow.jobs.archiving import ArchivePolicy, ArchiveRun, purge_flagged
from orderflow.jobs.compaction import compact_archive
from orderflow.operators.documents import order_facts
from orderflow.plans.inputs import (
    RUN_DATE,
    STOP_TIME,
    ReplayedTopic,
    create_scratch_store,
)
from orderflow.schemas import LONG, TABLES, TEXT
from orderflow.session import materialize
from orderflow.sources.folder import Folder
from orderflow.sources.store import ARCHIVE, LIVE, load_table
from orderflow.sources.table import Table
from orderflow.streaming.ingest import start_ingest
from orderflow.streaming.runner import AVAILABLE_NOW, run_until_done


def reclaim_purged_space(
    spark: SparkSession, data_dir: str, *, purge_time: datetime = STOP_TIME
) -> DataFrame:
    """Ingest, purge, then vacuum the live table twice, returning storage metrics for each vacuum.

    A purge is only a logical delete. The first vacuum retains superseded files for one day to
    protect active readers, so it frees no space. The second uses zero retention, leaving only the
    table's current rows on disk: ``stored_rows`` equals ``live_rows``.
    """
    store = create_scratch_store(spark, data_dir)
    topic = ReplayedTopic(spark, data_dir)
    live = store.live
    checkpoint = store.checkpoint("ingest")
    live.append(load_table(spark, data_dir, LIVE))
    topic.advance_to(purge_time)
    run_until_done(start_ingest(topic, live, checkpoint, AVAILABLE_NOW))
    purge_flagged(live)
    first_cleanup_metrics = _measure_cleanup(live, 1, timedelta(days=1))
    topic.advance_to_end()
    run_until_done(start_ingest(topic, live, checkpoint, AVAILABLE_NOW))
    return first_cleanup_metrics.union(_measure_cleanup(live, 2, timedelta(0)))


def _measure_cleanup(live: Table, number: int, age: timedelta) -> DataFrame:
    folder = Folder(live.spark, live.path)
    bytes_before = folder.size()
    live.reclaim(age)
    stored_rows = live.spark.read.schema(live.schema).parquet(
        live.path, recursiveFileLookup=True
    )
    metrics = live.read().agg(
        lit(number).alias("cleanup_no"),
        count("*").alias("live_rows"),
        total("order_info.total_amount").alias("total_value"),
        lit(stored_rows.count()).cast(LONG).alias("stored_rows"),
        lit(bytes_before).cast(LONG).alias("bytes_before"),
        lit(folder.size()).cast(LONG).alias("bytes_after"),
    )
    return materialize(metrics)


def keep_archive_plain_parquet(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Write, compact and append to the archive, returning an external reader's daily totals.

    External tools read the archive root as plain Parquet. After compaction they see each document
    exactly once, even after old live orders missing from the archive have been appended.
    """
    store = create_scratch_store(spark, data_dir, ARCHIVE, LIVE)

    def summarise_parquet(stage: str) -> DataFrame:
        documents = spark.read.schema(TABLES[ARCHIVE]).parquet(store.archive.path)
        orders_by_date = order_facts(documents).groupBy(
            lit(stage).alias("stage"), "order_date"
        )
        return materialize(
            orders_by_date.agg(
                count("*").alias("row_count"),
                count_distinct("doc_id").alias("doc_count"),
                F.sum("line_count").alias("line_count"),
                total("total_amount").alias("total_value"),
            )
        )

    stored_totals = summarise_parquet("stored")
    compact_archive(store.archive)
    compacted_totals = summarise_parquet("compacted")
    policy = ArchivePolicy(skip_flagged=False, search_whole_archive=True)
    ArchiveRun(store, run_date, policy).copy_to_archive()
    return stored_totals.union(compacted_totals).union(summarise_parquet("appended"))


def erase_dormant_users(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Erase older accounts with no orders since ``cutoff``; return user, live and archive rows.

    Personal data must be removed once it is no longer needed, without changing financial totals.
    The erased users' orders keep their rows and amounts; only ``user_id`` is cleared.
    """
    store = create_scratch_store(spark, data_dir, "users", LIVE, ARCHIVE)
    erasure.erase_dormant_users(store, cutoff)

    def select_output(table_name: str, df: DataFrame, key_col: str) -> DataFrame:
        id_cols = lit(table_name).alias("table_name"), col(key_col).cast(TEXT).alias(
            "row_id"
        )
        return df.select(
            *id_cols, col("count").alias("row_count"), "user_id", "total_amount"
        )

    single_row_count = lit(1).cast(LONG)
    users = store.read("users").withColumns(
        {"count": single_row_count, "total_amount": lit(None)}
    )
    live = order_facts(store.live.read()).withColumn("count", single_row_count)
    archived = (
        order_facts(store.archive.read())
        .groupBy("doc_id", "user_id", "total_amount")
        .count()
    )
    orders = select_output("live", live, "doc_id").union(
        select_output("archive", archived, "doc_id")
    )
    return orders.union(select_output("users", users, "user_id"))
