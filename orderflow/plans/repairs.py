"""Dry runs of the repair jobs, to preview their effects before running them on the store."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from orderflow.functions.amounts import total
from orderflow.jobs import archiving, repairs
from orderflow.operators import history
from orderflow.plans.inputs import (
    FIRST_START,
    RUN_DATE,
    ReplayedTopic,
    open_recorded_topic,
    create_scratch_store,
)
from orderflow.schemas import LONG, POSITION
from orderflow.streaming.ingest import start_ingest, start_validating_ingest
from orderflow.streaming.runner import AVAILABLE_NOW, run_until_done


def purge_without_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive flagged orders missing from the archive, then purge and count remaining documents.

    A regular purge assumes that flagged rows are already archived. The single result row shows
    that no data is lost: ``all_documents`` equals the number of distinct documents across the live
    table and the archive before the purge.
    """
    store = create_scratch_store(spark, data_dir, "live_orders", "archived_orders")
    recovered_count = repairs.archive_missing_flagged_rows(store)
    purged_count = archiving.purge_flagged(store.live)
    return history.all_orders_with_source(store.live.read(), store.archive.read()).agg(
        lit(recovered_count).cast(LONG).alias("rescued_count"),
        lit(purged_count).cast(LONG).alias("deleted_count"),
        count_if(col("held_in") != "archive").alias("live_documents"),
        count_if(col("held_in") != "live").alias("archive_documents"),
        count("*").alias("all_documents"),
    )


def rebuild_archive_summaries(
    spark: SparkSession, data_dir: str, *, today: date = RUN_DATE
) -> DataFrame:
    """Overwrite the archive summaries with recomputed totals per order date and return them.

    The dashboard reads archive totals only from the summaries, which drift with every retried or
    failed run. Use this when ``audit_archive_summaries`` reports an overcount. Flagged orders
    missing from the archive are archived first, so the totals include them.
    """
    store = create_scratch_store(
        spark, data_dir, "live_orders", "archived_orders", "archive_summaries"
    )
    repairs.rebuild_summaries(store, today)
    return store.summaries.read()


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with validation, then recover orders quarantined only for numbers sent as strings.

    Returns one row per originally quarantined message. ``outcome`` is either ``repaired``, with
    the order ID and amount populated, or the reason the message remains quarantined.
    """
    store = create_scratch_store(spark, data_dir)
    topic = open_recorded_topic(spark, data_dir)
    checkpoint = store.checkpoint("ingest")
    run_until_done(
        start_validating_ingest(
            topic, store.live, store.quarantine, checkpoint, AVAILABLE_NOW
        )
    )
    quarantined_ids = store.quarantine.read().select("doc_id")
    repairs.replay_quarantine(store)
    repaired = (
        store.live.read()
        .join(quarantined_ids, "doc_id", "left_semi")
        .withColumn("outcome", lit("repaired"))
        .select(
            *POSITION.names, "outcome", "order_info.order_id", "order_info.total_amount"
        )
    )
    unrepaired = store.quarantine.read().select(*POSITION.names, "outcome")
    return repaired.unionByName(unrepaired, allowMissingColumns=True)


def backfill_missed_messages(
    spark: SparkSession, data_dir: str, *, first_start: datetime = FIRST_START
) -> DataFrame:
    """Ingest from the latest offsets, then backfill the skipped messages.

    Recovers from a late initial start or a lost checkpoint. For each partition, ``streamed_count``
    and ``backfilled_count`` sum to its total message count.
    """
    store = create_scratch_store(spark, data_dir)
    topic = ReplayedTopic(spark, data_dir)
    checkpoint = store.checkpoint("ingest")
    for cutoff_time in (first_start, datetime.max):
        topic.advance_to(cutoff_time)
        run_until_done(
            start_ingest(
                topic, store.live, checkpoint, AVAILABLE_NOW, "latest", run_no=1
            )
        )
    repairs.backfill(topic, store, before=datetime.max)
    return (
        store.live.read()
        .groupBy("msg_partition")
        .agg(
            count("run_no").alias("streamed_count"),
            count_if(col("run_no").isNull()).alias("backfilled_count"),
            total("order_info.total_amount").alias("total_value"),
        )
    )
