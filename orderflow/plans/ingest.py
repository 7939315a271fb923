"""Dry runs of streaming ingestion against the recorded topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from orderflow.functions.amounts import total
from orderflow.operators.documents import select_main_fields
from orderflow.operators.messages import ACCEPTED
from orderflow.plans.inputs import (
    FIRST_START,
    STOP_TIME,
    ReplayedTopic,
    open_recorded_topic,
    create_scratch_store,
)
from orderflow.schemas import POSITION
from orderflow.streaming.ingest import (
    start_deduplicating_ingest,
    start_ingest,
    start_validating_ingest,
)
from orderflow.streaming.runner import (
    AVAILABLE_NOW,
    run_until_done,
    stopped_when_caught_up,
)


def ingest_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new live table and return one document per message.

    No messages are dropped: a field with the wrong type is stored as null, and an unparseable
    message as an all-null document. ``doc_id`` is derived from the message position, so it is
    deterministic across replays.
    """
    store = create_scratch_store(spark, data_dir)
    topic = open_recorded_topic(spark, data_dir)
    run_until_done(
        start_ingest(topic, store.live, store.checkpoint("ingest"), AVAILABLE_NOW)
    )
    return select_main_fields(store.live.read(), *POSITION.names, "doc_id")


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, *, stop_time: datetime = STOP_TIME
) -> DataFrame:
    """Ingest up to ``stop_time``, resume, then rerun with no new data; summarise each run's output.

    The offset ranges per run and partition show that resuming from the checkpoint neither skips
    nor duplicates messages.
    """
    store = create_scratch_store(spark, data_dir)
    topic = ReplayedTopic(spark, data_dir)

    def run_ingest(run_no: int) -> None:
        checkpoint = store.checkpoint("ingest")
        run_until_done(
            start_ingest(topic, store.live, checkpoint, AVAILABLE_NOW, run_no=run_no)
        )

    topic.advance_to(stop_time)
    run_ingest(1)
    topic.advance_to_end()
    run_ingest(2)
    run_ingest(3)
    return (
        store.live.read()
        .groupBy("run_no", "msg_partition")
        .agg(
            count("*").alias("doc_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            total("order_info.total_amount").alias("total_value"),
        )
    )


def ingest_from_latest_offsets(
    spark: SparkSession,
    data_dir: str,
    *,
    first_start: datetime = FIRST_START,
    stop_time: datetime = STOP_TIME,
    restart_time: datetime = datetime(2025, 5, 5),
) -> DataFrame:
    """Ingest from the latest offsets, stop and restart, skipping only the initial backlog.

    Simulates a new consumer subscribing to a topic without reading its history. Messages that
    arrive during downtime are still ingested, because the checkpoint overrides the starting
    offsets on restart.
    """
    store = create_scratch_store(spark, data_dir)
    topic = ReplayedTopic(spark, data_dir)
    for start_time, end_time in (
        (first_start, stop_time),
        (restart_time, datetime.max),
    ):
        topic.advance_to(start_time)
        query = start_ingest(
            topic, store.live, store.checkpoint("ingest"), start="latest"
        )
        with stopped_when_caught_up(query):
            topic.advance_to(end_time)
    fields = [
        f"order_info.{name}" for name in ("order_id", "order_time", "total_amount")
    ]
    return store.live.read().select(*POSITION.names, *fields)


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid messages, quarantine invalid ones, and return each message's outcome.

    The quarantine table retains the position and raw payload, so a faulty producer can be traced
    and its messages repaired. Order ID and amount are populated for accepted messages only.
    """
    store = create_scratch_store(spark, data_dir)
    topic = open_recorded_topic(spark, data_dir)
    checkpoint = store.checkpoint("ingest")
    run_until_done(
        start_validating_ingest(
            topic, store.live, store.quarantine, checkpoint, AVAILABLE_NOW
        )
    )
    accepted = store.live.read().select(
        *POSITION.names,
        lit(ACCEPTED).alias("outcome"),
        "order_info.order_id",
        "order_info.total_amount",
    )
    quarantined = store.quarantine.read().select(*POSITION.names, "outcome")
    return accepted.unionByName(quarantined, allowMissingColumns=True)


def stream_drop_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent orders during ingestion and return the stored documents.

    Duplicates have byte-identical payloads. The order ID alone isn't a safe deduplication key,
    because IDs reset when the producer restarts. Messages without an order ID are dropped.
    """
    store = create_scratch_store(spark, data_dir)
    topic = open_recorded_topic(spark, data_dir)
    run_until_done(
        start_deduplicating_ingest(
            topic, store.live, store.checkpoint("ingest"), AVAILABLE_NOW
        )
    )
    return select_main_fields(store.live.read())
