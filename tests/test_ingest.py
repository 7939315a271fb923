"""Test exactly-once message ingestion. The malformed messages are synthetic test data."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import BinaryType, TimestampType

from orderflow.jobs import repairs
from orderflow.jobs.archiving import SIZE_LIMIT_MB, ArchivePolicy, run_archive
from orderflow.jobs.maintenance import run_maintenance_cycle
from orderflow.plans.quality import audit_topic_offsets
from orderflow.plans.repairs import repair_quarantined_messages
from orderflow.schemas import INT, LONG, MESSAGE, struct_type
from orderflow.sources.table import Table
from orderflow.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from orderflow.streaming import ingest
from orderflow.streaming.runner import (
    AVAILABLE_NOW,
    run_until_done,
    stopped_when_caught_up,
)
from tests.support import (
    publish_messages,
    crash_after,
    make_df,
    make_message,
    make_order,
    values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("cluster_like")

MIXED_MESSAGES = [
    make_message(0, make_order("")),
    make_message(1, b"not json"),
    make_message(2, b'{"order": {"order_id": "7", "total_amount": "1.5"}}'),
    make_message(3, b'{"order": {"order_id": "SKU-7"}}'),
]


def make_message_with_amount(offset, amount=None, time="2025-05-01T00:00:00"):
    """Build a message identifiable by its order amount, which defaults to the offset."""
    return make_message(
        offset, make_order("", time, float(offset if amount is None else amount))
    )


def read_live_amounts(store):
    return values(store.live.read(), "order_info.total_amount")


def drain(topic, store, **options):
    checkpoint = store.checkpoint("ingest")
    run_until_done(
        ingest.start_ingest(topic, store.live, checkpoint, AVAILABLE_NOW, **options)
    )


def run_validated_ingest(topic, store):
    sink_args = (store.live, store.quarantine, store.checkpoint("ingest"))
    run_until_done(ingest.start_validating_ingest(topic, *sink_args, AVAILABLE_NOW))


def run_deduplicated_ingest(topic, store):
    query = ingest.start_deduplicating_ingest(
        topic, store.live, store.checkpoint("ingest"), AVAILABLE_NOW
    )
    run_until_done(query)
    return query


@pytest.mark.parametrize("step", ["stage", "append"])
def test_batch_is_written_once_after_crash_before_commit(
    topic, store, monkeypatch, step
):
    publish_messages(topic, make_message_with_amount(0), make_message_with_amount(1))
    with crash_after(monkeypatch, Table, step):
        drain(topic, store)
    publish_messages(topic, make_message_with_amount(2))
    drain(topic, store)
    drain(topic, store)
    assert values(store.live.read(), "doc_id") == [
        "orders-0-0",
        "orders-0-1",
        "orders-0-2",
    ]


def test_start_latest_skips_backlog_only_on_first_run(topic, store):
    publish_messages(topic, make_message_with_amount(0))
    drain(topic, store, start="latest")
    publish_messages(topic, make_message_with_amount(1))
    drain(topic, store, start="latest")
    assert read_live_amounts(store) == [1.0]


def test_start_latest_on_empty_topic_ingests_subsequent_messages(topic, store):
    drain(topic, store, start="latest")
    publish_messages(topic, make_message_with_amount(0))
    drain(topic, store, start="latest")
    assert read_live_amounts(store) == [0.0]


def test_backfill_adds_only_missing_messages_before_cutoff(topic, store):
    publish_messages(
        topic,
        make_message_with_amount(10),
        make_message(11, make_order(""), arrival=datetime(2025, 5, 2)),
    )
    drain(topic, store, start="latest")
    publish_messages(topic, *MIXED_MESSAGES)
    run_validated_ingest(topic, store)
    run_archive(store, date(2025, 5, 1), ArchivePolicy(purge=True))
    for _ in range(2):
        repairs.backfill(topic, store, before=datetime(2025, 5, 2))
    assert values(store.live.read(), "msg_offset") == [10]


def test_recovers_from_crash_between_live_and_quarantine_writes(
    topic, store, monkeypatch
):
    publish_messages(topic, *MIXED_MESSAGES)
    with crash_after(monkeypatch, Table, "append"):
        run_validated_ingest(topic, store)
    run_validated_ingest(topic, store)
    assert values(store.live.read(), "msg_offset") == [0]
    assert values(store.quarantine.read(), "msg_offset", "outcome", "value") == [
        (1, "not_json_object", MIXED_MESSAGES[1]["value"]),
        (2, "wrong_type", MIXED_MESSAGES[2]["value"]),
        (3, "wrong_type", MIXED_MESSAGES[3]["value"]),
    ]

    with crash_after(monkeypatch, Table, "append"):
        repairs.replay_quarantine(store)
    repairs.replay_quarantine(store)
    assert read_live_amounts(store) == [1.5, 10.0]
    assert values(store.quarantine.read(), "msg_offset") == [1, 3]


def test_repair_report_includes_every_quarantined_message(spark, tmp_path):
    report_df = repair_quarantined_messages(
        spark, write_tables(tmp_path, order_messages=MIXED_MESSAGES)
    )
    assert values(report_df.drop("msg_partition")) == [
        (1, "not_json_object", None, None),
        (2, "repaired", 7, 1.5),
        (3, "wrong_type", None, None),
    ]


def test_deduplicates_after_batch_replay_and_restart(topic, store, monkeypatch):
    publish_messages(
        topic,
        make_message_with_amount(0, 5),
        make_message_with_amount(1, 5),
        make_message(2, b"{}"),
    )
    with crash_after(monkeypatch, Table, "append"):
        run_deduplicated_ingest(topic, store)
    run_deduplicated_ingest(topic, store)
    publish_messages(
        topic, make_message_with_amount(3, 5), make_message_with_amount(4, 6)
    )
    run_deduplicated_ingest(topic, store)
    assert read_live_amounts(store) == [5.0, 6.0]


def test_deduplication_keeps_one_state_row_per_distinct_message(topic, store):
    publish_messages(
        topic, *(make_message_with_amount(offset, offset % 2) for offset in range(50))
    )
    (state,) = run_deduplicated_ingest(topic, store).lastProgress.stateOperators
    assert state.numRowsTotal == 2


def test_backfill_after_deduplicating_ingest_skips_duplicates(topic, store):
    publish_messages(
        topic,
        make_message_with_amount(0, 5),
        make_message_with_amount(1, 5),
        make_message(2, b"{}"),
    )
    run_deduplicated_ingest(topic, store)
    publish_messages(
        topic,
        make_message_with_amount(3, 6),
        make_message_with_amount(4, 6),
        make_message_with_amount(5, 5),
    )
    for _ in range(2):
        repairs.backfill(topic, store, before=datetime.max)
    assert read_live_amounts(store) == [5.0, 6.0]


def test_backfill_after_validating_ingest_quarantines_invalid_messages(topic, store):
    publish_messages(topic, *MIXED_MESSAGES)
    sink_args = (store.live, store.quarantine, store.checkpoint("ingest"))
    run_until_done(
        ingest.start_validating_ingest(topic, *sink_args, AVAILABLE_NOW, "latest")
    )
    repairs.backfill(topic, store, before=datetime.max)
    assert values(store.live.read(), "msg_offset") == [0]
    assert values(store.quarantine.read(), "msg_offset") == [1, 2, 3]


def test_new_checkpoint_does_not_duplicate_documents(topic, store):
    publish_messages(topic, make_message_with_amount(0))
    drain(topic, store)
    publish_messages(topic, make_message_with_amount(1))
    with pytest.raises(ingest.DuplicateIngestError):
        ingest.start_ingest(topic, store.live, store.checkpoint("new"), AVAILABLE_NOW)
    run_until_done(
        ingest.start_ingest(
            topic, store.live, store.checkpoint("new"), AVAILABLE_NOW, "latest"
        )
    )
    repairs.backfill(topic, store, before=datetime.max)
    assert read_live_amounts(store) == [0.0, 1.0]


def test_maintenance_keeps_current_day_orders_live_above_size_limit(topic, store):
    large_order = make_order("", "2025-05-04T08:00:00")
    large_order["order_info"]["payment_type"] = "x" * int(SIZE_LIMIT_MB * 2**19)
    publish_messages(
        topic,
        *(make_message(offset, large_order) for offset in range(3)),
        make_message_with_amount(3)
    )
    for _ in range(2):
        run_maintenance_cycle(
            topic, store, date(2025, 5, 4), ArchivePolicy(purge=True), restart=None
        )
    assert values(store.live.read(), "msg_offset") == [0, 1, 2]


def test_maintenance_restarts_stream_and_can_be_retried(topic, store, monkeypatch):
    publish_messages(
        topic,
        make_message_with_amount(0),
        make_message_with_amount(1, time="2025-05-03T00:00:00"),
    )
    with crash_after(monkeypatch, Table, "switch_to"):
        run_maintenance_cycle(topic, store, date(2025, 5, 4))
    with stopped_when_caught_up(
        run_maintenance_cycle(topic, store, date(2025, 5, 4))
    ) as first_query:
        publish_messages(topic, make_message_with_amount(2))
        second_query = run_maintenance_cycle(
            topic, store, date(2025, 5, 5), running=first_query
        )
    with stopped_when_caught_up(second_query):
        publish_messages(topic, make_message_with_amount(3))
    expected_flags = [(0, True), (1, True), (2, True), (3, None)]
    assert values(store.live.read(), "msg_offset", "archived") == expected_flags
    assert values(store.summaries.read(), "total_orders") == [1, 2]
    assert store.archive.read().count() == 3


def test_converts_kafka_records_to_message_schema(spark):
    kafka_schema = struct_type(
        partition=INT, offset=LONG, timestamp=TimestampType(), value=BinaryType()
    )
    arrival_time = datetime(2025, 5, 1, 8, tzinfo=UTC)
    records = [{"partition": 2, "offset": 9, "timestamp": arrival_time, "value": b"{}"}]
    messages_df = from_kafka_records(make_df(spark, records, kafka_schema))
    assert messages_df.schema == MESSAGE
    assert values(messages_df) == [(2, 9, datetime(2025, 5, 1, 8), b"{}")]


def test_kafka_watermark_follows_slowest_active_partition(spark):
    hours_by_partition = {0: (1, 9), 1: (2, 4)}
    batch = [
        make_message(h, b"", datetime(2025, 5, 1, h), p)
        for p in hours_by_partition
        for h in hours_by_partition[p]
    ]
    watermark = KafkaTopic(spark, "unused").horizon(
        "", make_df(spark, batch, MESSAGE), {"0", "1", "2"}
    )
    assert watermark == datetime(2025, 5, 1, 4)


def test_published_messages_have_consecutive_offsets(spark, tmp_path):
    path = str(tmp_path / "order_messages.parquet")
    for num_partitions in (2, 3):
        FolderTopic(spark, path).publish(
            make_df(spark, MIXED_MESSAGES * 5, MESSAGE).repartition(num_partitions)
        )
    partition_offsets = values(
        FolderTopic(spark, path).read(), "msg_partition", "msg_offset"
    )
    assert len(set(partition_offsets)) == 10 * len(MIXED_MESSAGES)
    assert values(audit_topic_offsets(spark, str(tmp_path)), "missing_offsets") == [
        0,
        0,
        0,
    ]
