"""Repair jobs for audit findings and quarantined messages."""

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit

from orderflow.functions.amounts import amount_aggregates
from orderflow.functions.times import time_literal
from orderflow.operators import history
from orderflow.operators.documents import is_flagged, order_date
from orderflow.operators.joins import lookup_join, anti_join
from orderflow.operators.messages import (
    ACCEPTED,
    WRONG_TYPE,
    decode_messages,
    validate_messages,
    unquote_numbers,
    with_doc_id,
)
from orderflow.schemas import to_wire_schema
from orderflow.session import materialize
from orderflow.sources.store import Store
from orderflow.sources.topics import Topic
from orderflow.streaming.ingest import (
    IngestMode,
    deduplicate_by_digest,
    get_ingest_mode,
    decode_documents_with_order_id,
    value_digest,
)

log = logging.getLogger(__name__)


def archive_missing_flagged_rows(store: Store) -> int:
    """Archive flagged live rows missing from the archive, so that a purge doesn't lose them.

    Returns the number of rows archived. The full archive is searched only for documents not found
    in their own date partition.
    """
    flagged_orders = (
        store.live.read().filter(is_flagged()).withColumn("order_date", order_date())
    )
    dates = [day for (day,) in flagged_orders.select("order_date").distinct().collect()]
    missing_orders = materialize(
        anti_join(flagged_orders, store.archive.read(dates), "doc_id")
    )
    if not missing_orders.isEmpty():
        missing_orders = materialize(
            anti_join(missing_orders, store.archive.read(), "doc_id")
        )
    missing_count = missing_orders.count()
    if missing_count:
        store.archive.append(missing_orders.drop("archived"))
        log.warning(
            "%d flagged orders were missing from %s", missing_count, store.archive.path
        )
    return missing_count


def flag_archived(store: Store) -> None:
    """Flag live rows that are already in the archive, such as those left by an interrupted run."""
    version = store.live.version()
    unflagged_orders = store.live.read(version).filter(~is_flagged())
    archived_ids = unflagged_orders.select("doc_id").join(
        store.archive.read(), "doc_id", "left_semi"
    )
    flag_updates = materialize(archived_ids.withColumn("is_held", lit(True)))
    if not flag_updates.isEmpty():
        partial_version = store.live.part_holding(
            flag_updates.select("doc_id"), version
        )
        joined = lookup_join(
            store.live.read(partial_version), flag_updates, ["doc_id"], "left"
        )
        store.live.replace(
            joined.withColumn("archived", coalesce("is_held", "archived")),
            of=partial_version,
        )


def rebuild_summaries(store: Store, today: date) -> None:
    """Rebuild the summaries from the archive, with one row per order date, dated ``today``.

    Retried runs and orders archived twice inflate the summaries, and failed runs are missing from
    them. The archive and flags are reconciled first, so every document is counted exactly once:
    in a summary or as an unflagged live row. Safe to rerun after an interruption.
    """
    archive_missing_flagged_rows(store)
    flag_archived(store)
    daily_summaries = (
        history.archived_orders(store.archive.read())
        .groupBy(concat_ws("-", lit("rebuilt"), "order_date").alias("summary_id"))
        .agg(count("*").alias("total_orders"), *amount_aggregates("total_amount"))
    )
    store.summaries.replace(daily_summaries.withColumn("archive_date", lit(today)))


def replay_quarantine(
    store: Store, repair: Callable[[Column], Column] = unquote_numbers
) -> int:
    """Move messages with type errors to the live table if they pass validation after ``repair``.

    Returns the number of messages moved. The rest stay quarantined with their original bytes. If
    interrupted between the two writes, the next run only removes the moved messages from the
    quarantine.
    """
    version = store.quarantine.version()
    quarantined = store.quarantine.read(version)
    candidates = quarantined.filter(col("outcome") == WRONG_TYPE).withColumn(
        "value", repair(col("value"))
    )
    validated = validate_messages(candidates, to_wire_schema(store.live.schema))
    accepted = validated.filter(col("outcome") == ACCEPTED)
    repaired = materialize(accepted.drop("value"))
    repaired_count = repaired.count()
    if repaired_count:
        store.live.append(anti_join(repaired, store.live.read(), "doc_id"))
        store.quarantine.replace(anti_join(quarantined, repaired, "doc_id"), of=version)
    log.info("Repaired %d messages from %s", repaired_count, store.quarantine.path)
    return repaired_count


def backfill(
    topic: Topic, store: Store, before: datetime, mode: IngestMode | None = None
) -> None:
    """Ingest messages older than ``before`` that are not already live, archived or quarantined.

    Messages are validated or deduplicated according to ``mode``, which defaults to the store's
    ingest mode. The ingest query may keep running, but must already be past that arrival time.
    """
    mode = mode or get_ingest_mode(store.spark, store.checkpoint("ingest"))
    messages = with_doc_id(topic.read(), topic.name)
    id_dfs = (
        table.read().select("doc_id")
        for table in (store.live, store.archive, store.quarantine)
    )
    existing_ids = reduce(DataFrame.union, id_dfs)
    earlier_messages = messages.filter(col("msg_time") < time_literal(before))
    missing_messages = anti_join(earlier_messages, existing_ids, "doc_id")
    wire_schema = to_wire_schema(store.live.schema)
    if mode == "distinct":
        existing_digests = messages.select("doc_id", value_digest()).join(
            existing_ids, "doc_id", "left_semi"
        )
        deduplicated = deduplicate_by_digest(
            missing_messages.select("*", value_digest())
        )
        store.live.append(
            decode_documents_with_order_id(
                anti_join(deduplicated, existing_digests, "digest"), wire_schema
            )
        )
    elif mode == "sound":
        validated = materialize(validate_messages(missing_messages, wire_schema))
        store.live.append(validated.filter(col("outcome") == ACCEPTED))
        store.quarantine.append(validated.filter(col("outcome") != ACCEPTED))
    else:
        store.live.append(decode_messages(missing_messages, wire_schema))
