"""Archive, purge and dashboard jobs for orders and summaries stored in a document database."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, equal_null, lit

from orderflow.functions.amounts import amount_aggregates
from orderflow.jobs.archiving import (
    ArchivePolicy,
    ArchiveReport,
    select_rows_to_archive,
)
from orderflow.jobs.dashboard import refresh_dashboard
from orderflow.operators.documents import is_flagged, order_date
from orderflow.operators.joins import anti_join
from orderflow.schemas import TEXT
from orderflow.session import materialize
from orderflow.sources.archive import Archive
from orderflow.sources.collection import DocumentCollection
from orderflow.sources.store import LIVE
from orderflow.sources.table import Table

SUMMARIES = "archive_summaries"


@dataclass(frozen=True)
class CollectionReport:
    """The archive run's report and the number of documents deleted by the purge."""

    archived: ArchiveReport
    deleted: int


def maintain_collections(
    database: DocumentCollection,
    archive: Archive,
    panels: Table,
    run_date: date,
    policy: ArchivePolicy = ArchivePolicy(),
    on_stage: Callable[[str], None] = lambda stage: None,
) -> CollectionReport:
    """Archive old orders, purge flagged orders, and refresh the dashboard panels.

    ``on_stage`` is called with ``archived`` and ``purged`` as each stage completes. Safe to rerun
    after an interruption.
    """
    archive_report = archive_collection(database, archive, run_date, policy)
    on_stage("archived")
    deleted_count = database.delete_flagged()
    on_stage("purged")
    refresh_dashboard(database.read, panels)
    return CollectionReport(archive_report, deleted_count)


def archive_collection(
    database: DocumentCollection,
    archive: Archive,
    run_date: date,
    policy: ArchivePolicy = ArchivePolicy(),
) -> ArchiveReport:
    """Copy the selected orders to the archive, summarise them, then flag them in the collection.

    Database writes are not atomic, so each order stores its summary id in ``counted_in`` until it
    is flagged. This lets the next run complete an interrupted one without double counting. Does
    nothing if no orders are selected.
    """
    if policy.purge:
        raise ValueError(
            "A run on a collection only flags orders; the purge is a step of its own"
        )
    database.require_upserts()
    orders = materialize(database.read(LIVE, counted_in=TEXT))
    selection = select_rows_to_archive(orders.drop("counted_in"), run_date, policy)
    if not selection.report.archived_rows:
        return selection.report

    summary_id = coalesce("counted_in", lit(uuid.uuid4().hex))
    selected_orders = orders.filter(selection.condition).withColumns(
        {"order_date": order_date(), "counted_in": summary_id}
    )
    archived_orders = archive.read(
        None if policy.search_whole_archive else selection.dates
    )
    archive.append(
        anti_join(selected_orders.drop("archived"), archived_orders, "doc_id")
    )

    database.upsert(LIVE, selected_orders.select("doc_id", "counted_in"))
    summaries = selected_orders.groupBy(col("counted_in").alias("summary_id")).agg(
        count("*").alias("total_orders"),
        *amount_aggregates("order_info.total_amount"),
        lit(run_date).alias("archive_date"),
    )
    new_summaries = summaries.join(database.read(SUMMARIES), "summary_id", "left_anti")
    database.upsert(SUMMARIES, materialize(new_summaries))
    database.upsert(LIVE, _get_flag_updates(orders, selection.condition, policy))
    return selection.report


def _get_flag_updates(
    orders: DataFrame, is_selected: Column, policy: ArchivePolicy
) -> DataFrame:
    """Return the end-of-run field values for the documents that need updating."""
    archived_flag = is_selected | is_flagged() if policy.skip_flagged else is_selected
    updates = {
        "order_date": order_date(),
        "archived": archived_flag,
        "counted_in": lit(None).cast(TEXT),
    }
    is_up_to_date = equal_null("order_date", order_date()) & equal_null(
        "archived", archived_flag
    )
    return (
        orders.filter(is_selected | ~is_up_to_date)
        .withColumns(updates)
        .select("doc_id", *updates)
    )
