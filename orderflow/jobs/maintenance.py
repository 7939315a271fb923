"""The hourly maintenance cycle, run by a scheduler."""

from datetime import date

from pyspark.sql.streaming import StreamingQuery

from orderflow.jobs.archiving import ArchivePolicy, run_archive
from orderflow.sources.store import Store
from orderflow.sources.topics import Topic
from orderflow.streaming.ingest import start_ingest
from orderflow.streaming.runner import IMMEDIATE, AVAILABLE_NOW, Trigger, run_until_done


def run_maintenance_cycle(
    topic: Topic,
    store: Store,
    run_date: date,
    policy: ArchivePolicy = ArchivePolicy(),
    run_id: str | None = None,
    running: StreamingQuery | None = None,
    restart: Trigger | None = IMMEDIATE,
) -> StreamingQuery | None:
    """Stop the ``running`` ingest query, drain the backlog, archive, and restart ingestion.

    Returns the restarted query to pass to the next cycle, or ``None`` if ``restart`` is ``None``.
    After a failure, retry with the same ``run_id`` so that completed steps are skipped.
    """
    checkpoint = store.checkpoint("ingest")
    if running is not None:
        running.stop()
    run_until_done(start_ingest(topic, store.live, checkpoint, AVAILABLE_NOW))
    run_archive(store, run_date, policy, run_id)
    combine_small_writes(store)
    return start_ingest(topic, store.live, checkpoint, restart) if restart else None


def combine_small_writes(store: Store) -> None:
    """Compact small files in the live and summary tables. Safe to run during ingestion."""
    for table in (store.live, store.summaries):
        table.combine_small_writes()
