"""Helpers to start and await streaming queries with exactly-once batch writes."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderflow.sources.folder import Folder
from orderflow.sources.versions import Mark

Trigger = Mapping[str, str | bool]
BatchWriter = Callable[[DataFrame, Mark], None]

IMMEDIATE: Trigger = {"processingTime": "0 seconds"}
EVERY_5_SECONDS: Trigger = {"processingTime": "5 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}


def get_writer_id(checkpoint: Folder, prefix: str = "stream") -> str:
    """Get or create the writer ID used in marks. Like batch IDs, it is scoped to the checkpoint."""
    if not checkpoint.has("writer"):
        checkpoint.create_text("writer", f"{prefix}-{uuid.uuid4().hex}")
    return checkpoint.read_text("writer")


def start_stream(
    stream: DataFrame,
    write: BatchWriter,
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write`` per batch, with a mark that lets tables detect replays."""
    writer_id = get_writer_id(Folder(stream.sparkSession, checkpoint))
    return (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: write(batch, Mark(writer_id, batch_id))
        )
        .outputMode(mode)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def with_computed_batch(write: BatchWriter) -> BatchWriter:
    """Wrap ``write`` so that each batch is cached and fully materialized first.

    A stateful stream commits its state only when the whole batch is read, even on a replay that
    writes nothing. For other streams, caching avoids decoding the batch again for each action.
    """

    def materialize_and_write(batch: DataFrame, mark: Mark) -> None:
        batch.persist()
        try:
            batch.count()
            write(batch, mark)
        finally:
            batch.unpersist()

    return materialize_and_write


def run_until_done(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Block until the query terminates, or stop it on timeout. Query errors are propagated."""
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        query.stop()


@contextmanager
def stopped_when_caught_up(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the running query, then process all available data and stop it on exit."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()
