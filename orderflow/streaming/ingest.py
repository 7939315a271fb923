"""Streaming ingestion from the order topic into the live table."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    sha2,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderflow.operators.messages import (
    ACCEPTED,
    decode_messages,
    validate_messages,
    with_doc_id,
)
from orderflow.schemas import DOCUMENT, INT, POSITION, WIRE_DOCUMENT, to_wire_schema
from orderflow.sources.collection import DocumentCollection
from orderflow.sources.folder import Folder
from orderflow.sources.table import Table
from orderflow.sources.topics import StartingPosition, Topic
from orderflow.sources.versions import Mark
from orderflow.streaming.runner import (
    IMMEDIATE,
    Trigger,
    start_stream,
    with_computed_batch,
    get_writer_id,
)

STORED_COLUMNS = ["doc_id", *DOCUMENT.names, *POSITION.names]
# Which messages an ingest writes to the live table: all, valid ("sound") or deduplicated.
IngestMode = Literal["all", "sound", "distinct"]


class DuplicateIngestError(RuntimeError):
    """Raised when a new checkpoint would re-ingest messages stored under an earlier one."""


def message_stream(
    topic: Topic, checkpoint: str, start: StartingPosition = "earliest"
) -> DataFrame:
    """Stream the topic's messages with a ``doc_id`` column added."""
    return with_doc_id(topic.stream(checkpoint, start), topic.name)


def get_ingest_mode(spark: SparkSession, checkpoint: str) -> IngestMode:
    """Return the strictest ingest mode that has been used with this checkpoint."""
    checkpoint_dir = Folder(spark, checkpoint)
    return next(
        (mode for mode in ("distinct", "sound") if checkpoint_dir.has(f"keeps-{mode}")),
        "all",
    )


def _prepare_ingest_stream(
    topic: Topic,
    live: Table | DocumentCollection,
    checkpoint: str,
    start: StartingPosition,
    mode: IngestMode,
) -> DataFrame:
    """Guard against duplicate ingestion, record the mode and return the ``message_stream``."""
    checkpoint_dir = Folder(live.spark, checkpoint)
    writer_prefix = f"ingest-{topic.name}"
    if isinstance(live, DocumentCollection):
        live.require_upserts()
    elif start == "earliest" and not checkpoint_dir.has("writer"):
        if any(
            writer.rpartition("-")[0] == writer_prefix
            for writer in live.version().steps
        ):
            raise DuplicateIngestError(
                f"{live.path} already has messages of {topic.name}, but {checkpoint} is new. "
                "Start at latest, and fetch what is missing with a backfill."
            )
    messages = message_stream(topic, checkpoint, start)
    get_writer_id(checkpoint_dir, writer_prefix)
    if not checkpoint_dir.has(f"keeps-{mode}"):
        checkpoint_dir.create_text(f"keeps-{mode}", "")
    return messages


def start_ingest(
    topic: Topic,
    live: Table | DocumentCollection,
    checkpoint: str,
    trigger: Trigger = IMMEDIATE,
    start: StartingPosition = "earliest",
    run_no: int | None = None,
) -> StreamingQuery:
    """Append one document per message exactly once, including malformed and duplicate messages.

    ``start="latest"`` skips the backlog on the first start only; restarts resume from the
    checkpoint. ``run_no`` is stored with each document to identify the run that ingested it.
    """
    messages = _prepare_ingest_stream(topic, live, checkpoint, start, "all")
    documents = decode_messages(messages, to_wire_schema(live.schema)).select(
        *STORED_COLUMNS, lit(run_no).cast(INT).alias("run_no")
    )
    return start_stream(documents, live.append, checkpoint, trigger)


def start_validating_ingest(
    topic: Topic,
    live: Table | DocumentCollection,
    quarantine: Table,
    checkpoint: str,
    trigger: Trigger = IMMEDIATE,
    start: StartingPosition = "earliest",
) -> StreamingQuery:
    """Append accepted documents to ``live`` and rejected messages, unchanged, to ``quarantine``.

    Both writes use the batch's mark, so after a failure between them only the second is retried.
    """
    is_accepted = col("outcome") == ACCEPTED

    @with_computed_batch
    def route_batch(batch: DataFrame, mark: Mark) -> None:
        live.append(batch.filter(is_accepted).select(STORED_COLUMNS), mark)
        quarantine.append(batch.filter(~is_accepted), mark)
        quarantine.combine_small_writes()

    messages = _prepare_ingest_stream(topic, live, checkpoint, start, "sound")
    validated_df = validate_messages(messages, to_wire_schema(live.schema))
    output_df = validated_df.withColumn("value", when(~is_accepted, col("value")))
    return start_stream(output_df, route_batch, checkpoint, trigger)


def value_digest() -> Column:
    """Return the SHA-256 hash of ``value``, used as the deduplication key."""
    return coalesce(unhex(sha2("value", 256)), lit(b"")).alias("digest")


def deduplicate_by_digest(messages: DataFrame) -> DataFrame:
    """Keep the earliest message per ``digest``. Spark drops local duplicates before the shuffle."""
    row_num = row_number().over(
        Window.partitionBy("digest").orderBy("msg_time", *POSITION.names)
    )
    return messages.withColumn("place", row_num).filter(col("place") == 1).drop("place")


def with_send_counts(messages: DataFrame) -> DataFrame:
    """Union the messages with a running ``sends`` count row for each ``digest`` in the batch.

    Requires update mode. The only state is a count per digest, partially aggregated before the
    shuffle, so large messages don't grow the state and heavily duplicated ones don't cause skew.
    """
    hashed_df = messages.select("*", value_digest())
    counts = hashed_df.groupBy("digest").agg(count("*").alias("sends"))
    return hashed_df.unionByName(counts, allowMissingColumns=True)


def filter_first_occurrences(batch: DataFrame) -> DataFrame:
    """Deduplicate a ``with_send_counts`` batch, dropping values seen in earlier batches."""
    is_new = (count("doc_id") == F.max("sends")).alias("is_new")
    new_digests = batch.groupBy("digest").agg(is_new).filter("is_new")
    messages = deduplicate_by_digest(batch.filter(col("sends").isNull()))
    return messages.join(new_digests, "digest", "left_semi").drop("digest", "sends")


def decode_documents_with_order_id(
    messages: DataFrame, schema: StructType = WIRE_DOCUMENT
) -> DataFrame:
    """Decode messages into documents, dropping those without an order ID."""
    documents = decode_messages(messages, schema)
    return documents.filter(col("order_info.order_id").isNotNull()).select(
        STORED_COLUMNS
    )


def start_deduplicating_ingest(
    topic: Topic,
    live: Table | DocumentCollection,
    checkpoint: str,
    trigger: Trigger = IMMEDIATE,
    start: StartingPosition = "earliest",
) -> StreamingQuery:
    """Append each distinct message with an order ID exactly once, beginning at ``start``."""

    @with_computed_batch
    def write_batch(batch: DataFrame, mark: Mark) -> None:
        live.append(
            decode_documents_with_order_id(
                filter_first_occurrences(batch), to_wire_schema(live.schema)
            ),
            mark,
        )

    stream = with_send_counts(
        _prepare_ingest_stream(topic, live, checkpoint, start, "distinct")
    )
    return start_stream(stream, write_batch, checkpoint, trigger, "update")
