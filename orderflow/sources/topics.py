"""Order topics. Each yields ``msg_partition``, ``msg_offset``, ``msg_time`` and ``value``."""

from collections.abc import Collection, Mapping
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    spark_partition_id,
    url_decode,
)

from orderflow.functions.times import as_utc
from orderflow.schemas import LONG, MESSAGE
from orderflow.sources.folder import Folder, create_append_writer

StartingPosition = Literal["earliest", "latest"]
DEFAULT_TOPIC = "orders"
# Per-core batch size limits, so a restart during a backlog reprocesses only minutes of work.
BATCH_BYTES_PER_CORE = 256 * 2**20
BATCH_MESSAGES_PER_CORE = 2_000_000
# A Kafka partition with more messages than this in one batch is split across several tasks.
MESSAGES_PER_TASK = 250_000
# Checkpoint entry listing the existing files that were skipped by starting at ``latest``.
_SKIPPED_FILES = "skipped-files"


class Topic(Protocol):
    """A log of order messages."""

    name: str

    def stream(
        self, checkpoint: str, start: StartingPosition = "earliest"
    ) -> DataFrame:
        """Stream the messages, with each one's source file or partition in ``msg_source``.

        ``start`` only applies to a new checkpoint.
        """

    def horizon(
        self, checkpoint: str, batch: DataFrame, seen_sources: Collection[str]
    ) -> datetime | None:
        """Return a lower bound on the arrival time of messages pending after this batch, if any.

        ``seen_sources`` lists the sources that the stream with this checkpoint has consumed from.
        """

    def read(self) -> DataFrame:
        """Read the currently available messages as a batch."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` as a message without a key."""


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through unchanged."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def stream(
        self, checkpoint: str, start: StartingPosition = "earliest"
    ) -> DataFrame:
        """Stream the messages. The connector tracks its own offsets in the checkpoint."""
        cores = self.spark.sparkContext.defaultParallelism
        limits = {
            "maxOffsetsPerTrigger": cores * BATCH_MESSAGES_PER_CORE,
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
        }
        reader = self.spark.readStream.format("kafka").options(**limits | self._options)
        messages = from_kafka_records(
            reader.load(subscribe=self.name, startingOffsets=start)
        )
        return messages.withColumn("msg_source", col("msg_partition").cast("string"))

    def horizon(
        self, checkpoint: str, batch: DataFrame, seen_sources: Collection[str]
    ) -> datetime | None:
        """Return the latest message time of the slowest partition in the batch.

        A batch reads from every partition with a backlog, so a missing partition is idle.
        """
        partition_times = batch.groupBy("msg_partition").agg(
            F.max("msg_time").alias("clock")
        )
        return partition_times.agg(F.min("clock")).first()[0]

    def read(self) -> DataFrame:
        """Read all messages that the topic still retains."""
        reader = self.spark.read.format("kafka").option(
            "maxRecordsPerPartition", MESSAGES_PER_TASK
        )
        return from_kafka_records(
            reader.options(**self._options).load(subscribe=self.name)
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` with at-least-once delivery."""
        writer = messages.select("value").write.format("kafka").options(**self._options)
        writer.save(topic=self.name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to this library's message schema."""
    return records.select(
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        as_utc(col("timestamp")).alias("msg_time"),
        "value",
    )


class FolderTopic:
    """A topic backed by Parquet: either a folder that receives new files or a single file.

    ``options`` are passed to Spark's file source. If omitted, batch size scales with cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")
        self._folder = Folder(spark, path)
        batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
        self._options = dict(options or {"maxBytesPerTrigger": batch_bytes})
        self._extents: dict[str, list[Row]] = {}

    def stream(
        self, checkpoint: str, start: StartingPosition = "earliest"
    ) -> DataFrame:
        """Stream the messages. ``latest`` skips the files present at the first start."""
        self._folder.make()
        checkpoint_dir = Folder(self.spark, checkpoint)
        if not checkpoint_dir.has(_SKIPPED_FILES):
            skip_existing = start == "latest" and not checkpoint_dir.has("offsets")
            checkpoint_dir.create_text(
                _SKIPPED_FILES, "\n".join(self._folder.names() * skip_existing)
            )
        skipped_files = checkpoint_dir.read_text(_SKIPPED_FILES).splitlines()
        # The file source only accepts a single file if its path is a glob pattern.
        pattern = f"{self.path[:-1]}[{self.path[-1]}]"
        messages = (
            self.spark.readStream.schema(MESSAGE)
            .options(**self._options)
            .parquet(pattern)
        )
        return _with_file_name(messages).filter(~col("msg_source").isin(skipped_files))

    def horizon(
        self, checkpoint: str, batch: DataFrame, seen_sources: Collection[str]
    ) -> datetime | None:
        """Return the earliest arrival time in the files that are neither consumed nor skipped."""
        skipped_files = (
            Folder(self.spark, checkpoint).read_text(_SKIPPED_FILES).splitlines()
        )
        pending = self._extents_of(
            set(self._folder.names()).difference(seen_sources, skipped_files)
        )
        return min(
            (extent.earliest for extent in pending if extent.earliest), default=None
        )

    def read(self) -> DataFrame:
        """Read the currently available messages as a batch."""
        self._folder.make()
        return self.spark.read.schema(MESSAGE).parquet(self.path)

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and arrival time."""
        create_append_writer(messages.select(MESSAGE.names)).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append each row's ``value`` at the next offset of a partition. Single writer only."""
        extents = sorted(
            self._extents_of(self._folder.names()), key=lambda extent: extent.end
        )
        end_offsets = {extent.msg_partition: extent.end for extent in extents}
        first_offsets = lit(
            [end_offsets.get(p, 0) for p in range(max(end_offsets, default=0) + 1)]
        )
        first_offset = coalesce(get(first_offsets, spark_partition_id()), lit(0))
        # The lower 33 bits of this ID are the row number within the Spark partition.
        row_number = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        metadata_columns = {
            "msg_partition": spark_partition_id(),
            "msg_offset": first_offset.cast(LONG) + row_number,
            "msg_time": as_utc(current_timestamp()),
        }
        self.deliver(messages.withColumns(metadata_columns))

    def _extents_of(self, files: Collection[str]) -> list[Row]:
        """Return and cache the ``earliest`` arrival and ``end`` offset per file and partition."""
        new_files = sorted(set(files).difference(self._extents))
        if new_files:
            messages = _with_file_name(self.read()).filter(
                col("msg_source").isin(new_files)
            )
            extents_df = messages.groupBy("msg_source", "msg_partition").agg(
                F.min("msg_time").alias("earliest"),
                (F.max("msg_offset") + 1).alias("end"),
            )
            extents: dict[str, list[Row]] = {name: [] for name in new_files}
            for extent in extents_df.collect():
                extents[extent.msg_source].append(extent)
            self._extents |= extents
        return [extent for name in files for extent in self._extents[name]]


def _with_file_name(messages: DataFrame) -> DataFrame:
    # Spark returns the name URI-encoded. Escape "+" so url_decode doesn't turn it into a space.
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return messages.withColumn("msg_source", name)
