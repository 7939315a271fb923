"""Base class for streaming views that maintain a result table."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderflow.operators.messages import message_facts
from orderflow.sources.store import Store, load_table
from orderflow.sources.table import KeyedTable, Table
from orderflow.sources.topics import StartingPosition, Topic
from orderflow.sources.versions import Mark
from orderflow.streaming.ingest import message_stream
from orderflow.streaming.runner import (
    EVERY_5_SECONDS,
    Trigger,
    start_stream,
    with_computed_batch,
)

# Idempotency mark for writes that apply only on a view's first start.
FIRST_START_MARK = Mark("first-start", 0)


class StreamView(ABC):
    """A materialized view of the order topic, kept in ``store`` and resumed from its checkpoint.

    Only the fields listed in ``facts`` are decoded from the messages. Dimensions come from
    ``data_dir`` (default: the store itself) and are reloaded for every batch. A view with a
    ``key`` upserts the rows that a batch changes; one without replaces or appends to its table.
    """

    name: ClassVar[str]
    facts: ClassVar[tuple[str, ...]]
    schema: ClassVar[StructType]
    key: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"
    default_start: ClassVar[StartingPosition] = "earliest"
    topic: Topic

    def __init__(self, store: Store, data_dir: str | None = None):
        self.store = store
        self.spark = store.spark
        self._data_dir = data_dir
        if self.key:
            self.table = KeyedTable(
                store.spark, store.path(self.name), self.schema, self.key
            )
        else:
            self.table = Table(store.spark, store.path(self.name), self.schema)

    def prepare(self) -> None:
        """Write the view's initial state using ``FIRST_START_MARK``. No-op by default."""

    @abstractmethod
    def transform(self, orders: DataFrame) -> DataFrame:
        """Apply the view's streaming transformation to the decoded orders."""

    @abstractmethod
    def write(self, batch: DataFrame, mark: Mark) -> None:
        """Apply one batch to the table, using the batch's mark for idempotency."""

    def follow(self, messages: DataFrame) -> DataFrame:
        """Transform raw messages into the stream whose batches are passed to ``write``."""
        return self.transform(message_facts(messages, self.facts))

    def start(
        self,
        topic: Topic,
        trigger: Trigger = EVERY_5_SECONDS,
        start: StartingPosition | None = None,
    ) -> StreamingQuery:
        """Start consuming ``topic`` from ``start``, or resume from an existing checkpoint."""
        self.topic = topic
        self.prepare()
        checkpoint = self.store.checkpoint(self.name)
        stream = self.follow(
            message_stream(topic, checkpoint, start or self.default_start)
        )
        write = with_computed_batch(self.write)
        return start_stream(stream, write, checkpoint, trigger, self.output_mode)

    def read(self) -> DataFrame:
        """Read the result as of the last completed batch."""
        return self.table.read()

    def load(self, name: str) -> DataFrame:
        """Load the current contents of the named table."""
        if self._data_dir is None:
            return self.store.read(name)
        return load_table(self.spark, self._data_dir, name)
