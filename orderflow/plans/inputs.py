"""Shared inputs for plans."""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.functions.times import time_literal
from orderflow.operators import history
from orderflow.operators.documents import order_facts
from orderflow.schemas import DATE, MESSAGE
from orderflow.session import create_scratch_folder
from orderflow.sources.folder import Folder
from orderflow.sources.store import Store, load_table, load_tables, snapshot_path
from orderflow.sources.topics import FolderTopic

# Defaults for plans that take a run date or a stream start or stop time.
RUN_DATE = date(2025, 4, 30)
FIRST_START = datetime(2025, 5, 2)
STOP_TIME = datetime(2025, 5, 4)


def live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all live orders, including flagged rows and resent duplicates."""
    return order_facts(load_table(spark, data_dir, "live_orders"))


def archived_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived orders, deduplicated to one row per document."""
    return history.archived_orders(load_table(spark, data_dir, "archived_orders"))


def load_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load live and archived orders, deduplicated to one row per document."""
    return history.all_orders(
        *load_tables(spark, data_dir, "live_orders", "archived_orders")
    )


def create_scratch_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a store in the shared scratch folder and copy the given tables into it."""
    store = Store(spark, create_scratch_folder(spark))
    for table_name in table_names:
        store.copy_table(data_dir, table_name)
    return store


def open_recorded_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the order topic snapshot as a streaming source without copying it."""
    topic_path = snapshot_path(spark, data_dir, "order_messages")
    if topic_path is None:
        raise FileNotFoundError(f"{data_dir} has no snapshot of order_messages")
    return FolderTopic(spark, topic_path)


class ReplayedTopic(FolderTopic):
    """An initially empty scratch topic that replays recorded messages in simulated time."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, create_scratch_folder(spark))
        self._waiting = load_table(spark, data_dir, "order_messages")

    def advance_to(self, cutoff_time: datetime) -> None:
        """Publish pending messages with an arrival time before ``cutoff_time``."""
        is_due = col("msg_time") < time_literal(cutoff_time)
        self.deliver(self._waiting.filter(is_due))
        self._waiting = self._waiting.filter(~is_due)

    def advance_to_end(self) -> None:
        """Publish all pending messages."""
        self.deliver(self._waiting)
        self._waiting = self._waiting.limit(0)

    def advance_by_days(self) -> Iterator[date]:
        """Publish pending messages one day at a time, yielding each date.

        The messages are partitioned by day only once, up front.
        """
        staging_dir = Folder(self.spark, f"{create_scratch_folder(self.spark)}/days")
        dated_messages = self._waiting.withColumn("day", col("msg_time").cast(DATE))
        dated_messages.write.partitionBy("day").parquet(staging_dir.path)
        self._waiting = self._waiting.limit(0)
        for partition in staging_dir.names():
            self.deliver(
                self.spark.read.schema(MESSAGE).parquet(
                    f"{staging_dir.path}/{partition}"
                )
            )
            yield date.fromisoformat(partition.removeprefix("day="))
