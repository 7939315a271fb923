"""Spark session setup and shared scratch storage."""

import re
import tempfile
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.folder import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each cycle reuses more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With an isolated class loader, a stream would recompile all its code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing each expression's call site takes longer than processing small micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The state needed to deduplicate resent orders is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs, leaving master and resources to ``spark-submit``.

    These settings do not affect results; the library works with any session.
    """
    builder = SparkSession.builder.appName("orderflow")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = Folder(spark, f"file://{tempfile.gettempdir()}").make_temporary()
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary directory under the shared directory, deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).make_temporary()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Apply ``func`` to a few items, one thread each, so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
