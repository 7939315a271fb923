"""Memory management for Python workers, which outlive their tasks and share executor memory."""

from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

Kept = TypeVar("Kept")

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21

_WORKER_CACHE: dict[Hashable, Any] = {}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES`` for jobs run in this context.

    A task holds several off-heap copies of each batch: as vectors, serialized, and in Python.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, previous_limit)


def get_or_build_cached(build: Callable[..., Kept], *args: Hashable) -> Kept:
    """Return ``build(*args)``, cached across tasks until cleared or evicted by another entry."""
    key = (build, args)
    if key not in _WORKER_CACHE:
        clear_worker_cache()
        _WORKER_CACHE[key] = build(*args)
    return _WORKER_CACHE[key]


def clear_worker_cache() -> None:
    """Free anything cached by earlier tasks in this process."""
    if _WORKER_CACHE:
        _WORKER_CACHE.clear()
        release_unused()


def release_unused() -> None:
    """Release unused memory held by the Arrow and NumPy allocators back to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
