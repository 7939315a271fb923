"""Shared helpers for reading documents, applying Python functions to texts and sampling."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.llm.words import run_start_mask
from orderflow.llm.workers import clear_worker_cache
from orderflow.session import create_scratch_folder
from orderflow.sources.folder import Folder

# Texts are processed in slices small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 2**19
# Minimum size counted per row, which caps the number of rows in a slice.
ROW_BYTES = 2**10

Columns = Mapping[str, Any]

_LANE_ROWS = 32
_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), sanitized_text())


def quoted_columns(docs: DataFrame) -> list[Column]:
    """Return all columns in order, backtick-quoted to allow special characters in their names."""
    return [col("`" + name.replace("`", "``") + "`") for name in docs.columns]


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input that is so small that its file scan would leave cores idle."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        estimated_bytes > spark._jconf.filesMaxPartitionBytes()
        or len(rows.inputFiles()) >= parallelism
    ):
        return rows
    return rows.repartition(parallelism)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files("orderflow"), "orderflow")
    folder = Folder(spark, create_scratch_folder(spark))
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.create_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.absolute_path()}/{archive_name}")
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith((".py", ".sql")):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into non-empty slices of about ``slice_bytes`` of text."""
    sizes = np.maximum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(), ROW_BYTES
    )
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // slice_bytes)
    )
    for start, length in zip(starts, np.diff(starts, append=len(sizes))):
        yield batch.slice(start, length)


def map_texts(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each Arrow slice of ``rows``, which must have a ``text`` column."""
    ship_library(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clear_worker_cache()
        for batch in batches:
            for batch_slice in slices(batch):
                yield pa.RecordBatch.from_pydict(
                    dict(compute(batch_slice)), output_schema
                )

    return rows.mapInArrow(process_batches, schema)


def list_array(
    values: Sequence | np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def fetch_training_sample(
    rows: DataFrame, max_rows: int, max_bytes: int, labels: DataFrame | None = None
) -> pa.RecordBatch:
    """Collect a deterministic, deduplicated sample of the rows with a ``label`` and a ``text``.

    The label is a column of ``rows`` or is joined from ``labels`` on ``doc_id``. Labels are sampled
    round-robin up to ``max_rows`` rows or ``max_bytes`` of text, so rare labels are included in
    full. Texts are never truncated; those larger than 1% of ``max_bytes`` are skipped. Only hashes
    are joined and ranked; the texts are fetched after the sample has been selected.
    """
    content_columns = [name for name in rows.columns if name not in ("doc_id", "label")]
    hashed = rows.withColumns(
        {"draw": xxhash64(*content_columns), "bytes": octet_length("text")}
    )
    hashed = hashed.filter(col("bytes").between(1, max_bytes // 100))
    labelled = hashed if labels is None else hashed.join(labels, "doc_id")
    candidates = labelled.select("label", "draw", "bytes").dropna().distinct()

    # Rank each label within hash buckets, each capped at twice its share of the sample. The rank
    # limit is small enough for Spark to apply before the shuffle, so the task that then ranks a
    # whole label receives at most about ``2 * max_rows`` hashes, however large the label is.
    bucket = pmod("draw", lit(2 * max_rows // _LANE_ROWS + 1))
    bucket_rank = row_number().over(Window.partitionBy("label", bucket).orderBy("draw"))
    top_per_bucket = candidates.withColumn("place", bucket_rank).filter(
        col("place") <= _LANE_ROWS
    )
    label_rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    interleaved = top_per_bucket.withColumn("turn", label_rank).orderBy(
        "turn", "draw", "label"
    )
    sampled_hashes = interleaved.limit(max_rows).toArrow()
    within_budget = sampled_hashes.filter(
        np.cumsum(sampled_hashes["bytes"].to_numpy()) <= max_bytes
    )

    sample_keys = broadcast(
        rows.sparkSession.createDataFrame(within_budget.select(["draw", "label"]))
    )
    collected = (
        hashed.select("draw", *content_columns)
        .join(sample_keys, "draw")
        .distinct()
        .toArrow()
    )
    sample = collected.sort_by([("draw", "ascending"), ("label", "ascending")])
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("label", *content_columns)}
    )
