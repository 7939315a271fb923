"""Sharded storage for a tokenized corpus, with one wavelet matrix per compressed file.

``shards/`` holds one single-row, Zstandard-compressed Parquet file per shard, containing its
document ids, their end offsets and the bit planes. ``index/``, written last, holds each shard's
offset in the global token stream. Spark commits the files, so task retries leave no extra output.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from orderflow.llm.corpus import (
    Columns,
    arrow_schema,
    list_array,
    slices,
    ship_library,
    select_id_and_text,
)
from orderflow.llm.encoding import get_worker_encoder
from orderflow.llm.wavelet import WaveletMatrix
from orderflow.llm.words import binary_array
from orderflow.llm.workers import release_unused, small_batches
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordering import with_window_columns

SHARD_TOKENS = 2**21
_SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, doc_ends array<long>, planes binary"
_INDEX_SCHEMA = "shard long, n_tokens long, shard_start long"


@dataclass(frozen=True)
class Shard:
    """A shard at global offset ``start``. Document ``d`` spans its tokens ``bounds[d]:bounds[d+1]``."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix


class TokenShards:
    """Reader for a token stream written by ``write_token_shards``."""

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) per document."""

        def decode_documents(shard: Shard) -> Columns:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": binary_array(shard.tokens.decode().astype("<u4"), shard.bounds),
            }

        return self._map(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in a range, reading only overlapping shards."""

        def read_range(shard: Shard) -> Columns:
            positions = np.arange(
                *(np.array([start, end]) - shard.start).clip(0, shard.tokens.length)
            )
            return {
                "position": shard.start + positions,
                "token": shard.tokens.access(positions),
            }

        shard_start = col("shard_start")
        overlapping = self.index.filter(
            (shard_start < end) & (shard_start + col("n_tokens") > start)
        )
        first_shard, last_shard = overlapping.agg(
            F.min("shard"), F.max("shard")
        ).first()
        shards = self._shards.filter(col("shard").between(first_shard, last_shard))
        return self._map(read_range, "position long, token long", shards)

    def count(self, token: int) -> int:
        """Count the occurrences of a token using only rank queries."""
        counts = self._map(lambda shard: {"n": [shard.tokens.count(token)]}, "n long")
        return counts.agg(F.sum("n")).first()[0] or 0

    def occurrences(self, token: int) -> DataFrame:
        """Return each occurrence's global ``position``, ``doc_id`` and ``offset`` in that document."""

        def find_occurrences(shard: Shard) -> Columns:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }

        return self._map(find_occurrences, "position long, doc_id long, offset long")

    def _map(
        self,
        shard_fn: Callable[[Shard], Columns],
        schema: str,
        shards: DataFrame | None = None,
    ) -> DataFrame:
        ship_library(self.index.sparkSession)
        output_schema = arrow_schema(schema)

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    release_unused()
                    bounds = np.append(0, row["doc_ends"].values)
                    tokens = WaveletMatrix(
                        memoryview(row["planes"].as_buffer()), int(bounds[-1])
                    )
                    shard = Shard(
                        row["shard_start"].as_py(),
                        row["doc_ids"].values,
                        bounds,
                        tokens,
                    )
                    yield pa.RecordBatch.from_pydict(
                        dict(shard_fn(shard)), output_schema
                    )

        shard_offsets = self.index.select("shard", "shard_start")
        shards_with_offsets = lookup_join(
            self._shards if shards is None else shards, shard_offsets, ["shard"]
        )
        return shards_with_offsets.mapInArrow(map_shards, schema)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    word_by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each ``text``, append ``end_id``, and write the token ids sorted by ``doc_id``.

    ``path`` must be new. A shard is closed after the document that brings it to ``shard_tokens``.
    ``word_by_word`` enables the ``WordEncoder`` fast path. The tokenizer file is read on the
    driver and broadcast to the executors.

    Each row is a document, including duplicates. Null text produces only ``end_id``. Null ids sort
    last, and ties are broken by a hash of the text. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    output_schema = arrow_schema(_SHARD_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = get_worker_encoder(tokenizer_broadcast.value, word_by_word)
        release_unused()
        for batch in batches:
            for chunk in slices(batch):
                ids, bounds = encoder.encode(chunk["text"])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": list_array(ids, bounds)}
                )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(
            _batch_into_shards(encode_batches(batches), shard_tokens), first_shard_id
        ):
            release_unused()
            yield pa.RecordBatch.from_pydict(
                {"shard": [shard_id], **_serialize_shard(shard)}, output_schema
            )

    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"))
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_options = {
        "compression": "zstd",
        "maxRecordsPerFile": "1",
        "parquet.enable.dictionary": "false",
    }
    with small_batches(spark):
        sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
            **write_options
        ).parquet(f"{path}/shards")

    shard_sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "n_tokens")
    )
    cumulative_sizes = with_window_columns(
        shard_sizes, [], ["shard"], {"end": col("n_tokens")}
    )
    shard_start = (col("end") - col("n_tokens")).alias("shard_start")
    cumulative_sizes.select("shard", "n_tokens", shard_start).write.parquet(
        f"{path}/index"
    )
    return TokenShards(spark, path)


def _batch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Regroup encoded documents into shards."""
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        while batch.num_rows:
            doc_ends = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                np.searchsorted(doc_ends, remaining_tokens) + 1, batch.num_rows
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_tokens = remaining_tokens - doc_ends[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_shard(shard: pa.Table) -> Columns:
    chunks = [chunk.flatten().to_numpy() for chunk in shard["ids"].chunks]
    tokens = np.concatenate(chunks, dtype=np.min_scalar_type(max(map(np.max, chunks))))
    doc_lengths = pc.list_value_length(shard["ids"]).to_numpy()
    single_row_bounds = np.array([0, shard.num_rows])
    return {
        "n_tokens": [len(tokens)],
        "doc_ids": list_array(shard["doc_id"].combine_chunks(), single_row_bounds),
        "doc_ends": list_array(
            np.cumsum(doc_lengths, dtype=np.int64), single_row_bounds
        ),
        "planes": [WaveletMatrix.build(tokens).data],
    }
