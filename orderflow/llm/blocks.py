"""Shuffle word n-gram data between document blocks and hash-partitioned shards.

A corpus has about as many n-grams as words, too many to store one per row. Instead, documents are
partitioned into blocks of bounded size. Each block pre-aggregates its n-grams and sends one packed
request to each shard they hash to, and the shards return packed responses. Each n-gram therefore
costs a few bytes, and even the most frequent one is sent to its shard only once per block. As the
corpus grows, the number of blocks and shards increases while their size stays bounded.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from orderflow.llm.corpus import Columns, arrow_schema, ship_library
from orderflow.llm.words import binary_array, flatten_bytes, run_start_mask
from orderflow.llm.workers import clear_worker_cache
from orderflow.session import shuffle_partitions

BLOCK_BYTES = 2**22
# Bytes of input text whose n-grams fill one shard: about half a million words.
SHARD_BYTES = 3 * 2**20


@dataclass(frozen=True)
class Blocks:
    """Rows with ``doc_id``, ``text`` and ``block``, plus a shard count sized for the corpus.

    A row's block and its position in that block depend only on its content, so blocks are
    deterministic across passes and task retries.
    """

    rows: DataFrame
    shards: int

    @classmethod
    def deal(cls, texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Measure the corpus and hash-partition it into blocks of at most about ``block_bytes``."""
        spark = texts.sparkSession
        ship_library(spark)
        total_bytes = (
            texts.agg(F.sum(octet_length("text") + lit(8).cast("long"))).first()[0] or 0
        )
        num_partitions = shuffle_partitions(spark)
        num_blocks, num_shards = (
            num_partitions * (total_bytes // (num_partitions * target_bytes) + 1)
            for target_bytes in (block_bytes, SHARD_BYTES)
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
        return cls(texts.withColumn("block", block_id), num_shards)

    def map(self, func: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each block, sorted by ``doc_id``, and return the resulting columns."""
        output_schema = arrow_schema(schema)

        def process_block(block: pa.Table) -> pa.Table:
            clear_worker_cache()
            return pa.table(dict(func(_sort_block(block))), output_schema)

        return _group_round_robin(self.rows, "block").applyInArrow(
            process_block, schema
        )

    def map_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` the block's ``responses``, sorted by ``shard``."""
        output_schema = arrow_schema(schema)

        def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return pa.table(
                dict(func(_sort_block(block), block_responses.sort_by("shard"))),
                output_schema,
            )

        cogrouped = _group_round_robin(self.rows, "block").cogroup(
            _group_round_robin(responses, "block")
        )
        return cogrouped.applyInArrow(process_block, schema)


def process_shard_requests(
    requests: DataFrame, handler: Callable[[pa.Table], pa.Array]
) -> DataFrame:
    """Apply ``handler`` to each shard's requests.

    Returns ``block``, ``shard`` and a binary ``answer`` for each request.
    """

    def process_shard(shard_requests: pa.Table) -> pa.Table:
        return shard_requests.select(["block", "shard"]).append_column(
            "answer", handler(shard_requests)
        )

    return _group_round_robin(requests, "shard").applyInArrow(
        process_shard, "block int, shard int, answer binary"
    )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard id using its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


def pack_shard_requests(
    block: pa.Table, **payloads: tuple[np.ndarray, np.ndarray]
) -> Columns:
    """Pack a block's records into one request per destination shard.

    Each payload is a pair of parallel arrays: shard ids in ascending order, and their records.
    """
    target_shards = np.unique(
        np.concatenate(
            [shard_ids[run_start_mask(shard_ids)] for shard_ids, _ in payloads.values()]
        )
    )
    requests = {
        "block": np.full(len(target_shards), block["block"][0].as_py()),
        "shard": target_shards,
    }
    for name, (shard_ids, records) in payloads.items():
        requests[name] = binary_array(
            records,
            np.append(np.searchsorted(shard_ids, target_shards), len(shard_ids)),
        )
    return requests


def unpack_records(
    column: pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of records and the offsets delimiting each row."""
    data, byte_offsets = flatten_bytes(column)
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def _group_round_robin(df: DataFrame, id_column: str) -> GroupedData:
    """Group by ``id_column``, partitioning round-robin to avoid skew from hashing so few keys."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), id_column).groupBy(
        id_column
    )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
