"""A distributed count-min sketch, sharded so that it scales with the corpus.

Each block of documents builds a sparse local sketch. Each shard sums its range of cells across all
blocks and sends every block the totals for the cells that block populated. The merged sketch is
never collected or broadcast, and its error is independent of corpus size.

Counts are reported as levels, defined as their bit length: 1 for a count of one, 2 for two or
three, 3 for four to seven, and so on. Levels never underestimate, so level 1 guarantees uniqueness.
See Cormode and Muthukrishnan, "An Improved Data Stream Summary" (2005).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.blocks import (
    Blocks,
    process_shard_requests,
    pack_shard_requests,
    assign_shards,
    unpack_records,
)
from orderflow.llm.corpus import Columns
from orderflow.llm.words import binary_array, counts_to_offsets, mix, run_start_mask

# Non-zero cell indices are delta-encoded in 16 bits. This sentinel marks a cell whose delta is too
# large or whose count exceeds one; such cells are stored in a separate overflow list.
_OVERFLOW_MARKER = 0xFFFF
_OVERFLOW_CELL_DTYPE = np.dtype([("gap", "<u4"), ("count", "<u4")])


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with ``depth`` rows of ``width`` counters in each of ``shards`` hash ranges."""

    shards: int
    depth: int
    width: int

    def count(
        self, blocks: Blocks, get_hashes: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Sketch each block's hashes, merge the sketches and return the per-block responses."""
        sketches = blocks.map(
            lambda block: self._sketch(block, get_hashes(block)),
            "block int, shard int, gaps binary, listed binary",
        )
        return process_shard_requests(sketches, self._merge)

    def levels(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode a block's shard responses into the corpus-wide level of each hash it counted."""
        cells = self._cells(hashes)
        order = np.argsort(cells)
        cell_levels, _ = unpack_records(responses["answer"], np.uint8)
        levels = np.empty(len(cells), np.uint8)
        levels[order] = cell_levels[np.cumsum(run_start_mask(cells[order])) - 1]
        return levels.reshape(self.depth, len(hashes)).min(axis=0)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.arange(self.depth)[:, None]
        columns = (mix(hashes + rows.astype(np.uint64)) % np.uint64(self.width)).view(
            np.int64
        )
        return (
            (assign_shards(hashes, self.shards) * self.depth + rows) * self.width
            + columns
        ).ravel()

    def _sketch(self, block: pa.Table, hashes: np.ndarray) -> Columns:
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        shard_ids, local_indices = np.divmod(cells, self.depth * self.width)
        gaps = np.where(
            run_start_mask(shard_ids), local_indices, np.diff(local_indices, prepend=0)
        )
        overflow_indices = np.flatnonzero((gaps >= _OVERFLOW_MARKER) | (counts > 1))
        overflow_cells = np.rec.fromarrays(
            [gaps[overflow_indices], counts[overflow_indices]],
            dtype=_OVERFLOW_CELL_DTYPE,
        )
        gaps[overflow_indices] = _OVERFLOW_MARKER
        return pack_shard_requests(
            block,
            gaps=(shard_ids, gaps.astype("<u2")),
            listed=(shard_ids[overflow_indices], overflow_cells),
        )

    def _merge(self, sketches: pa.Table) -> pa.Array:
        encoded_gaps, offsets = unpack_records(sketches["gaps"], np.dtype("<u2"))
        overflow_cells, _ = unpack_records(sketches["listed"], _OVERFLOW_CELL_DTYPE)
        overflow_indices = np.flatnonzero(encoded_gaps == _OVERFLOW_MARKER)
        gaps = encoded_gaps.astype(np.int64)
        counts = np.ones(len(encoded_gaps), np.float32)
        gaps[overflow_indices], counts[overflow_indices] = (
            overflow_cells["gap"],
            overflow_cells["count"],
        )
        cumulative_gaps = counts_to_offsets(gaps)
        local_indices = cumulative_gaps[1:] - np.repeat(
            cumulative_gaps[offsets[:-1]], np.diff(offsets)
        )
        # Float32 counters saturate above 16 million instead of wrapping around like integers.
        totals = np.zeros(self.depth * self.width, np.float32)
        np.add.at(totals, local_indices, counts)
        return binary_array(
            np.frexp(totals[local_indices])[1].astype(np.uint8), offsets
        )
