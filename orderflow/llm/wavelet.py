"""Wavelet matrix: an integer sequence stored as bit planes that can be queried without unpacking.

Plane 0 holds the most significant bit of every value. Each later plane holds the next bit, after a
stable sort by the previous bit. Mapping a position or range down the planes takes a rank query per
plane, and mapping it back up takes a select query. See Claude, Navarro and Ordóñez, "The
Wavelet Matrix" (2015).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from orderflow.llm.words import counts_to_offsets

# Cumulative popcounts are precomputed for each block of this many bits.
_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)


class BitPlane:
    """A bit vector of ``length`` bits, padded to whole blocks, supporting rank and select."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        self._blocks = packed.view("<u8").reshape(-1, len(_WORD_STARTS))
        self._ones_before = counts_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )
        self.zeros = length - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        excess_bits = 64 - np.clip(bit_offsets[:, None] - _WORD_STARTS, 0, 64)
        popcounts = np.bitwise_count(
            self._blocks[block] << excess_bits.astype(np.uint64)
        )
        return self._ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        for step in _BLOCK_BITS >> np.arange(1, _BLOCK_BITS.bit_length()):
            ones = self.rank(positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions to the next plane, following the given bits."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``length`` values whose bit planes are concatenated in ``data``."""

    data: bytes | memoryview
    length: int

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from unsigned integers, with one plane per bit of the largest value."""
        planes = []
        for shift in reversed(range(int(values.max(initial=1)).bit_length())):
            bits = values & values.dtype.type(1 << shift) != 0
            packed = np.packbits(bits, bitorder="little").tobytes()
            planes.append(packed.ljust(_plane_bytes(len(values)), b"\0"))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(b"".join(planes), len(values))

    @cached_property
    def planes(self) -> list[BitPlane]:
        """The bit planes, most significant first."""
        rows = np.frombuffer(self.data, np.uint8).reshape(-1, _plane_bytes(self.length))
        return [BitPlane(row, self.length) for row in rows]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.descend(positions, bits)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in the range ``[start, end)``."""
        lower, upper = self._bottom_range(
            value, start, self.length if end is None else end
        )
        return int(upper - lower)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._bottom_range(value, 0, self.length))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all values by inverting the sorts, which is much faster than using ``access``."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(
                plane.packed, count=self.length, bitorder="little"
            ).view(bool)
            unsorted = np.empty_like(values)
            unsorted[np.flatnonzero(~bits)] = values[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = values[plane.zeros :] | values.dtype.type(
                1 << shift
            )
            values = unsorted
        return values

    def _bottom_range(self, value: int, start: int, end: int) -> np.ndarray:
        if not 0 <= value < 2 ** len(self.planes):
            return np.zeros(2, np.int64)
        bounds = np.array([start, end])
        for plane, shift in zip(self.planes, reversed(range(len(self.planes)))):
            bounds = plane.descend(bounds, value >> shift & 1)
        return bounds


def _plane_bytes(length: int) -> int:
    return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
