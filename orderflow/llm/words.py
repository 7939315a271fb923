"""Vectorized tokenization, word hashing and n-gram hashing, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spark regex that matches the same tokens as ``tokenize_whitespace``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NON_SPACE_TABLE = bytes(
    byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)
)
_ALPHANUMERIC_TABLE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so any subset of the bits can be used as a hash."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``bounds``."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        lengths = self.ends - self.starts
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        block_numbers = np.arange(1, lengths.max(initial=0) // 8 + 2, dtype=np.uint64)
        keys = mix(block_numbers * GOLDEN_RATIO_64 + np.uint64(seed))
        hashed = mix(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)] ^ keys[0]
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, extra_blocks)
        block = concat_ranges(1, extra_blocks)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word] - 8 * block, 8)]
        np.add.at(
            hashed,
            word,
            mix(blocks[self.starts[word] + 8 * block] & masks ^ keys[block]),
        )
        return mix(hashed + lengths.view(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        starts = self.starts[keep_mask]
        ends = self.ends[keep_mask]
        data = np.frombuffer(self.data, np.uint8).copy()
        data[ends] = ord(" ")
        edges = np.concatenate(
            ([0], np.column_stack((starts, ends + 1)).ravel(), [len(data)])
        )
        byte_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
        bounds = counts_to_offsets(ends + 1 - starts)[
            counts_to_offsets(keep_mask)[self.bounds]
        ]
        return pc.ascii_rtrim(
            binary_array(data[byte_mask], bounds).cast(pa.string()), " "
        )


def tokenize_whitespace(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace without normalizing them. Null texts yield no tokens."""
    return _tokenize(texts, _NON_SPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits. Null texts yield no tokens."""
    return _tokenize(normalize_texts(texts), _ALPHANUMERIC_TABLE)


def normalize_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Lowercase texts and replace each non-ASCII punctuation mark or symbol with a space."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def _tokenize(texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes) -> Words:
    space_prefixed = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    flat_bytes, text_bounds = flatten_bytes(space_prefixed)
    # Padding terminates the last word and lets hashing read eight bytes from any offset.
    data = flat_bytes.tobytes() + b" " * 8
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of ``width`` word hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix(combined)
