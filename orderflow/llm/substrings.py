"""Deduplicate passages across documents, using a count-min sketch as a prefilter."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    process_shard_requests,
    pack_shard_requests,
    assign_shards,
    unpack_records,
)
from orderflow.llm.corpus import Columns, list_array, select_id_and_text
from orderflow.llm.count_min import CountMinSketch
from orderflow.llm.words import (
    Words,
    binary_array,
    counts_to_offsets,
    run_start_mask,
    tokenize_whitespace,
    window_hashes,
)

RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed_spans array<struct<first_word: long, n_words: long>>, text string"
)
# A block's candidate for the first occurrence of a window. The shard, ``high`` and ``low``
# together encode two independent hashes of the window.
_CANDIDATE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u4"), ("word", "<u4"), ("doc_id", "<i8")]
)
_WORD_INDEX_DTYPE = np.dtype("<u4")
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    sketch_depth: int = 2,
    sketch_width: int = 2**22,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    The first pass merges count-min sketches of all windows. The second groups only the windows
    estimated to repeat, by 96-bit fingerprint within each shard, to find each one's first document.
    The sketch never underestimates, so its size affects the cost but not the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans``
    (zero-based word offsets) and ``text``, the remaining words joined by single spaces. Windows are
    matched on the original text. Null text has no words, and text shorter than a window keeps all
    its words. Repeats within a document, or between rows with the same id, are kept. Null ids sort
    last. Other columns are ignored.
    """
    if min(window, sketch_depth, sketch_width) < 1:
        raise ValueError("The window and the sketch's depth and width must be positive")
    blocks = Blocks.deal(select_id_and_text(docs), block_bytes)
    sketch = CountMinSketch(blocks.shards, sketch_depth, sketch_width)
    estimates = sketch.count(blocks, partial(_hash_all_windows, window))
    requests = blocks.map_with(
        estimates,
        partial(_emit_candidate_windows, window, sketch),
        "block int, shard int, claims binary, conceded binary",
    )
    return blocks.map_with(
        process_shard_requests(requests, _resolve_duplicate_windows),
        partial(_remove_duplicate_spans, window),
        RESULT_SCHEMA,
    )


def _hash_all_windows(window: int, block: pa.Table) -> np.ndarray:
    words = tokenize_whitespace(block["text"])
    return window_hashes(words.hashes(), window)[words.windows(window)[1]]


def _emit_candidate_windows(
    window: int, sketch: CountMinSketch, block: pa.Table, estimates: pa.Table
) -> Columns:
    """Build shard requests for the windows that are estimated to repeat.

    Occurrences in the block's first document with a window are sent as candidates (``claims``).
    The rest are already known to be duplicates (``conceded``).
    """
    words = tokenize_whitespace(block["text"])
    rows, window_starts = words.windows(window)
    hashes = window_hashes(words.hashes(), window)[window_starts]
    candidate_indices = np.flatnonzero(sketch.levels(hashes, estimates) > 1)
    candidate_indices = candidate_indices[
        np.argsort(
            assign_shards(hashes[candidate_indices], sketch.shards), kind="stable"
        )
    ]

    candidates = np.empty(len(candidate_indices), _CANDIDATE_DTYPE)
    candidates["high"] = window_hashes(words.hashes(seed=1), window)[
        window_starts[candidate_indices]
    ]
    candidates["low"] = hashes[candidate_indices].astype(np.uint32)
    candidates["word"] = window_starts[candidate_indices]
    candidates["doc_id"] = (
        block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[rows[candidate_indices]]
    )
    is_duplicate = _duplicate_mask(candidates)
    # Any shard can echo local duplicates back, so route by block to avoid skew from common passages.
    local_duplicates = np.sort(candidates["word"][is_duplicate])
    passthrough_shards = np.full(
        len(local_duplicates), block["block"][0].as_py() % sketch.shards
    )
    return pack_shard_requests(
        block,
        claims=(
            assign_shards(hashes[candidate_indices[~is_duplicate]], sketch.shards),
            candidates[~is_duplicate],
        ),
        conceded=(passthrough_shards, local_duplicates),
    )


def _duplicate_mask(candidates: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates whose window also occurs with a smaller ``doc_id``."""
    order = np.lexsort((candidates["low"], candidates["high"]))
    doc_ids = candidates["doc_id"][order]
    is_group_start = run_start_mask(candidates["high"][order], candidates["low"][order])
    is_duplicate = np.empty(len(candidates), bool)
    is_duplicate[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    return is_duplicate


def _resolve_duplicate_windows(parcels: pa.Table) -> pa.Array:
    """Return, for each request, the start offsets of the windows that its block must remove."""
    candidates, candidate_bounds = unpack_records(parcels["claims"], _CANDIDATE_DTYPE)
    local_duplicates, local_bounds = unpack_records(
        parcels["conceded"], _WORD_INDEX_DTYPE
    )
    is_duplicate = _duplicate_mask(candidates)
    duplicate_bounds = counts_to_offsets(is_duplicate)[candidate_bounds]
    insert_positions = np.repeat(duplicate_bounds[:-1], np.diff(local_bounds))
    duplicate_starts = np.insert(
        candidates["word"][is_duplicate], insert_positions, local_duplicates
    )
    return binary_array(duplicate_starts, duplicate_bounds + local_bounds)


def _remove_duplicate_spans(
    window: int, block: pa.Table, verdicts: pa.Table
) -> Columns:
    words = tokenize_whitespace(block["text"])
    window_starts, _ = unpack_records(verdicts["answer"], _WORD_INDEX_DTYPE)
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int8)
    coverage_deltas[window_starts] += 1
    coverage_deltas[window_starts + window] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(is_removed)[words.bounds]),
        "removed_spans": _spans(words, is_removed),
        "text": words.joined(~is_removed),
    }


def _spans(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the contiguous spans of removed words in each text."""
    positions = np.flatnonzero(is_removed)
    rows = np.searchsorted(words.bounds, positions, "right") - 1
    span_starts = np.flatnonzero(
        run_start_mask(rows, positions - np.arange(len(positions)))
    )
    spans = pa.StructArray.from_arrays(
        [
            positions[span_starts] - words.bounds[rows[span_starts]],
            np.diff(span_starts, append=len(positions)),
        ],
        ["first_word", "n_words"],
    )
    return list_array(
        spans, np.searchsorted(rows[span_starts], np.arange(len(words.bounds)))
    )
