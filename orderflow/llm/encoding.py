"""Encode texts as token ids using the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderflow.llm.words import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    tokenize_whitespace,
)
from orderflow.llm.workers import get_or_build_cached

MEMO_SLOTS = 2**22
MEMO_IDS = 2**24
# A cache entry: two independent hashes of a word, and its offset in the token id pool.
_SLOT_DTYPE = np.dtype([("key", "<u8"), ("check", "<u4"), ("place", "<u4")])
# Delimits words that are encoded in a single call; chosen because it rarely occurs in text.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 200
_PROBE_TEXT = "It's  a\tprobe,\n of  2 lines. "


class Encoder:
    """Encodes whole texts without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_offsets(
            list(map(len, ids))
        )


class WordEncoder(Encoder):
    """Caches token ids per word to give the same output as ``Encoder`` several times faster.

    Requires a tokenizer that drops whitespace and never merges across it. On a slot collision the
    new word evicts the old one, and the cache is cleared once it holds ``max_ids`` ids.
    """

    def __init__(
        self, tokenizer_json: str, slots: int = MEMO_SLOTS, max_ids: int = MEMO_IDS
    ):
        super().__init__(tokenizer_json)
        full_text_ids, per_word_ids = (
            self._encode_each(texts)[0]
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        if not np.array_equal(full_text_ids, per_word_ids):
            raise ValueError(
                "This tokenizer encodes white space, so it can't work word by word"
            )
        self._separator, _ = self._encode_each([_SEPARATOR])
        self._slots = np.zeros(slots, _SLOT_DTYPE)
        # Stores each word's token count followed by its ids. Upcast if a value exceeds uint16.
        self._pool = np.empty(max_ids, np.uint16)
        self._used = 0
        self._max_ids = max_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= self._max_ids:
            self._slots[:], self._used = 0, 0
        words = tokenize_whitespace(texts)
        keys = words.hashes()
        checksums = words.hashes(seed=1).astype(np.uint32)
        slot_indices = (keys % np.uint64(len(self._slots))).view(np.int64)
        slots = self._slots.take(slot_indices)

        misses = np.flatnonzero((slots["key"] != keys) | (slots["check"] != checksums))
        misses = misses[np.argsort(keys[misses])]
        is_run_start = run_start_mask(keys[misses], checksums[misses])
        spans = zip(
            words.starts[misses[is_run_start]].tolist(),
            words.ends[misses[is_run_start]].tolist(),
        )
        new_offsets = self._store(
            [words.data[start:end].decode() for start, end in spans]
        )
        fields = [
            keys[misses],
            checksums[misses],
            new_offsets[np.cumsum(is_run_start) - 1],
        ]
        self._slots[slot_indices[misses]] = slots[misses] = np.rec.fromarrays(
            fields, dtype=_SLOT_DTYPE
        )

        pool_offsets = slots["place"].astype(np.int64)
        token_counts = self._pool.take(pool_offsets).astype(np.int64)
        ids = self._pool.take(concat_ranges(pool_offsets + 1, token_counts))
        return (
            ids.astype(np.uint32, copy=False),
            counts_to_offsets(token_counts)[words.bounds],
        )

    def _store(self, words: list[str]) -> np.ndarray:
        """Encode words, append them to the pool and return their pool offsets."""
        ids, offsets = self._encode_words(words)
        entries = np.insert(ids, offsets[:-1], np.diff(offsets))
        if entries.max(initial=0) > np.iinfo(self._pool.dtype).max:
            self._pool = self._pool.astype(np.uint32)
        start, self._used = self._used, self._used + len(entries)
        if self._used > len(self._pool):
            self._pool.resize(self._used, refcheck=False)
        self._pool[start : self._used] = entries
        return start + offsets[:-1] + np.arange(len(words))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in delimited batches, or individually if the separator id is ambiguous."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        if len(self._separator) == 1:
            ids, _ = self._encode_each(
                [f" {_SEPARATOR} ".join([*batch, ""]) for batch in batches]
            )
            separator_indices = np.flatnonzero(ids == self._separator)
            if len(separator_indices) == len(words):
                return np.delete(ids, separator_indices), np.append(
                    0, separator_indices - np.arange(len(separator_indices))
                )
        return self._encode_each(words)


def get_worker_encoder(tokenizer_json: str, word_by_word: bool) -> Encoder:
    """Return a per-process encoder so that its word cache is reused across tasks."""
    return get_or_build_cached(WordEncoder if word_by_word else Encoder, tokenizer_json)
