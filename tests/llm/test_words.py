"""Vectorized tokenization and hashing match plain Python."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm.words import (
    tokenize_alphanumeric,
    tokenize_whitespace,
    window_hashes,
)
from tests.llm.support import split_words

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \n\x0b\u00a0", max_size=60), max_size=6)


def decode_words(words):
    return [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_regex_split_and_hash_without_collisions(texts):
    words = tokenize_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    expected_words = [word for text in texts for word in split_words(text)]
    assert decode_words(words) == expected_words
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for ngrams, hashes in (
        (expected_words, words.hashes()),
        (
            list(zip(expected_words, expected_words[1:])),
            window_hashes(words.hashes(), 2),
        ),
    ):
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_selected_words_are_joined_with_single_spaces(texts):
    words = tokenize_whitespace(pa.array(texts, pa.string()))
    expected = [
        " ".join(w for w in split_words(text) if len(w.encode()) % 2) for text in texts
    ]
    assert words.joined((words.ends - words.starts) % 2 == 1).to_pylist() == expected


def test_long_word_hashes_depend_on_chunk_order():
    fragments = ("a" * 8 + "b" * 8, "b" * 8 + "a" * 8)
    text = " ".join(first + second for first in fragments for second in fragments)
    assert len(set(tokenize_whitespace(pa.array([text])).hashes())) == 4


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    assert decode_words(
        tokenize_alphanumeric(pa.array(["«Ça» VA—bien,2x\u00a0!"]))
    ) == ["ça", "va", "bien", "2x"]
