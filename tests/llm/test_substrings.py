"""Substring deduplication matches a brute-force implementation regardless of sketch size."""

import random
from collections import Counter

import numpy as np
import pytest

from orderflow.llm.blocks import Blocks
from orderflow.llm.corpus import select_id_and_text
from orderflow.llm.count_min import CountMinSketch
from orderflow.llm.queries import deduplicated_passages
from orderflow.llm.substrings import remove_repeated_passages
from orderflow.llm.words import tokenize_whitespace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    run_report_sql,
    table,
    split_words,
)
from tests.support import values


def brute_force_substring_dedup(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, text)
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, _, text in ranked:
        for ngram in extract_ngrams(text):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for rank, doc_id, text in ranked:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if min_rank[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), tuple(
            sorted(removed_positions)
        ), " ".join(remaining_words)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("window", "depth", "width"), [(13, 2, 2**22), (5, 3, 64), (1, 1, 1)]
)
def test_removes_only_passages_seen_in_earlier_documents(spark, window, depth, width):
    rng = random.Random(window)
    passage = generate_random_words(0, 60)
    texts = [
        " ".join(rng.choices(["a", "A", "é", "b,"], k=rng.randint(0, 40)))
        for _ in range(60)
    ]
    texts += [
        "\n".join([*generate_random_words(n, 9), *passage[n % 50 :], "end"])
        for n in range(1, 99)
    ]
    texts += [
        " ".join(generate_random_words(100, 20) * 3),
        " ".join(generate_random_words(101, 30_000) + passage),
    ]
    rows = list(zip(rng.sample(range(-500, 500), 200), texts + EDGE_CASE_TEXTS))
    rows += [
        rows[70],
        rows[158],
        (None, texts[61]),
        (None, "only in the row without an id"),
    ]

    deduplicated_df = remove_repeated_passages(
        table(spark, rows), window, depth, width, block_bytes=30_000
    )
    actual = Counter(
        (
            *row[:3],
            tuple(
                start + n for start, length in row.removed_spans for n in range(length)
            ),
            row.text,
        )
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(brute_force_substring_dedup(rows, window))


def test_merged_sketch_never_undercounts_and_rarely_overcounts(spark):
    rng = random.Random(0)
    words = generate_random_words(1, 2000) + rng.choices(
        generate_random_words(2, 20), range(1, 21), k=3000
    )
    blocks = Blocks.deal(
        select_id_and_text(table(spark, enumerate(words))), block_bytes=5000
    )
    sketch = CountMinSketch(blocks.shards, 2, 2**12)

    def hash_words(block):
        return tokenize_whitespace(block["text"]).hashes()

    def estimate_levels(block, responses):
        return {
            "doc_id": block["doc_id"],
            "level": sketch.levels(hash_words(block), responses),
        }

    levels_df = blocks.map_with(
        sketch.count(blocks, hash_words), estimate_levels, "doc_id long, level int"
    )
    counts = Counter(words)
    errors = np.array(
        [level - counts[words[n]].bit_length() for n, level in levels_df.collect()]
    )
    assert (
        len(errors) == len(words) and errors.min() == 0 and (errors > 0).mean() < 0.02
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert values(remove_repeated_passages(table(spark, rows))) == [
        (1, 0, 0, [], "")
    ] * len(rows)


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_report_sql("deduplicated_passages", sample_dir)
    assert values(deduplicated_passages(spark, sample_dir)) == expected
