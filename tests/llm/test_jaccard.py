"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderflow.llm.jaccard import find_near_duplicate_groups
from orderflow.llm.queries import duplicate_groups
from orderflow.llm.signatures import FREQUENT_CLASSES, PrefixScheme
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    run_report_sql,
    table,
    split_words,
)
from tests.support import values

# Frequency classes with thresholds low enough to produce multi-token signatures on a small corpus.
EAGER_CLASSES = ((2, 2), (4, 3))


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, percent):
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            low, high = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = {
                doc_id: low if root == high else root
                for doc_id, root in cluster_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), cluster_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            rng.choice(["the", "of", str(rng.random())])
        ]
    return words[: len(words) - rng.choice([0, 0, 0, 2])]


@pytest.mark.parametrize("classes", [(), FREQUENT_CLASSES, EAGER_CLASSES, ((2, 4),)])
@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_signature_that_passes_size_filter(percent, classes):
    rng = np.random.default_rng(percent)
    scheme = PrefixScheme(percent, classes)
    for union_size in [*range(1, 140), 500, 1200]:
        tokens = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
        overlap = scheme.least_overlap(union_size)
        membership = rng.permutation(
            np.append(
                [0] * overlap, rng.choice([1, 2 - union_size % 2], union_size - overlap)
            )
        )
        # Unshared tokens tend to be rare, which pushes the shared ones to the end of the prefix.
        levels = np.where(
            membership,
            rng.integers(1, 7, union_size),
            rng.integers(2 + union_size % 5, 16, union_size),
        )
        left_mask = membership != 1
        right_mask = membership != 2
        eligible_signatures = []
        for mask, other_mask in ((left_mask, right_mask), (right_mask, left_mask)):
            hashes, max_match_size = scheme.signatures(
                tokens[mask], levels[mask].astype(np.uint8)
            )
            eligible_signatures.append(set(hashes[max_match_size >= other_mask.sum()]))
        assert eligible_signatures[0] & eligible_signatures[1]


def test_signature_count_is_bounded_for_frequent_tokens():
    tokens = np.sort(
        np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    )
    unique, rare, frequent = (
        len(PrefixScheme(85).signatures(tokens, np.full(20_000, level, np.uint8))[0])
        for level in (1, 2, 9)
    )
    assert unique == 0 and rare == 3001 and rare < frequent < 4 * rare


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("width", "percent", "classes"),
    [(4, 85, FREQUENT_CLASSES), (5, 80, EAGER_CLASSES), (1, 60, EAGER_CLASSES)],
)
def test_groups_match_brute_force(spark, width, percent, classes):
    rng, texts = random.Random(width), []
    for seed, length, copies in ((1, 120, 90), (2, 66, 30), (3, 9, 12), (4, 3000, 3)):
        texts += [
            apply_random_edits(
                rng, generate_random_words(seed, length), rng.randint(0, 3)
            )
            for _ in range(copies)
        ]
    texts += [
        generate_random_words(5, 200)[start : start + 70] for start in range(0, 120, 4)
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a\nB", "É b", "é b"]
    )
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows += [rows[0], (rows[1][0], texts[100]), (None, texts[2])]

    docs = table(spark, rows)
    groups = find_near_duplicate_groups(
        docs, width, percent, classes, tile_shingles=1500, block_bytes=50_000
    )
    assert Counter(values(groups)) == brute_force_clusters(rows, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_random_words(0, 20)
    other_words = generate_random_words(1, 20)
    rows = enumerate(
        " ".join(part) for part in (words, words[:17], other_words, other_words[:16])
    )
    groups = find_near_duplicate_groups(table(spark, rows), 1, 85)
    assert values(groups) == [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    assert values(duplicate_groups(spark, sample_dir)) == run_report_sql(
        "duplicate_groups", sample_dir
    )
