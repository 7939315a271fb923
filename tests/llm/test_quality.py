"""Quality metrics match plain Python, and the filter separates synthetic junk from prose."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from orderflow.llm.corpus import read_table
from orderflow.llm.quality import (
    fit_reference_histograms,
    jensen_shannon,
    evaluate_quality,
)
from orderflow.llm.queries import quality_verdicts
from orderflow.operators.joins import BROADCAST_SETTING, DEFAULT_MAX_BROADCAST_BYTES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_random_words,
    table,
    split_words,
)
from tests.support import settings, values

COMMON_WORDS = {"en": ["the", "of", "and"], "de": ["der", "die", "und"]}
RARE_WORDS = generate_random_words(0, 5000)


def generate_prose(rng, lang, length=200):
    pools = rng.choices([COMMON_WORDS[lang], RARE_WORDS], [2, 3], k=length)
    return " ".join(map(rng.choice, pools)) + "."


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def jensen_shannon_distance(counts, reference_probs):
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    bits = sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
    return math.sqrt(bits / 2)


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_base_metrics_match_plain_python(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "b\n", "\n", " \r\n", "#😀<\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(150)]
    texts += [
        " ".join(RARE_WORDS[:9] * 2 + RARE_WORDS[100 : 100 + n_unique])
        for n_unique in (41, 42)
    ]
    texts += [" ".join(RARE_WORDS[:count]) for count in (19, 20)] + ["a " * 8, "a " * 9]
    texts += EDGE_CASE_TEXTS + [" ".join(RARE_WORDS * 8)]
    quality_df = evaluate_quality(
        table(spark, enumerate(texts)), fit_reference_histograms(table(spark, []))
    )
    assert_no_python_udfs(quality_df)
    expected = [
        (n, *compute_base_metrics(text), not compute_base_metrics(text)[-1])
        for n, text in enumerate(texts)
    ]
    assert [row[:8] for row in values(quality_df)] == expected


def test_materialized_steps_use_no_python_udfs(spark, monkeypatch):
    monkeypatch.setattr("orderflow.llm.quality.materialize", lambda df: df)
    docs_df = table(spark, [(1, "one", "en")])
    assert_no_python_udfs(evaluate_quality(docs_df, fit_reference_histograms(docs_df)))


def test_jensen_shannon_distance_matches_known_values(spark):
    df = spark.createDataFrame(
        [([4, 0],), ([0, 4],), ([2, 2],), ([0, 0],)], "counts array<int>"
    )
    actual = [
        d
        for (d,) in df.select(jensen_shannon(col("counts"), lit([1.0, 0.0]))).collect()
    ]
    uniform_distance = math.sqrt(
        -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25)) - 0.5
    )
    assert actual == [0, 1, pytest.approx(uniform_distance), None]


@pytest.mark.usefixtures("cluster_like")
def test_divergence_filter_rejects_junk_and_keeps_prose(spark):
    rng = random.Random(1)
    corpus = [
        (None, generate_prose(rng, lang), lang) for lang in ["en", "en", "de"] * 20
    ]
    references_df = fit_reference_histograms(
        table(spark, corpus + [(1, None, "xx"), (2, "123", None)]), 3
    )
    assert {row.lang: sorted(row.common_words) for row in references_df.collect()} == {
        lang: sorted(words) for lang, words in COMMON_WORDS.items()
    }

    cases = [
        (generate_prose(rng, "en"), "en", True),
        (generate_prose(rng, "de"), "en", True),
        (generate_prose(rng, "de"), None, True),
        (generate_prose(rng, "en").upper(), "en", False),
        (generate_prose(rng, "en").replace(" ", "$$$ "), "en", False),
        (" ".join(RARE_WORDS[:50]), "en", False),
        (" ".join(RARE_WORDS[:49]), "en", True),
    ]
    docs_df = table(spark, [(n, text, lang) for n, (text, lang, _) in enumerate(cases)])
    actual = values(
        evaluate_quality(docs_df, references_df), "doc_id", "kept", "reference"
    )
    assert [kept for _, kept, _ in actual] == [kept for *_, kept in cases]
    assert [reference for *_, reference in actual[:3]] == ["en", "de", "de"]


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_MAX_BROADCAST_BYTES, 0])
def test_each_of_many_languages_has_its_own_reference(spark, broadcast_bytes):
    # Synthetic languages with disjoint vocabularies; the last one has the least text.
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(RARE_WORDS[20 * n :][:20], k=330 - n)) for n in range(130)
    ]
    corpus = [(n, text, f"x{n}") for n, text in enumerate(texts)]
    mislabelled = [(130, texts[-1], lang) for lang in ("x0", "x0", "unknown", None)]
    with settings(spark, {BROADCAST_SETTING: str(broadcast_bytes)}):
        references_df = fit_reference_histograms(table(spark, corpus))
        quality_df = evaluate_quality(table(spark, corpus + mislabelled), references_df)
        actual = values(quality_df, "doc_id", "kept", "reference")
    assert (
        actual == [(n, True, lang) for n, _, lang in corpus] + [(130, True, "x129")] * 4
    )


def test_common_word_counts_ignore_case_and_punctuation(spark):
    docs_df = table(
        spark, [(1, "the of the über", "xx"), (2, "The (of) THE, Über.", "xx")]
    )
    references_df = fit_reference_histograms(docs_df)
    assert values(references_df, "common_words", "word_shares") == [
        (["the", "of", "über"], [0.5, 0.25, 0.25, 0])
    ]
    assert values(evaluate_quality(docs_df, references_df), "word_distance") == [0, 0]


def test_word_variants_do_not_increase_shuffled_rows(spark, monkeypatch):
    monkeypatch.setattr("orderflow.llm.quality.materialize", lambda df: df)

    def measure_shuffle(text):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            references_df = fit_reference_histograms(table(spark, [(1, text, "en")]))
            assert [row.common_words for row in references_df.collect()] == [
                ["of", "the"]
            ]
        return count_shuffled_rows(references_df._jdf.queryExecution().executedPlan())

    variant_text = " ".join(f"The[{n}] {n}-OF," for n in range(500))
    assert measure_shuffle(variant_text) == measure_shuffle("the of " * 500) > 0


def test_word_histograms_match_plain_python(spark):
    # Cover substrings of other words, embedded separators and position-dependent lowercasing.
    rng = random.Random(3)
    fragments = [
        "the",
        "The,",
        "he",
        "then",
        "t,he",
        "a1a",
        "ÜBER",
        "ΟΔΟΣ",
        "Σ",
        "e\u0301",
        "语言",
    ]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(60)
    ] + ["other"]
    counts_per_doc = [
        Counter(re.split("[ ,1]+", text.lower().strip(","))) for text in texts
    ]
    corpus_counts = sum(counts_per_doc, Counter())
    common_words = sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[
        :8
    ]

    def build_histogram(counts):
        common_counts = [counts[word] for word in common_words]
        return [*common_counts, counts.total() - sum(common_counts)]

    docs_df = table(spark, [(n, text, "xx") for n, text in enumerate(texts)])
    references_df = fit_reference_histograms(docs_df, 8)
    shares = [count / corpus_counts.total() for count in build_histogram(corpus_counts)]
    assert values(references_df, "common_words", "word_shares") == [
        (common_words, shares)
    ]
    assert values(
        evaluate_quality(docs_df, references_df), "doc_id", "word_distance"
    ) == [
        (n, pytest.approx(jensen_shannon_distance(build_histogram(counts), shares)))
        for n, counts in enumerate(counts_per_doc)
    ]


def test_symbols_count_toward_catch_all_character_class(spark):
    references_df = fit_reference_histograms(
        table(spark, [(1, "Some plain words.", "en")])
    )
    (shares,) = values(references_df, "class_shares")
    quality_df = evaluate_quality(
        table(spark, [(1, "Abc #*$%&|<> 12,+😀语", "en")]), references_df
    )
    assert values(quality_df, "n_symbols", "class_distance") == [
        (8, pytest.approx(jensen_shannon_distance([2, 2, 1, 1, 2, 1, 10], shares)))
    ]


def test_empty_corpus_yields_no_references_or_results(spark):
    docs_df = table(spark, [])
    references_df = fit_reference_histograms(docs_df)
    assert (
        references_df.collect()
        == []
        == evaluate_quality(docs_df, references_df).collect()
    )


def test_quality_verdicts_agree_with_sample_labels(spark, sample_dir):
    quality_df = quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    confusion_matrix = Counter(
        values(
            quality_df.join(read_table(spark, sample_dir, "labels"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )
