"""Test that mixtures reach their targets with full epochs, then quality-weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderflow.llm.mixing import apply_mixture, plan_mixture
from orderflow.llm.queries import source_mixture
from tests.llm.support import EDGE_CASE_TEXTS, table, split_words
from tests.support import values


def make_corpus_df(spark, documents_per_source):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = Counter(documents_per_source).elements()
    return table(
        spark, [(n, "word " * 10, None, source) for n, source in enumerate(sources)]
    )


@pytest.mark.usefixtures("cluster_like")
def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    # Weights 5, 2, 1 and 5 split 3,000 words. "B" hits its cap first, then the null source does.
    docs = make_corpus_df(spark, {"a": 70, None: 60, "é": 60, "B": 10})
    plan = plan_mixture(docs, (5, 2, 1), scale=1.5)
    totals = plan.groupBy("source", "source_size", F.round("target")).agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert values(totals) == [
        (None, 600, 1200, 1200, 2, 2),
        ("B", 100, 200, 200, 2, 2),
        ("a", 700, 1067, 1070, 1, 2),
        ("é", 600, 533, 530, 0, 1),
    ]
    assert values(plan_mixture(docs.repartition(5), (5, 2, 1), scale=1.5)) == values(
        plan
    )

    mixed = apply_mixture(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(values(mixed, "doc_id")) == Counter(
        dict(values(plan, "doc_id", "copies"))
    )


def test_samples_documents_in_proportion_to_quality(spark):
    quality = lit([1.0, 4.0, 0.0, None, float("nan")])[col("doc_id") % 5]
    plan = plan_mixture(
        make_corpus_df(spark, {"web": 20_000, "unnamed": 5}),
        {"web": 1},
        0.025,
        quality=quality,
    )
    counts = Counter(
        doc_id % 5 for doc_id in values(plan.filter("copies > 0"), "doc_id")
    )
    assert (
        counts.total() == 500
        and set(counts) == {0, 1}
        and 3 < counts[1] / counts[0] < 5
    )


def test_plans_each_edge_case_row_separately(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2] + [(1, "", None, "wordless")]
    plan = plan_mixture(table(spark, rows), [1], scale=9)
    sizes = sorted(len(split_words(row[1])) for row in rows)
    assert values(plan, "size", "taken") == [(size, 2 * size) for size in sizes]


def test_empty_input_returns_empty_plan(spark):
    assert plan_mixture(table(spark, []), [1]).collect() == []


def test_sample_sources_are_within_half_a_document_of_target(spark, sample_dir):
    aggs = (F.sum("taken"), F.max("size"), F.sum("size"))
    sources = (
        source_mixture(spark, sample_dir)
        .groupBy("source", "target")
        .agg(*aggs)
        .collect()
    )
    assert all(
        abs(actual - target) <= max_size / 2
        for _, target, actual, max_size, _ in sources
    )
    assert sum(row[1] for row in sources) == pytest.approx(
        1.5 * sum(row[4] for row in sources)
    )
