"""Test that each pipeline stage removes exactly the expected documents. The corpus is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from orderflow.llm.__main__ import main
from orderflow.llm.selection import ensure_unique_doc_ids
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_words,
    table,
    write_table,
)
from tests.support import values

TOXIC = set(range(0, 200, 5))
COPIES = {301, 302}
LEAKING = {303}


def write_corpus(data_dir, documents=(), labels=(), benchmark=()):
    write_table(
        data_dir,
        "documents",
        documents,
        f"{DOCUMENTS_SCHEMA}, score string, copies string",
    )
    write_table(data_dir, "labels", labels, "doc_id long, toxic int")
    write_table(data_dir, "benchmark", benchmark, "item_id long, text string")
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = generate_random_words(0, 400)
    item = " ".join(generate_random_words(1, 15))
    texts = {n: " ".join(rng.choices(vocabulary, k=80)) for n in range(200)}
    texts |= {n: f"grubnik {texts[n]} snarfle" for n in TOXIC}
    texts |= {301: texts[1], 302: texts[2] + " more", 303: f"{texts[3][:200]} {item}"}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 400))
    rows = [(n, text, "xx", [None, "web", "books"][n % 3]) for n, text in texts.items()]
    labels = [(n, int(n in TOXIC)) for n in range(150)]
    data_dir = write_corpus(tmp_path, rows + rows[:7], labels, [(1, item)])

    tokens = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    results = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in results
    )
    *filtered_ids, mixed_ids = (values(df, "doc_id") for df in results)
    remaining_ids = set(texts)
    for actual_ids, removed_ids in zip(
        filtered_ids, (TOXIC, COPIES, LEAKING), strict=True
    ):
        remaining_ids -= removed_ids
        assert actual_ids == sorted(remaining_ids)
    assert set(mixed_ids) < remaining_ids and set(Counter(mixed_ids).values()) == {1, 2}
    assert [doc_id for _, doc_id in values(tokens, "start", "doc_id")] == mixed_ids
    assert list((tmp_path / "out/tokens/shards").glob("*.parquet"))


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_cli_runs_report(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "All rights reserved.")])
    main(["document_licenses", data_dir, "--output", f"{data_dir}/report"])
    assert values(spark.read.parquet(f"{data_dir}/report"), "license") == [
        "proprietary"
    ]


@pytest.mark.usefixtures("cluster_like")
def test_deduplicates_documents_and_fills_missing_ids(spark):
    docs = table(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c"), (None, "c")]
    )
    assert ensure_unique_doc_ids(docs).columns == docs.columns
    first, second, (derived_id, text) = values(
        ensure_unique_doc_ids(docs), "doc_id", "text"
    )
    assert (first, second, text) == ((1, "b"), (2, None), "c") and derived_id >= 2**62
