"""Test hierarchical language identification (family, then language) on held-out text."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from orderflow.llm.corpus import read_table, fetch_training_sample
from orderflow.llm.language import (
    fit_language_model,
    identify_languages,
    train_language_model,
)
from orderflow.llm.queries import predicted_languages
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import values

# Synthetic languages. Those in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk en de ig øj",
    "no": "sk en de ig kj",
    "sv": "sk en de ig äl",
    "ru": "ра то ни ск ый",
    "uk": "ра то ни ск ії",
    "zz": "pa ku mo wi ha",
}


def generate_sentence(rng, lang):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(20)
    )


def test_distinguishes_languages_within_same_family(spark):
    rng = random.Random(0)
    train_rows = [
        (None, generate_sentence(rng, lang), lang) for lang in [*SYLLABLES] * 30
    ]
    test_rows = [
        (n, generate_sentence(rng, lang), "misleading")
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    predictions = identify_languages(
        table(spark, test_rows), train_language_model(table(spark, train_rows))
    )
    families = ["germanic"] * 3 + ["slavic"] * 2 + ["zz"]
    assert [row[1:3] for row in values(predictions)] == list(
        zip(families, SYLLABLES)
    ) * 10


def test_prediction_uses_full_text_not_just_prefix():
    rng = random.Random(1)
    languages = ["da", "zz"] * 20
    model = fit_language_model(
        pa.array(generate_sentence(rng, lang) for lang in languages),
        pa.array(languages),
    )
    text = " ".join(
        generate_sentence(rng, lang) for lang in ["da"] * 200 + ["zz"] * 2000
    )
    assert model.predict(pa.array([text]))["lang_pred"].tolist() == ["zz"]


def test_rejects_model_too_large_to_broadcast():
    codes = pa.array(f"x{number}" for number in range(100))
    with pytest.raises(ValueError, match="families"):
        fit_language_model(codes, codes)


def test_texts_without_letters_are_undetermined(spark):
    rows = [
        (n, text, "en" if text == "one" else None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(spark, rows * 2)
    predictions = identify_languages(docs, train_language_model(docs))
    assert (
        values(predictions, "lang_pred", "score")
        == [("en", 1.0)] * 4 + [("und", 0.0)] * 10
    )


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(table(spark, []))
    assert values(identify_languages(table(spark, [(1, "text")]), model)) == [
        (1, "und", "und", 0)
    ]
    assert identify_languages(table(spark, []), model).collect() == []


def test_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    rows = [("common", f"text {n:04d}") for n in range(500)] + [
        ("rare", "rare text")
    ] * 9
    labelled = spark.createDataFrame(
        rows + [(None, "x"), ("rare", "")], "label string, text string"
    )
    sample = fetch_training_sample(labelled, 20, 10_000)
    assert sorted(sample["label"].to_pylist()) == ["common"] * 19 + ["rare"]
    assert fetch_training_sample(labelled.repartition(5), 20, 10_000) == sample
    assert fetch_training_sample(labelled, 1000, 900).num_rows == 100


@pytest.mark.parametrize("max_bytes, drawn", [(2**24, 4000), (10_000, 1000)])
def test_sample_balances_frequent_labels_and_keeps_all_rare_label_rows(
    spark, max_bytes, drawn
):
    sizes = {f"x{number:03d}": 1000 for number in range(30)} | {"rare": 20}
    rows = [
        (label, f"{label} {n:05d}")
        for label, size in sizes.items()
        for n in range(size)
    ]
    labelled = spark.createDataFrame(rows, "label string, text string")
    counts = Counter(
        fetch_training_sample(labelled, 4000, max_bytes)["label"].to_pylist()
    )
    assert counts.total() == drawn and counts.pop("rare") == 20
    assert len(counts) == 30 and max(counts.values()) - min(counts.values()) <= 1


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = predicted_languages(spark, sample_dir).join(docs, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
