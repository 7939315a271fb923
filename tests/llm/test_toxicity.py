"""The toxicity model learns words and word order, and calibrates thresholds per language.

The insults are nonsense words made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import toxicity
from orderflow.llm.convnet import ConvNet, Sequences
from orderflow.llm.corpus import read_table
from orderflow.llm.queries import toxicity_scores
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_words, table
from tests.support import values

LABELS_SCHEMA = "doc_id long, toxic int"
HARMLESS = generate_random_words(0, 300)
INSULTS = ["grubnik", "snarfle", "plonkus"]


def generate_comment(rng, *phrases):
    words = rng.choices(HARMLESS, k=40)
    for phrase in phrases:
        words.insert(rng.randrange(40), phrase)
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvNet(4, (1, 2, 3), 2)
    network.kernels, network.log_floors, network.output = (
        p.astype(float) for p in network.parameters
    )
    sequences = Sequences.of(
        rng.integers(2, size=(160, 1)), np.array([150, 0, 10]), network.reach
    )
    vectors = rng.normal(size=(len(sequences.slots), 4)) * sequences.slots
    output_grads = np.array([1, -2, 0.5])
    param_grads, vector_grads = network.backward(
        network.forward(vectors, sequences), sequences, output_grads
    )
    for tensor, grad in zip(
        [*network.parameters, vectors], [*param_grads, vector_grads * sequences.slots]
    ):
        perturbation = 1e-7 * rng.normal(size=tensor.shape) * (grad != 0)
        before = network.forward(vectors, sequences).log_odds @ output_grads
        tensor += perturbation
        after = network.forward(vectors, sequences).log_odds @ output_grads
        assert perturbation.any() and after - before == pytest.approx(
            (grad * perturbation).sum(), rel=1e-3
        )


def test_skipping_blank_tokens_preserves_scores():
    rng = np.random.default_rng(1)
    network = ConvNet(4, (1, 2, 3), 2)
    embedding_ids = rng.integers(1, 9, (90, 1)) * (rng.random((90, 1)) < 0.3)
    lengths = np.array([1, 59, 0, 30])
    embeddings = np.vstack([np.zeros(4), rng.normal(size=(8, 4)), np.zeros(4)])
    compacted, full = (
        Sequences.of(ids, lengths, 3)
        for ids in (embedding_ids, np.where(embedding_ids, embedding_ids, 9))
    )
    scores = [
        network.forward(embeddings[batch.slots[:, 0]], batch).log_odds
        for batch in (compacted, full)
    ]
    assert len(compacted.slots) < len(full.slots) and scores[0] == pytest.approx(
        scores[1]
    )


def test_wide_filters_learn_order_dependent_toxic_bigram():
    rng = random.Random(0)
    phrase_lists = [
        ["grubnik snarfle"],
        ["grubnik snarfle"],
        ["snarfle grubnik"],
        *[[]] * 9,
    ]

    def generate_examples(count):
        return pa.array(
            generate_comment(rng, *phrases) for phrases in phrase_lists * count
        )

    labels = [phrases == phrase_lists[0] for phrases in phrase_lists]
    train_batch = pa.record_batch(
        {"label": labels * 80, "text": generate_examples(80), "lang": ["xx"] * 960}
    )
    model = toxicity.fit_toxicity_model(train_batch, toxicity.FILTER_WIDTHS, 600)
    assert model.predict(generate_examples(5))["toxic"].tolist() == labels * 5


def test_learns_phrase_whose_words_are_equally_common_in_clean_texts():
    rng = random.Random(0)

    def generate_examples(count):
        phrase_lists = [["purple teapot"], ["teapot purple"]]
        return pa.array(
            generate_comment(rng, *phrases) for phrases in phrase_lists * count
        )

    labels = [True, False]
    train_batch = pa.record_batch(
        {"label": labels * 480, "text": generate_examples(480), "lang": ["xx"] * 960}
    )
    model = toxicity.fit_toxicity_model(train_batch, toxicity.FILTER_WIDTHS, 600)
    assert model.predict(generate_examples(30))["toxic"].tolist() == labels * 30


def test_each_language_gets_its_own_threshold():
    margins = np.array([-3.0, 1.0, 1.0, 5.0] * 100)
    labels = np.array([0, 1, 0, 1] * 100)
    languages = np.array(["aa", "aa", "bb", "bb"] * 100)
    _, thresholds, default = toxicity.calibrate(margins, labels, languages)
    assert -3 < thresholds["aa"] < 1 < thresholds["bb"] < 5
    assert thresholds["aa"] < default < thresholds["bb"]


@pytest.mark.usefixtures("cluster_like")
def test_score_uses_full_text_and_ignores_metadata(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_comment(rng, *rng.choices(INSULTS, k=2 * (n % 4 == 0))), "xx")
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
    ]
    docs_df = table(spark, rows + rows[:9] + list(enumerate(EDGE_CASE_TEXTS, 900)))
    model = toxicity.train_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))

    long_text = " ".join(generate_comment(rng) for _ in range(500))
    toxic_text = (
        long_text + " " + " ".join(generate_comment(rng, *INSULTS) for _ in range(20))
    )
    unseen_rows = [
        (None, toxic_text, "aa", "web"),
        (1, toxic_text, "bb", "books"),
        (2, long_text),
    ]
    scored_df = toxicity.score_toxicity(
        table(spark, unseen_rows + list(enumerate(EDGE_CASE_TEXTS, 3))), model
    )
    actual = values(scored_df, "doc_id", "score", "toxic")
    assert [toxic for *_, toxic in actual] == [True, True] + [False] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert actual[0][1] == actual[1][1] and actual[3][1] == actual[4][1] == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_flags_nothing_when_training_data_lacks_a_class(spark, labels):
    docs_df = table(spark, [(1, "grubnik")])
    model = toxicity.train_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert values(toxicity.score_toxicity(docs_df, model), "toxic") == [False]
    assert toxicity.score_toxicity(table(spark, []), model).collect() == []


def test_held_out_predictions_meet_recall_and_precision_targets(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    rows = (
        toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.75 * sum(row.toxic for row in rows) > 0
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
