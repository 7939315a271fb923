"""Hierarchical language identification: predict the family, then the language within it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderflow.llm.corpus import (
    Columns,
    map_texts,
    repartition_small_input,
    slices,
    select_id_and_text,
    fetch_training_sample,
    sanitized_text,
)
from orderflow.llm.linear import SparseRows, fit_logistic, fit_svm
from orderflow.llm.words import flatten_bytes, normalize_texts

UNDETERMINED = "und"
# ISO 639-1 codes of closely related languages. Any other language forms its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

_FEATURE_BITS = 13
# Caps the model that is broadcast to the executors at 64 MiB.
MAX_SVMS = 2048
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# Multiplier for 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Augment the training data with a snippet of each text, since short texts are harder to classify.
_SNIPPET_CHARS = 60


@dataclass(frozen=True)
class Duels:
    """One-vs-one classifier with a linear SVM per pair of classes, scaled to output log-odds."""

    classes: int
    weights: np.ndarray

    @classmethod
    def fit(cls, features: SparseRows, rows_by_class: Sequence[np.ndarray]) -> "Duels":
        """Train on the rows of ``features`` that ``rows_by_class`` lists for each class."""
        svm_weights = []
        for pos_rows, neg_rows in combinations(rows_by_class, 2):
            rows, is_positive = np.append(pos_rows, neg_rows), np.arange(
                len(pos_rows) + len(neg_rows)
            ) < len(pos_rows)
            weights = fit_svm(features, rows, is_positive)
            margins = np.array(
                [
                    values @ weights[columns]
                    for columns, values in map(features.row, rows)
                ]
            )
            svm_weights.append(
                weights * abs(fit_logistic(margins[:, None], is_positive, [0.1])[0])
            )
        return cls(
            len(rows_by_class),
            np.array(svm_weights, np.float32).reshape(-1, features.width).T,
        )

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its probability, breaking ties by probability."""
        first, second = np.triu_indices(self.classes, 1)
        log_odds = np.zeros((len(features), self.classes, self.classes))
        log_odds[:, first, second] = np.clip(features @ self.weights, -30, 30)
        log_odds[:, second, first] = -log_odds[:, first, second]
        probs = 1 / np.exp(-log_odds).sum(axis=2)
        probs /= probs.sum(axis=1, keepdims=True)
        predictions = ((log_odds > 0).sum(axis=2) + probs).argmax(axis=1)
        return predictions, probs[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus a classifier for the languages within each family."""

    families: Sequence[str]
    between: Duels
    languages: Sequence[Sequence[str]]
    within: Sequence[Duels]

    def predict(self, texts: pa.Array) -> Columns:
        """Return ``family``, ``lang_pred`` and ``score`` for each text."""
        family, language = (np.full(len(texts), UNDETERMINED, object) for _ in range(2))
        score = np.zeros(len(texts))
        rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL").to_numpy(False))
        if self.families and len(rows):
            features = _trigram_features(texts)[rows]
            family_ids, score[rows] = self.between.decide(features)
            for family_id in np.unique(family_ids):
                in_family = family_ids == family_id
                language_ids, probs = self.within[family_id].decide(features[in_family])
                family[rows[in_family]] = self.families[family_id]
                language[rows[in_family]] = np.array(self.languages[family_id], object)[
                    language_ids
                ]
                score[rows[in_family]] *= probs
        return {"family": family, "lang_pred": language, "score": score.round(4)}


def train_language_model(
    docs: DataFrame,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    max_rows: int = 4000,
    max_bytes: int = 2**24,
) -> LanguageModel:
    """Train on a sample of ``text`` and ``lang``, capped at ``max_rows`` and ``max_bytes``.

    The sample is split equally across languages. Rows without a language or text are skipped, and
    duplicates count once. If no rows remain, the model always predicts ``und``.
    """
    labelled = docs.select(col("lang").cast("string").alias("label"), sanitized_text())
    sample = fetch_training_sample(labelled, max_rows, max_bytes)
    return fit_language_model(sample["text"], sample["label"], family_by_language)


def fit_language_model(
    texts: pa.Array,
    languages: pa.Array,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageModel:
    """Train on texts and their language labels."""
    snippets = [text[len(text) // 2 :][:_SNIPPET_CHARS] for text in texts.to_pylist()]
    examples = pa.concat_arrays([texts, pa.array(snippets, texts.type)])
    labels = np.array(languages.to_pylist() * 2, object)
    batches = slices(pa.record_batch({"text": examples}))
    features = SparseRows.stack(
        (_trigram_features(batch["text"]) for batch in batches), 2**_FEATURE_BITS
    )

    codes_by_family: dict[str, list[str]] = {}
    for code in sorted(set(labels)):
        codes_by_family.setdefault(family_by_language.get(code, code), []).append(code)
    if (
        sum(
            comb(len(classes), 2)
            for classes in (codes_by_family, *codes_by_family.values())
        )
        > MAX_SVMS
    ):
        raise ValueError(
            "Too many pairs of languages: group more of them into families"
        )
    rows = [
        [np.flatnonzero(labels == code) for code in codes]
        for codes in codes_by_family.values()
    ]
    family_classifier = Duels.fit(
        features, [np.concatenate(family_rows) for family_rows in rows]
    )
    language_classifiers = [Duels.fit(features, family_rows) for family_rows in rows]
    return LanguageModel(
        list(codes_by_family),
        family_classifier,
        list(codes_by_family.values()),
        language_classifiers,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full text, returning ``doc_id``, ``family``, ``lang_pred`` and a 0-1 ``score``.

    Returns one row per input row regardless of id, and reads only ``doc_id`` and ``text``. A text
    that is null or has no letters is ``und`` with score 0. Ties go to the first name in code point
    order. Model size depends only on the number of languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        repartition_small_input(select_id_and_text(docs)),
        lambda batch: {
            "doc_id": batch["doc_id"],
            **broadcast_model.value.predict(batch["text"]),
        },
        "doc_id long, family string, lang_pred string, score double",
    )


def _trigram_features(texts: pa.Array) -> np.ndarray:
    """Return unit vectors of square-root frequencies of hashed byte trigrams (letters and spaces)."""
    text_bytes, offsets = flatten_bytes(
        pc.binary_join_element_wise("  ", normalize_texts(texts), "  ", "")
    )
    data = text_bytes.tobytes().translate(_LETTERS_ONLY) + b"   "
    trigrams = np.ndarray(len(text_bytes), "<u4", data, strides=(1,)) << np.uint32(8)
    trigrams *= _HASH_MULTIPLIER
    trigrams >>= np.uint32(32 - _FEATURE_BITS)
    counts = np.empty((len(texts), 2**_FEATURE_BITS), np.float32)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        counts[row] = np.bincount(trigrams[start : end - 2], minlength=counts.shape[1])
    # Ignore the all-space trigram (always the last one), which digits and symbols also map to.
    counts[:, trigrams[-1]] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)
