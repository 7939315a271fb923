"""Licence notice detection using a paragraph classifier, confirmed by template matching."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    lit,
    sort_array,
    struct,
    transform,
)

from orderflow.llm.corpus import (
    Columns,
    list_array,
    map_texts,
    repartition_small_input,
    select_id_and_text,
)
from orderflow.llm.license_notices import (
    NONE,
    UNKNOWN,
    generate_training_paragraphs,
    build_templates,
)
from orderflow.llm.linear import Adam, SparseRows, softmax
from orderflow.llm.words import (
    Words,
    counts_to_offsets,
    tokenize_alphanumeric,
    run_start_mask,
    window_hashes,
)

_FINDING_FIELDS = ("paragraph", "family", "probability", "template_match")
_RESULT_SCHEMA = (
    "doc_id long, n_paragraphs long, findings "
    "array<struct<paragraph: long, family: string, probability: double, template_match: double>>"
)
# Matches the end of a wrapped line, whose paragraph continues on the next line.
_WRAPPED_LINE_PATTERN = r"[\pL\pN,][ \r]*$"
_PRESENCE_SLOTS = 2**18


class NGrams:
    """A unigram and bigram vocabulary that encodes texts as sparse binary features."""

    def __init__(
        self, texts: Sequence[str], min_texts: int = 1, also: Sequence[str] = ()
    ):
        corpus = [*texts, *also * min_texts]
        hashes, counts = np.unique(
            _hash_ngrams(_tokenize(corpus))[1], return_counts=True
        )
        self.hashes = hashes[counts >= min_texts]
        # Cheap prefilter that skips the binary search for nearly all out-of-vocabulary n-grams.
        self._present = np.zeros(_PRESENCE_SLOTS, bool)
        self._present[self._slots(self.hashes)] = True

    def features(self, words: Words) -> SparseRows:
        """Return one row per text, marking the vocabulary n-grams it contains."""
        positions, hashes = _hash_ngrams(words)
        candidates = np.flatnonzero(self._present.take(self._slots(hashes)))
        columns = np.searchsorted(self.hashes, hashes[candidates]) % len(self.hashes)
        rows = np.searchsorted(words.bounds, positions[candidates], "right") - 1
        flat_indices = np.sort(
            (rows * len(self.hashes) + columns)[
                self.hashes[columns] == hashes[candidates]
            ]
        )
        rows, columns = np.divmod(
            flat_indices[run_start_mask(flat_indices)], len(self.hashes)
        )
        offsets = np.searchsorted(rows, np.arange(len(words.bounds)))
        return SparseRows(
            columns, np.ones(len(columns), np.float32), offsets, len(self.hashes)
        )

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(_PRESENCE_SLOTS - 1)).view(np.int64)


@dataclass(frozen=True)
class LicenseModel:
    """Multinomial logistic regression over ``labels``, plus each family's template features."""

    ngrams: NGrams
    labels: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    min_probability: float
    template_labels: np.ndarray
    template_shares: np.ndarray

    def scan(self, texts: pa.Array, min_match: float) -> Columns:
        """Return ``n_paragraphs`` and ``findings`` for each text."""
        paragraphs, offsets = _split_paragraphs(texts)
        features = self.ngrams.features(paragraphs)
        probs = softmax((features.times(self.weights) + self.intercepts).astype(float))
        notice_rows = np.flatnonzero(
            probs @ (self.labels != NONE) >= self.min_probability
        )

        probs = probs[notice_rows]
        predicted = self.labels[probs.argmax(axis=1)]
        confidence = probs.max(axis=1)
        containment = features.take(notice_rows).times(self.template_shares)
        match_score = (
            (containment * (self.template_labels == predicted[:, None]))
            .max(axis=1)
            .round(4)
        )
        is_confirmed = (confidence >= self.min_probability) & (match_score >= min_match)
        family = np.where(is_confirmed, predicted, UNKNOWN)

        paragraph_index = (
            notice_rows - offsets[np.searchsorted(offsets, notice_rows, "right") - 1]
        )
        fields = [
            paragraph_index,
            pa.array(family, pa.string()),
            confidence.round(4),
            match_score,
        ]
        findings = pa.StructArray.from_arrays(fields, _FINDING_FIELDS)
        return {
            "n_paragraphs": np.diff(offsets),
            "findings": list_array(findings, np.searchsorted(notice_rows, offsets)),
        }


def train_license_model(
    examples: Iterable[tuple[str, str]] = (),
    target_precision: float = 0.999,
    steps: int = 400,
) -> LicenseModel:
    """Train on paragraphs generated from the standard notices, plus (label, text) ``examples``.

    The labels are the licence families, ``none`` and ``unknown`` (any other licence). A separate
    synthetic set calibrates the probabilities and selects the lowest threshold that achieves
    ``target_precision``. A paragraph is a notice if its total licence probability meets that
    threshold, and is ``unknown`` unless a single family meets it.
    """
    templates = [
        (family, text) for family, texts in build_templates().items() for text in texts
    ]
    template_labels, template_texts = zip(*templates)
    label_names, texts = zip(
        *generate_training_paragraphs(variants=2, seed=0), *examples
    )
    labels, targets = np.unique(label_names, return_inverse=True)
    ngrams = NGrams(texts, min_texts=5, also=template_texts)
    weights, intercepts = _fit_softmax(
        ngrams.features(_tokenize(texts)), targets, len(labels), steps
    )

    label_names, texts = zip(*generate_training_paragraphs(variants=1, seed=1))
    logits = ngrams.features(_tokenize(texts)).times(weights) + intercepts
    logit_scale, min_probability = _calibrate(
        logits, np.searchsorted(labels, label_names), target_precision
    )

    template_features = ngrams.features(_tokenize(template_texts)).dense().astype(float)
    return LicenseModel(
        ngrams,
        labels,
        weights * logit_scale,
        intercepts * logit_scale,
        min_probability,
        np.array(template_labels),
        (template_features / template_features.sum(axis=1, keepdims=True)).T,
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_match: float = 0.75
) -> DataFrame:
    """Classify every paragraph of each document, given ``doc_id`` and ``text``.

    A paragraph ends at a blank line or at a line ending in punctuation other than a comma.
    A predicted family is confirmed only if the paragraph contains at least a ``min_match`` fraction
    of the n-grams in one of that family's templates; otherwise the notice is ``unknown``.

    Returns one row per input row regardless of id, with ``doc_id``; ``license``, the family of the
    most probable confirmed notice (earliest on a tie), else ``unknown`` or ``none``; all detected
    ``licenses``; ``n_paragraphs``; and ``findings``. A null text has no paragraphs. Other columns
    are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scanned = map_texts(
        repartition_small_input(select_id_and_text(docs)),
        lambda batch: {
            "doc_id": batch["doc_id"],
            **broadcast_model.value.scan(batch["text"], min_match),
        },
        _RESULT_SCHEMA,
    )
    sortable_findings = transform(
        "findings",
        lambda f: struct(f["family"] == UNKNOWN, -f["probability"], f.alias("finding")),
    )
    return scanned.select(
        "doc_id",
        coalesce(array_min(sortable_findings)["finding"]["family"], lit(NONE)).alias(
            "license"
        ),
        sort_array(array_distinct("findings.family")).alias("licenses"),
        "n_paragraphs",
        "findings",
    )


def _tokenize(texts: Sequence[str]) -> Words:
    return tokenize_alphanumeric(pa.array(texts, pa.string()))


def _hash_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of every unigram and bigram."""
    hashes, (_, bigram_starts) = words.hashes(), words.windows(2)
    positions = np.concatenate([np.arange(len(hashes)), bigram_starts])
    return positions, np.concatenate([hashes, window_hashes(hashes, 2)[bigram_starts]])


def _split_paragraphs(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words of all non-empty paragraphs and each text's paragraph offsets."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = tokenize_alphanumeric(split_texts.values)
    line_offsets = split_texts.offsets.to_numpy()
    starts_paragraph = np.append(
        True,
        ~pc.match_substring_regex(split_texts.values, _WRAPPED_LINE_PATTERN).to_numpy(
            False
        ),
    )
    starts_paragraph[line_offsets] = True
    starts_paragraph[:-1] &= lines.counts > 0
    paragraphs = Words(
        lines.data, lines.starts, lines.ends, lines.bounds[starts_paragraph]
    )
    return paragraphs, counts_to_offsets(starts_paragraph)[line_offsets]


def _fit_softmax(
    features: SparseRows, targets: np.ndarray, num_classes: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((features.width, num_classes), "f4")
    intercepts = np.zeros(num_classes, "f4")
    optimiser = Adam([weights, intercepts], 0.05)
    rng = np.random.default_rng(0)
    for _ in range(steps):
        rows = rng.integers(len(targets), size=128)
        batch = features.take(rows).dense()
        errors = softmax(batch @ weights + intercepts)
        errors[np.arange(len(rows)), targets[rows]] -= 1
        optimiser.step(
            [batch.T @ errors / len(rows) + 1e-5 * weights, errors.mean(axis=0)]
        )
    return weights, intercepts


def _calibrate(
    logits: np.ndarray, targets: np.ndarray, target_precision: float
) -> tuple[float, float]:
    """Return the logit scale (inverse temperature) with lowest log loss and a probability threshold."""

    def log_loss(scale: float) -> float:
        return -np.log(
            softmax(logits * scale)[np.arange(len(targets)), targets] + 1e-12
        ).sum()

    logit_scale = float(min(np.geomspace(0.25, 2, 13), key=log_loss))
    confidence = softmax(logits * logit_scale).max(axis=1)
    order = np.argsort(-confidence)
    cumulative_correct = np.cumsum(logits.argmax(axis=1)[order] == targets[order])
    meets_precision = cumulative_correct >= target_precision * np.arange(
        1, len(order) + 1
    )
    return logit_scale, float(
        np.clip(confidence[order][meets_precision].min(initial=1), 0.5, 0.9)
    )
