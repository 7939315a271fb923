"""Toxicity scoring with a convolutional network over hashed word embeddings.

Every word has a randomly initialized hashed embedding. Words indicative of toxicity also get a
dedicated embedding, as do two of their prefixes, which generalize to inflected forms. Dedicated
embeddings are initialized from the ratio of toxic to clean document frequency. All embeddings are
trained jointly with the network. Thresholds are calibrated per language, and the language is
detected from the text, so a score depends on the text alone.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderflow.llm.convnet import ConvNet, Sequences
from orderflow.llm.corpus import (
    Columns,
    map_texts,
    repartition_small_input,
    slices,
    select_id_and_text,
    fetch_training_sample,
    sanitized_text,
)
from orderflow.llm.language import LanguageModel, fit_language_model
from orderflow.llm.linear import Adam, fit_logistic, sigmoid
from orderflow.llm.words import Words, tokenize_alphanumeric, run_start_mask

# Every language's calibrated threshold is mapped to this score.
REJECT_SCORE = 0.7
FILTER_WIDTHS = (1, 2, 3)

_STEM_BYTES = (4, 6)
_NUM_KEY_KINDS = 1 + len(_STEM_BYTES)
_SLOTS = 2**18
_EMBEDDING_DIM = 8
_FILTERS_PER_WIDTH = 6
_BATCH_ROWS = 32
_EMBEDDING_LEARNING_RATE = 0.1
# Filters don't activate on zero vectors, so zero-initialized embeddings would never be trained.
_INITIAL_NOISE = 0.1
# One in this many sampled rows is held out from network training to calibrate the thresholds.
_CALIBRATION_ODDS = 4
_LANGUAGE_ROWS = 1500


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier, about 19 MB regardless of the training data.

    Each slot in the first half of ``embeddings`` is dedicated to a single hash in ``owners``, so a
    hash collision can't give a harmless word a toxic word's weights. The second half is shared by
    all words.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    network: ConvNet
    languages: LanguageModel
    slope: float
    thresholds: Mapping[str, float]
    default_threshold: float

    def predict(self, texts: pa.Array) -> Columns:
        """Return ``lang_pred``, ``score`` and ``toxic`` for each text."""
        sequences = _encode_sequences(texts, self.owners, self.network.reach)
        vectors = _lookup_embeddings(self.embeddings, sequences.slots)
        margins = self.network.forward(vectors, sequences).log_odds
        languages = self.languages.predict(texts)["lang_pred"]
        thresholds = [
            self.thresholds.get(code, self.default_threshold) for code in languages
        ]
        log_odds = self.slope * (margins - thresholds) + np.log(
            REJECT_SCORE / (1 - REJECT_SCORE)
        )
        score = np.where(sequences.lengths > 0, sigmoid(log_odds), 0)
        return {"lang_pred": languages, "score": score, "toxic": score >= REJECT_SCORE}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12000,
    max_bytes: int = 2**25,
    widths: Sequence[int] = FILTER_WIDTHS,
    steps: int = 600,
) -> ToxicityModel:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1; ``docs`` has ``doc_id``, ``text`` and ``lang``.
    The sample is class-balanced as far as the data allows. Null labels and empty texts are ignored,
    texts are deduplicated, and conflicting labels resolve to toxic. If either class is missing, the
    model rejects nothing.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") == 1).alias("label")
    )
    texts = docs.select("doc_id", sanitized_text(), col("lang").cast("string"))
    sample = fetch_training_sample(texts, max_rows, max_bytes, doc_labels)
    return fit_toxicity_model(sample, widths, steps)


def fit_toxicity_model(
    sample: pa.RecordBatch, widths: Sequence[int], steps: int
) -> ToxicityModel:
    """Fit the model on a batch with ``label``, ``text`` and ``lang`` columns."""
    is_toxic = sample["label"].to_numpy(False).astype(bool)
    network = ConvNet(_EMBEDDING_DIM, widths, _FILTERS_PER_WIDTH)
    language_sample = sample.drop_null().slice(0, _LANGUAGE_ROWS)
    language_model = fit_language_model(
        language_sample["text"], language_sample["lang"]
    )
    if is_toxic.all() or not is_toxic.any():
        empty_tables = np.zeros(1, np.uint64), np.zeros((2, _EMBEDDING_DIM), np.float32)
        return ToxicityModel(*empty_tables, network, language_model, 1, {}, 0)

    owners, priors = _init_embeddings(sample)
    chunks = [chunk["text"] for chunk in slices(sample)]
    encoded = Sequences.join(
        [_encode_sequences(chunk, owners, network.reach) for chunk in chunks]
    )
    weights = np.zeros((2 * _SLOTS, _EMBEDDING_DIM), np.float32)
    weights[_SLOTS:] = np.random.default_rng(1).normal(
        0, _INITIAL_NOISE, (_SLOTS, _EMBEDDING_DIM)
    )

    def forward_batch(rows: np.ndarray):
        # Use leave-one-out priors so each text is scored like unseen data, without its own label.
        batch = encoded.take(rows)
        table_offsets = (
            np.repeat(1 + is_toxic[rows], np.diff(batch.bounds))[:, None] * _SLOTS
        )
        dedicated = batch.slots[:, :_NUM_KEY_KINDS]
        vectors = _lookup_embeddings(
            priors, dedicated + table_offsets
        ) + _lookup_embeddings(weights, batch.slots)
        return batch, network.forward(vectors, batch)

    rng = np.random.default_rng(0)
    holdout_rows, train_rows = np.split(
        rng.permutation(len(is_toxic)), [len(is_toxic) // _CALIBRATION_ODDS + 1]
    )
    optimizer = Adam(network.parameters, 0.02)
    for _ in range(steps):
        rows = rng.choice(train_rows, _BATCH_ROWS)
        batch, output = forward_batch(rows)
        errors = (sigmoid(output.log_odds) - is_toxic[rows]) / _BATCH_ROWS
        param_grads, input_grads = network.backward(output, batch, errors)
        optimizer.step(param_grads)
        words, kinds = np.nonzero(batch.slots)
        np.subtract.at(
            weights,
            batch.slots[words, kinds],
            _EMBEDDING_LEARNING_RATE * input_grads[words],
        )

    holdout_batches = np.split(
        holdout_rows, range(_BATCH_ROWS, len(holdout_rows), _BATCH_ROWS)
    )
    margins = np.concatenate(
        [forward_batch(rows)[1].log_odds for rows in holdout_batches]
    )
    lang_preds = [
        language_model.predict(sample["text"].take(rows))["lang_pred"]
        for rows in holdout_batches
    ]
    calibration = calibrate(margins, is_toxic[holdout_rows], np.concatenate(lang_preds))
    weights[:_SLOTS] += priors[:_SLOTS]
    return ToxicityModel(owners, weights, network, language_model, *calibration)


def calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, languages: np.ndarray
) -> tuple[float, dict[str, float], float]:
    """Return the log-odds slope, the per-language thresholds and the default threshold.

    A threshold is the margin at which both classes are equally likely. Languages with few examples
    are regularized toward the default.
    """
    codes = np.unique(languages)
    features = np.column_stack(
        [margins, np.ones(len(margins)), languages[:, None] == codes]
    )
    prior = np.eye(features.shape[1])[0]
    slope, bias, *offsets = fit_logistic(features, is_toxic, np.ones(len(prior)), prior)
    slope = max(slope, 0.05)
    return (
        slope,
        {code: -(bias + offset) / slope for code, offset in zip(codes, offsets)},
        -bias / slope,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score documents, returning ``doc_id``, ``lang_pred``, ``score`` and ``toxic``.

    ``score`` ranges from 0 to 1, and ``toxic`` is true at or above ``REJECT_SCORE``. Scoring uses
    the full text and no other column. Returns one row per input row, regardless of its id. Texts
    that are null or contain no words score 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        repartition_small_input(select_id_and_text(docs)),
        lambda batch: {
            "doc_id": batch["doc_id"],
            **broadcast_model.value.predict(batch["text"]),
        },
        "doc_id long, lang_pred string, score double, toxic boolean",
    )


def _hash_keys(words: Words, kind: int) -> np.ndarray:
    """Hash whole words (kind 0) or their prefixes."""
    if kind:
        words = replace(
            words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES[kind - 1])
        )
    return words.hashes(seed=kind)


def _encode_sequences(texts: pa.Array, owners: np.ndarray, reach: int) -> Sequences:
    """Encode each word as its dedicated word and prefix slots (0 if none), then its shared slot."""
    words = tokenize_alphanumeric(texts)
    keys = np.array([_hash_keys(words, kind) for kind in range(_NUM_KEY_KINDS)])
    slots = (keys & np.uint64(len(owners) - 1)).view(np.int64)
    dedicated = slots * (owners[slots] == keys)
    shared = slots[0] + len(owners)
    return Sequences.of(np.column_stack([*dedicated, shared]), words.counts, reach)


def _lookup_embeddings(embeddings: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return sum(embeddings.take(kind_slots, axis=0) for kind_slots in slots.T)


def _init_embeddings(sample: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash that owns each slot and three concatenated initial embedding tables.

    The first table counts all texts. The other two are leave-one-out variants that exclude,
    respectively, one clean and one toxic text containing the word.
    """
    owners = np.zeros(_SLOTS, np.uint64)
    owner_scores = np.zeros(_SLOTS)
    tables = np.zeros((3, _SLOTS, _EMBEDDING_DIM), np.float32)
    for kind in range(_NUM_KEY_KINDS):
        keys, toxic_counts, clean_counts, toxic_share = _document_frequencies(
            sample, kind
        )
        log_ratios = np.array(
            [
                _log_ratio(toxic_counts - t, clean_counts - c, toxic_share)
                for t, c in ((0, 0), (0, 1), (1, 0))
            ]
        )
        slots = (keys & np.uint64(_SLOTS - 1)).view(np.int64)
        scores = log_ratios[1] * toxic_counts
        order = np.lexsort((-scores, slots))
        best = order[run_start_mask(slots[order])]
        best = best[(scores[best] > owner_scores[slots[best]]) & (slots[best] > 0)]
        owners[slots[best]], owner_scores[slots[best]] = keys[best], scores[best]
        tables[:, slots[best]] = log_ratios[:, best, None] * (
            np.arange(_EMBEDDING_DIM) == kind
        )
    return owners, tables.reshape(-1, _EMBEDDING_DIM)


def _document_frequencies(
    sample: pa.RecordBatch, kind: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Compute per-class document frequencies for the keys that occur in toxic texts.

    Returns the keys, their toxic and clean counts, and the smoothed toxic share of all occurrences.
    """
    keys_by_label: dict[bool, list[np.ndarray]] = {False: [], True: []}
    for chunk in slices(sample):
        words = tokenize_alphanumeric(chunk["text"])
        keys_per_doc = np.split(_hash_keys(words, kind), words.bounds[1:-1])
        for label, doc_keys in zip(chunk["label"].to_pylist(), keys_per_doc):
            doc_keys.sort()
            keys_by_label[label].append(doc_keys[run_start_mask(doc_keys)])
    keys, toxic_counts = np.unique(
        np.concatenate(keys_by_label[True]), return_counts=True
    )
    clean_keys = np.sort(np.concatenate(keys_by_label[False]))
    clean_counts = np.searchsorted(clean_keys, keys, "right") - np.searchsorted(
        clean_keys, keys
    )
    return (
        keys,
        toxic_counts,
        clean_counts,
        (toxic_counts.sum() + 1) / (toxic_counts.sum() + len(clean_keys) + 2),
    )


def _log_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return each key's smoothed toxic-to-clean log ratio, less a noise margin and floored at 0."""
    smoothing = 1 / min(toxic_share, 1 - toxic_share)
    ratio = (toxic_counts / toxic_share + smoothing) / (
        np.maximum(clean_counts, 0) / (1 - toxic_share) + smoothing
    )
    return np.maximum(np.log(ratio / 2), 0)
