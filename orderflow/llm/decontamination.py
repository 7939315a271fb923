"""Detect benchmark contamination in training texts, using spaced seeds to allow substitutions."""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    md5,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    zip_with,
)

from orderflow.functions.arrays import sum_of_counts
from orderflow.llm.corpus import (
    Columns,
    list_array,
    map_texts,
    repartition_small_input,
    select_id_and_text,
    sanitized_text,
)
from orderflow.llm.words import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix,
    tokenize_alphanumeric,
    concat_ranges,
    run_start_mask,
)
from orderflow.operators.joins import lookup_join
from orderflow.session import materialize

# Right shifts applied to a seed to derive its bit positions in the benchmark's Bloom filter.
_PROBE_SHIFTS = (0, 18, 36)
_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 2**28


@dataclass(frozen=True)
class OverlapRule:
    """Match ``span`` consecutive words of a benchmark item with up to ``substitutions`` mismatches.

    Shorter items must match in full, with at most one substitution. Items with fewer than
    ``min_words`` words are too short to indicate contamination.
    """

    span: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if not (
            0 <= self.substitutions <= self.span - 2
            and 1 <= self.min_words <= self.span
        ):
            raise ValueError(
                "A span needs two unchanged words, and at least min_words words"
            )

    def tolerated(self, length: int) -> int:
        """Return the substitution limit for ``length`` words; a seed needs two unchanged words."""
        if length == self.span:
            return self.substitutions
        return min(self.substitutions, 1) if length > 2 else 0

    def seeds(self, hashes: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """Yield, for each mask, the spaced seed hash of every window of ``length`` words.

        Positions are assigned round-robin to ``tolerated(length) + 2`` groups, and each mask keeps
        two groups. At least one mask therefore excludes all substitutions, wherever they occur.
        """
        n_windows = max(len(hashes) - length + 1, 0)
        n_groups = 2 + self.tolerated(length)
        group_hashes = [
            np.full(n_windows, length * n_groups + group, np.uint64)
            for group in range(n_groups)
        ]
        for position in range(length):
            group_hashes[position % n_groups] *= GOLDEN_RATIO_64
            group_hashes[position % n_groups] += hashes[position : position + n_windows]
        for left, right in combinations(map(mix, group_hashes), 2):
            yield left + right


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Check documents (``doc_id``, ``text``) against benchmark items (``item_id``, ``text``).

    Words are lowercased alphanumeric runs. Both sides are joined on their seeds and each candidate
    is verified word by word, so there are no false positives or false negatives. A Bloom filter of
    at most 32 MiB drops most corpus seeds before the shuffle; the benchmark itself may be of any
    size. Passages are deduplicated across documents before verification.

    Returns ``doc_id``, ``contaminated``, ``n_overlap_words`` and ``item_ids`` (the minimum item id
    of each overlap) for each input row. Null texts and an empty benchmark produce no matches. An
    item with a null id counts as contamination but isn't listed. Rows with the same id, including
    null, get the same result. Other columns are ignored. A warning reports how many items are too
    short to check.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitized_text())
    if n_skipped := count_short_items(items, rule):
        warnings.warn(
            f"Benchmark items left unchecked for having under {rule.min_words} words: {n_skipped}",
            stacklevel=2,
        )
    item_seeds = map_texts(
        items,
        lambda batch: _extract_item_seeds(rule, batch),
        "item_id long, seed long, tested array<long>",
    )
    seed_index = materialize(
        item_seeds.groupBy("seed", "tested").agg(F.min("item_id").alias("item_id"))
    )
    n_seeds, window_lengths = seed_index.agg(
        count("*"), collect_set(size("tested"))
    ).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seed_index, n_seeds)
    )
    candidates = materialize(
        map_texts(
            repartition_small_input(select_id_and_text(docs)),
            lambda batch: _find_candidate_windows(
                rule, window_lengths or [rule.span], bloom.value, batch
            ),
            "doc_id long, word long, seeds array<long>, words array<long>",
        ).withColumn("passage", md5(to_json("words")))
    )

    mismatches = zip_with(
        "words",
        "tested",
        lambda doc_word, item_word: (doc_word != item_word).cast("int"),
    )
    max_mismatches = lit([rule.tolerated(length) for length in range(rule.span + 1)])[
        size("tested")
    ]
    matched_passages = materialize(
        candidates.select("passage", "words", "seeds")
        .distinct()
        .withColumn("seed", explode("seeds"))
        .join(seed_index, "seed")
        .filter(
            (size("words") == size("tested"))
            & (sum_of_counts(mismatches) <= max_mismatches)
        )
        .groupBy("passage")
        .agg(F.min("item_id").alias("item_id"))
    )
    end = col("word") + size("words")
    candidate_spans = candidates.select("doc_id", "passage", "word", end.alias("end"))
    contaminated_docs = (
        lookup_join(candidate_spans, matched_passages, ["passage"])
        .groupBy(col("doc_id").alias("leaking_id"))
        .agg(
            _count_covered_words(sort_array(collect_set(struct("word", "end")))).alias(
                "covered"
            ),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    doc_ids = select_id_and_text(docs).select("doc_id")
    return doc_ids.join(
        contaminated_docs, col("doc_id").eqNullSafe(col("leaking_id")), "left"
    ).select(
        "doc_id",
        col("covered").isNotNull().alias("contaminated"),
        coalesce("covered", lit(0)).alias("n_overlap_words"),
        coalesce("items", array()).alias("item_ids"),
    )


def count_short_items(benchmark: DataFrame, rule: OverlapRule = OverlapRule()) -> int:
    """Count the items whose ``text`` is null or has fewer than ``rule.min_words`` words."""
    word_counts = map_texts(
        benchmark.select(sanitized_text()),
        lambda batch: {"n_words": tokenize_alphanumeric(batch["text"]).counts},
        "n_words long",
    )
    return word_counts.filter(col("n_words") < rule.min_words).count()


def _extract_item_seeds(rule: OverlapRule, batch: pa.RecordBatch) -> Columns:
    """Return every seed of the benchmark items, with the word hashes of its window."""
    words = tokenize_alphanumeric(batch["text"])
    hashes = words.hashes()
    lengths = np.minimum(words.counts, rule.span)
    seed_chunks = []
    for length in range(rule.min_words, rule.span + 1):
        rows, starts = words.windows(length)
        rows, starts = rows[lengths[rows] == length], starts[lengths[rows] == length]
        seed_chunks += [
            (rows, starts, seeds[starts]) for seeds in rule.seeds(hashes, length)
        ]
    rows, starts, seeds = map(np.concatenate, zip(*seed_chunks))
    return {
        "item_id": batch["item_id"].take(rows),
        "seed": seeds.view(np.int64),
        "tested": _window_words(hashes, starts, lengths[rows]),
    }


def _find_candidate_windows(
    rule: OverlapRule,
    window_lengths: Sequence[int],
    bloom: np.ndarray,
    batch: pa.RecordBatch,
) -> Columns:
    """Return the document windows with at least one seed that passes the Bloom filter."""
    words = tokenize_alphanumeric(batch["text"])
    hashes, candidates = words.hashes(), []
    for length in window_lengths:
        for seeds in rule.seeds(hashes, length):
            starts = _probe_bloom_filter(bloom, seeds)
            candidates.append(
                np.stack(
                    [starts, np.full_like(starts, length), seeds[starts].view("i8")]
                )
            )
    starts, lengths, seeds = np.hstack(candidates)
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    order = np.lexsort((lengths, starts))
    order = order[(starts + lengths <= words.bounds[rows + 1])[order]]
    run_starts = np.flatnonzero(run_start_mask(starts[order], lengths[order]))
    rows, starts, lengths = (
        column[order[run_starts]] for column in (rows, starts, lengths)
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        "word": starts - words.bounds[rows],
        "seeds": list_array(seeds[order], np.append(run_starts, len(order))),
        "words": _window_words(hashes, starts, lengths),
    }


def _window_words(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return list_array(
        hashes[concat_ranges(starts, lengths)].view(np.int64),
        counts_to_offsets(lengths),
    )


def _build_bloom_filter(seed_index: DataFrame, n_seeds: int) -> np.ndarray:
    """Compute the Bloom filter's bits on the executors and collect them as 64-bit words."""
    n_bits = min(_FILTER_BITS_PER_SEED << n_seeds.bit_length(), _MAX_FILTER_BITS)
    probes = (
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    bitmasks = (
        seed_index.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).cast("int").alias("place"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass every probe."""

    def probe(values: np.ndarray) -> np.ndarray:
        bit = (values & np.uint64(8 * len(bloom) - 1)).view(np.int64)
        return np.flatnonzero(
            (bloom.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1).view(bool)
        )

    indices = probe(seeds)
    for shift in _PROBE_SHIFTS[1:]:
        indices = indices[probe(seeds[indices] >> np.uint64(shift))]
    return indices


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``[word, end)`` spans, which must be sorted ascending."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        n_new_words = end - greatest(acc["end"], span["word"])
        return struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("words"), zero.alias("end")), merge_span)[
        "words"
    ]
