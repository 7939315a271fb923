"""Text quality filters based on per-language reference histograms, using only DataFrame functions.

Symbol-heavy text, all-caps text and keyword lists differ from prose in their distributions of
character classes and common words. Both histograms are compared with a language's reference using
the Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    find_in_set,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    median,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from orderflow.functions.arrays import evaluate_once, let
from orderflow.llm.corpus import repartition_small_input, sanitized_text
from orderflow.llm.words import WORD_PATTERN
from orderflow.operators.joins import choose_lookup_join
from orderflow.session import materialize

# Character classes counted after the space: lowercase, uppercase, caseless letters, digits, and
# prose punctuation and line breaks. All remaining characters fall into a final catch-all class.
CHARACTER_CLASSES = (
    r"\p{Ll}",
    r"\p{Lu}\p{Lt}",
    r"\p{L}\p{M}",
    r"\p{N}",
    r".,;:?'\x22()\p{Pd}\p{Pi}\p{Pf}、。，\s\p{Z}",
)
# Characters counted as symbols. All of them belong to the catch-all class.
SYMBOLS = "#*$%&|<>"
# Window size in words for repetition detection; must be a power of two.
REPEAT_WINDOW = 8

_CLASSES = range(len(CHARACTER_CLASSES) + 2)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds, and the minimum text lengths for the histogram checks."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.18
    max_word_distance: float = 0.25
    class_guard_chars: int = 100
    word_guard_words: int = 50


def fit_reference_histograms(docs: DataFrame, num_common_words: int = 24) -> DataFrame:
    """Compute reference histograms of ``text`` per ``lang``, treating null as its own language.

    Each character class uses its median share per text, which is robust to low-quality documents.
    Common words are lowercased letter sequences, with frequency ties broken by code point.

    Returns one row per language with at least one such word: ``lang``, ``class_shares``,
    ``common_words`` and ``word_shares``, whose last element is the share of all other words.
    """
    texts = repartition_small_input(
        docs.select(col("lang").cast("string"), sanitized_text())
    )
    class_counts = texts.select(
        "lang", evaluate_once(_class_counts(col("text"))).alias("counts")
    )
    # Quantize shares to 1/10,000 to keep the aggregation state of the exact median small.
    quantized_shares = (
        floor(try_divide(col("counts")[i], _array_sum("counts")) * 10_000)
        for i in _CLASSES
    )
    medians = array(*(median(share) + 0.5 for share in quantized_shares))
    class_medians = class_counts.groupBy("lang").agg(medians.alias("medians"))
    tokenized = texts.select(
        "lang", evaluate_once(_extract_terms(col("text"))).alias("terms")
    )
    # A null sentinel counts all words, so it ranks first and holds the language's total.
    words = tokenized.withColumn("size", size("terms")).select(
        "lang", "size", explode(array_append("terms", None)).alias("word")
    )
    frequency = F.sum(when(col("word").isNull(), col("size")).otherwise(1))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "word"))
    top_words = (
        words.groupBy("lang", "word")
        .agg(frequency.alias("uses"))
        .withColumn("rank", rank)
        .filter(col("rank") <= num_common_words + 1)
        .groupBy(col("lang").alias("language"))
        .agg(sort_array(collect_list(struct("rank", "word", "uses"))).alias("leading"))
    )
    language_stats = top_words.filter(size("leading") > 1).join(
        class_medians, col("lang").eqNullSafe(col("language"))
    )
    total = col("leading")[0]
    common = F.slice("leading", 2, num_common_words)
    word_counts = array_append(
        common["uses"], total["uses"] - _array_sum(common["uses"]).cast("long")
    )
    return materialize(
        language_stats.select(
            "lang",
            _normalize_counts(col("medians")).alias("class_shares"),
            common["word"].alias("common_words"),
            _normalize_counts(word_counts).alias("word_shares"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute counts, distances and a ``kept`` flag per row of ``doc_id``, ``text`` and ``lang``.

    ``base_failed`` flags texts with too few words, or too many words in repeated 8-grams. Any other
    text is kept if it is close to its language's reference or, as a fallback, to any other, so a
    missing or wrong language label never drops a text. ``reference`` is the language used.
    A histogram check is skipped below its minimum length, and thresholds are relaxed for shorter
    texts to allow for sampling noise. Without references, only the base rules apply.

    Null text is treated as empty and fails the base rules. Rows are evaluated independently,
    regardless of id, and other columns are ignored. ``references`` can be any size; only texts
    that don't match their own reference are materialized and compared with all of them.
    """
    text, char_counts = col("text"), col("chars")
    texts = repartition_small_input(
        docs.select("doc_id", col("lang").cast("string"), sanitized_text())
    )
    features = struct(
        let(_split_words(text), _word_stats).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        _class_counts(text, (*CHARACTER_CLASSES, SYMBOLS)).alias("chars"),
    )
    # Symbols are counted in the few unclassified characters; add them back to the catch-all class.
    *named_classes, catch_all = _CLASSES
    class_counts = array(
        *(char_counts[i] for i in named_classes),
        char_counts[catch_all] + char_counts[catch_all + 1],
    )
    counts = {
        "n_words": coalesce("words.count", lit(0)),
        "word_chars": coalesce("words.chars", lit(0)),
        "n_symbols": coalesce(char_counts[catch_all], lit(0)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("words.repeated"),
    }
    metrics = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _reference_distances(_extract_terms(text), counts["n_words"], thresholds).alias(
            "fit"
        ),
    )
    # The size of nested rows can't be estimated directly, so use their JSON as a proxy.
    join_fn = choose_lookup_join(references.select(to_json(struct("*")).alias("json")))
    joined = join_fn(texts, references, ["lang"], "left")
    # Use a generator so that predicate pushdown can't copy these expressions into a later filter.
    with_features = joined.select("*", inline(array(features))).withColumn(
        "classes", class_counts
    )
    matches_reference = coalesce(col("fit.strain") <= 1, lit(False))
    initial_scores = materialize(
        with_features.select("doc_id", "text", "classes", inline(array(metrics)))
        .withColumns(
            {name: when(~matches_reference, col(name)) for name in ("text", "classes")}
        )
        .withColumn("row", monotonically_increasing_id())
    )

    # Cross join the unmatched texts with all references using a constant join key.
    unmatched = (
        initial_scores.filter(~matches_reference)
        .withColumn("terms", evaluate_once(_extract_terms(text)))
        .drop("text")
    )
    join_inputs = (df.withColumn("any", lit(0)) for df in (unmatched, references))
    fallback_fit = _reference_distances(col("terms"), col("n_words"), thresholds)
    best_matches = (
        join_fn(*join_inputs, ["any"], "left")
        .select("row", "doc_id", *counts, evaluate_once(fallback_fit).alias("fit"))
        .groupBy("row", "doc_id", *counts)
        .agg(F.min("fit").alias("fit"))
    )
    final_scores = (
        initial_scores.filter(matches_reference)
        .select(*best_matches.columns)
        .unionByName(best_matches)
    )
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | too_repetitive
    return final_scores.select(
        "doc_id",
        *counts,
        base_failed.alias("base_failed"),
        (~base_failed & coalesce(col("fit.strain") <= 1, lit(True))).alias("kept"),
        "fit.reference",
        "fit.class_distance",
        "fit.word_distance",
    )


def jensen_shannon(counts: Column, reference_shares: Column) -> Column:
    """Return the Jensen-Shannon distance to a normalized histogram, or null if all counts are 0."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    def compute_distance(counts: Column) -> Column:
        shares = _normalize_counts(counts)
        divergence = (
            _array_sum(
                zip_with(
                    shares, reference_shares, lambda p, q: kl_term(p, q) + kl_term(q, p)
                )
            )
            / 2
        )
        return sqrt(F.abs(divergence))

    return let(counts, compute_distance)


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def _split_words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``, splitting on a single character to avoid a regex."""
    for whitespace in "\t\n\x0b\x0c\r":
        text = replace(text, lit(whitespace), lit(" "))
    return F.filter(split(text, " "), lambda word: octet_length(word) > 0)


def _extract_terms(text: Column) -> Column:
    """Extract terms for the common-word histogram, ignoring case and punctuation."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def _class_counts(text: Column, classes: Sequence[str] = CHARACTER_CLASSES) -> Column:
    """Count each class by stripping it in turn, so only the first two steps scan most of the text."""

    def count_stripped(
        text: Column, stripped: Column, remaining_classes: Sequence[str]
    ) -> Column:
        def build_counts(remainder: Column) -> Column:
            remaining_counts = array(length(remainder))
            if remaining_classes:
                remaining_counts = count_stripped(
                    remainder,
                    regexp_replace(remainder, f"[{remaining_classes[0]}]+", ""),
                    remaining_classes[1:],
                )
            return array_prepend(remaining_counts, length(text) - length(remainder))

        return let(stripped, build_counts)

    return count_stripped(text, replace(text, lit(" ")), classes)


def _word_counts(words: Column, common_words: Column) -> Column:
    """Count each common word in ``words``, and append the count of all other words."""
    all_ranks = sequence(lit(0), size(common_words))

    def rank_words(common_words_csv: Column) -> Column:
        return transform(words, lambda word: find_in_set(word, common_words_csv))

    def find_run_starts(sorted_ranks: Column) -> Column:
        return transform(all_ranks, lambda rank: array_position(sorted_ranks, rank))

    def starts_to_counts(starts: Column) -> Column:
        return transform(common_words, lambda _, i: starts[i] - starts[i + 1] - 1)

    def count_ranks(ranks: Column) -> Column:
        # Pad with one of each rank so all have a run. Short runs come first, so searches end early.
        sorted_ranks = sort_array(concat(array_remove(ranks, 0), all_ranks), asc=False)
        common_counts = let(let(sorted_ranks, find_run_starts), starts_to_counts)
        return let(
            common_counts,
            lambda counts: array_append(
                counts, size(ranks) - _array_sum(counts).cast("long")
            ),
        )

    # Common words contain only letters, so a comma is a safe delimiter. Other words get rank 0.
    return let(let(concat_ws(",", common_words), rank_words), count_ranks)


def _word_stats(words: Column) -> Column:
    """Compute the word statistics for the base rules, so later steps needn't copy the array."""
    return struct(
        size(words).alias("count"),
        length(concat_ws("", words)).alias("chars"),
        _count_repeated_words(words).alias("repeated"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. Hashes are only a prefilter for the exact comparison."""
    n_windows = size(words) - REPEAT_WINDOW + 1

    def combine_hashes(hashes: Column, width: int) -> Column:
        n_pairs = size(hashes) - width
        right_hashes = F.slice(hashes, width + 1, n_pairs)
        return transform(
            right_hashes,
            lambda right_hash, i: shiftleft(right_hash, width).bitwiseXOR(hashes[i]),
        )

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_items: Column) -> Column:
            def has_duplicate(item: Column, i: Column) -> Column:
                prev_key, next_key = (
                    key(get(sorted_items, i + offset)) for offset in (-1, 1)
                )
                return (key(item) == prev_key) | (key(item) == next_key)

            return F.filter(sorted_items, has_duplicate)

        return let(sort_array(items), keep_adjacent_duplicates)

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram.alias("run"), start.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return _array_sum(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    def count_repeated(hashes: Column) -> Column:
        # Pack the hash's high bits and the window's start into one long for fast sorting.
        packed = transform(
            hashes, lambda window_hash, start: window_hash.bitwiseAND(-(2**31)) + start
        )
        candidates = find_duplicates(packed, lambda item: shiftright(item, 31))
        starts = transform(candidates, lambda item: item.bitwiseAND(2**31 - 1))
        duplicates = find_duplicates(
            transform(starts, build_ngram), lambda item: item["run"]
        )
        all_distinct = size(array_distinct(hashes)) == n_windows
        return when(all_distinct, 0).otherwise(
            let(sort_array(duplicates["at"]), count_covered_words)
        )

    window_hashes = transform(words, lambda word: xxhash64(word))
    for step in range(REPEAT_WINDOW.bit_length() - 1):
        window_hashes = let(window_hashes, partial(combine_hashes, width=2**step))
    return when(n_windows < 2, 0).otherwise(let(window_hashes, count_repeated))


def _reference_distances(
    terms: Column, n_words: Column, thresholds: QualityThresholds
) -> Column:
    """Compute the distances to the row's reference, or null if it has none.

    ``strain`` is the largest ratio of a checked distance to its threshold, so 1 is the limit.
    """
    common_words = col("common_words")

    def adjust_threshold(
        max_distance: float, bins: Column | int, sample_size: Column
    ) -> Column:
        """Relax the threshold by the divergence expected from sampling noise at this size."""
        return sqrt(
            max_distance**2 + bins / (8 * math.log(2) * greatest(sample_size, lit(1)))
        )

    def score_fit(fit: Column) -> Column:
        n_terms = fit["n_terms"]
        word_ratio = fit["word_distance"] / adjust_threshold(
            thresholds.max_word_distance, fit["bins"], n_terms
        )
        class_threshold = adjust_threshold(
            thresholds.max_class_distance, len(_CLASSES) - 1, n_words
        )
        class_ratio = fit["class_distance"] / class_threshold
        max_ratio = greatest(
            when(n_terms >= thresholds.word_guard_words, word_ratio),
            when(
                _array_sum(col("classes")) >= thresholds.class_guard_chars, class_ratio
            ),
            lit(0.0),
        )
        field_names = ("reference", "class_distance", "word_distance")
        return struct(
            max_ratio.alias("strain"), *(fit[name].alias(name) for name in field_names)
        )

    def compute_distances(word_counts: Column) -> Column:
        return struct(
            col("lang").alias("reference"),
            size(common_words).alias("bins"),
            _array_sum(word_counts).alias("n_terms"),
            jensen_shannon(col("classes"), col("class_shares")).alias("class_distance"),
            jensen_shannon(word_counts, col("word_shares")).alias("word_distance"),
        )

    fit = let(_word_counts(terms, common_words), compute_distances)
    return when(common_words.isNotNull(), let(fit, score_fit))
