"""Mix sources to target weights using weighted sampling without replacement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderflow.llm.corpus import quoted_columns, repartition_small_input, sanitized_text
from orderflow.llm.words import WORD_PATTERN
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordering import with_window_columns, row_counter
from orderflow.session import materialize

MIN_QUALITY = 1e-6

Weights = Mapping[str | None, float] | Sequence[float]


def prose_quality_weight(text: Column) -> Column:
    """Return a heuristic quality weight: the fraction of non-noise characters, to the fourth power."""
    noise_count = regexp_count(text, lit(r"[A-Z0-9!#$%&*<>|]"))
    return F.pow(1 - try_divide(noise_count, length(text)), 4)


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each (``doc_id``, ``text``, ``source``) row to sample.

    A budget of ``scale`` times the total word count is split across sources by ``weights``: either
    a mapping by name, with 0 for unlisted sources, or a sequence cycled over the sources in code
    point order, nulls last. Each ``target`` is capped at ``max_epochs`` times ``source_size``, and
    the excess is redistributed to the other sources.

    Each source is repeated for as many full epochs as its target allows. For the remainder, its
    documents are sorted by exponential keys (Efraimidis and Spirakis, 2006) divided by ``quality``
    and selected up to the prefix sum nearest the target. Documents are never split, so a source's
    ``taken`` word count is within half a document of its target. Keys are hash-based, so the
    result is deterministic.

    Returns one row per input row, including duplicates and null ids. Texts without words have
    ``size`` 0 and are never sampled. Rows with null or non-positive quality are sampled last.
    ``quality`` may reference any column of ``docs``; other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, scale, max_epochs) < 0:
        raise ValueError(
            "A mixture needs weights, and no negative weight, scale or epochs"
        )
    quality_weight = (
        prose_quality_weight(sanitized_text()) if quality is None else quality
    ).cast("double")
    doc_stats = materialize(
        repartition_small_input(docs).select(
            "doc_id",
            struct(col("source").cast("string").alias("name")).alias("source"),
            regexp_count(sanitized_text(), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            greatest(nanvl(quality_weight, lit(0.0)), lit(MIN_QUALITY)).alias(
                "quality"
            ),
        )
    )
    sources = materialize(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _compute_source_targets(
        materialize(_add_source_weights(sources, weights)), scale, max_epochs
    )

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 11) + 0.5
    ) / 2**53
    keyed = doc_stats.withColumn("key", -log(uniform) / col("quality"))
    running_totals = with_window_columns(
        keyed, ["source"], ["key", "doc_id"], {"reached": col("size")}
    )
    full_epochs = floor(try_divide("target", "source_size"))
    is_sampled = col("reached") - col("size") / 2 <= col("target") - full_epochs * col(
        "source_size"
    )
    copies = when(col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return lookup_join(
        running_totals, targets, ["source"], skewed_like=doc_stats
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        col("source.name").alias("source"),
        "quality",
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``plan`` specifies. Ids must be unique."""
    copies_col = max(docs.columns, key=len) + "_copies"
    copy_counts = materialize(plan.filter(col("copies") > 0).select("doc_id", "copies"))
    joined = lookup_join(docs, copy_counts.toDF("doc_id", copies_col), ["doc_id"])
    return joined.withColumn(copies_col, explode(sequence(lit(1), copies_col))).select(
        quoted_columns(docs)
    )


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_sources = sources.sparkSession.createDataFrame(
            [((name,), float(weight)) for name, weight in weights.items()],
            "source struct<name: string>, weight double",
        )
        return sources.join(named_sources, "source", "left").fillna({"weight": 0.0})
    named_sources = sources.withColumn("unnamed", col("source.name").isNull())
    ranked = with_window_columns(
        named_sources, [], ["unnamed", "source"], {"rank": row_counter()}
    )
    weight = lit([float(w) for w in weights])[(col("rank") - 1) % len(weights)]
    return ranked.select("source", "source_size", weight.alias("weight"))


def _compute_source_targets(
    sources: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until no new source is capped."""
    cap = max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        remaining_budget = scale * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = least(cap, words_per_weight * col("weight")).cast("double")
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight
