"""Format conversations into token-limited training windows using only DataFrame functions.

Each turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Control strings
in roles and texts are escaped as character entities to prevent text from injecting a fake turn.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    least,
    left,
    length,
    lit,
    locate,
    posexplode,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from orderflow.functions.arrays import evaluate_once
from orderflow.llm.corpus import sanitized_text
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordering import with_window_columns
from orderflow.session import materialize

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# Per-turn token overhead for the markers and role.
MARKER_TOKENS = 4
# Control strings of this and other common chat templates, and their escaped forms.
ESCAPES = {
    "&": "&amp;",
    "<|": "&lt;|",
    "|>": "|&gt;",
    "<s>": "&lt;s>",
    "</s>": "&lt;/s>",
    "[INST]": "&#91;INST]",
    "[/INST]": "&#91;/INST]",
}

_TURN_SORT_FIELDS = ("unnumbered", "turn", "role", "text")
# Values of the ``origin`` column, in the order turns are sorted within a segment.
_CARRIED_SYSTEM, _CARRIED_HISTORY, _OWN = range(3)


def estimated_tokens(text: Column) -> Column:
    """Estimate subword tokens: one per four letters and one per other non-whitespace character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\S"))


def escape(text: Column) -> Column:
    """Escape chat template control strings."""
    for raw, escaped in ESCAPES.items():
        text = replace(text, lit(raw), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore the control strings replaced by ``escape``."""
    for raw, escaped in reversed(ESCAPES.items()):
        text = replace(text, lit(escaped), lit(raw))
    return text


def format_conversations(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    segment_windows: int = 32,
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Conversations are split at turn boundaries using cumulative token counts. Each window after the
    first repeats the initial system turn and up to ``history_tokens`` of preceding turns. The loss
    mask covers only the first occurrence of each assistant text. Turns are never split or dropped:
    a window whose single new turn doesn't fit is flagged ``over_budget``.

    Returns ``conv_id``; ``segment`` and ``part``, which order its windows; ``n_repeated``, the
    number of leading context turns; ``n_tokens``; ``over_budget``; ``text``; and ``loss_spans``
    with a zero-based ``start`` and a ``length`` in code points. Windows also end at segment
    boundaries, every ``segment_windows * max_tokens`` tokens, so that arbitrarily long
    conversations are distributed across tasks. ``is_long`` flags those longer than one segment.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    if not 0 <= history_tokens < max_tokens or segment_windows < 1:
        raise ValueError(
            "The history must be shorter than the budget, and segments not empty"
        )
    turns_with_tokens = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        sanitized_text(),
    ).withColumn("tokens", count_tokens(col("text")).cast("long") + MARKER_TOKENS)
    segments = _collect_segment_turns(
        _assign_segments(
            turns_with_tokens, segment_windows * max_tokens, history_tokens
        )
    )
    return _render_windows(
        _build_windows(segments, max_tokens, history_tokens), max_tokens
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        role_end = locate(ROLE_END, turn, len(ROLE_START) + 1)
        role = substr(left(turn, role_end - 1), lit(len(ROLE_START) + 1))
        content = substr(turn, role_end + len(ROLE_END))
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the spans of a window's text covered by the loss mask."""
    span_texts = transform(
        loss_spans, lambda span: substr(text, span["start"] + 1, span["length"])
    )
    return concat_ws("", transform(span_texts, unescape))


def _assign_segments(
    turns: DataFrame, segment_tokens: int, history_tokens: int
) -> DataFrame:
    """Add ``segment``, ``origin`` and ``is_long``, and copy context turns into later segments."""
    token_totals = turns.groupBy("conv_id").agg(F.sum("tokens").alias("total"))
    join_key = struct("conv_id").alias("key")
    long_conversations = materialize(
        token_totals.filter(col("total") > segment_tokens).select(join_key, "total")
    )
    single_segment_columns = {
        "segment": lit(0).cast("long"),
        "origin": lit(_OWN),
        "is_long": lit(False),
    }
    if long_conversations.isEmpty():
        return turns.withColumns(single_segment_columns)

    joined = lookup_join(
        turns.select("*", join_key), long_conversations, ["key"], "left"
    ).drop("key")
    is_long = col("total").isNotNull()
    with_offsets = with_window_columns(
        joined.filter(is_long), ["conv_id"], _TURN_SORT_FIELDS, {"end": col("tokens")}
    )
    start = col("end") - col("tokens")
    is_system = (start == 0) & (col("role") == "system")
    context_end = when(is_system, col("total")).otherwise(start + history_tokens)
    segment_ids = sequence(
        floor(start / segment_tokens), floor(context_end / segment_tokens)
    )
    carried_origin = when(is_system, _CARRIED_SYSTEM).otherwise(_CARRIED_HISTORY)
    exploded = with_offsets.select(
        "*", posexplode(segment_ids).alias("copy", "segment")
    ).select(
        *turns.columns,
        "segment",
        when(col("copy") == 0, _OWN).otherwise(carried_origin),
        is_long
    )
    return (
        joined.filter(~is_long)
        .drop("total")
        .withColumns(single_segment_columns)
        .union(exploded)
    )


def _collect_segment_turns(turns: DataFrame) -> DataFrame:
    """Collect each segment's ``turns`` in order, with ``start`` and ``end`` token offsets."""
    segment_window = Window.partitionBy("conv_id", "segment").orderBy(
        "origin", *_TURN_SORT_FIELDS
    )
    cumulative_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn = struct(
        (col("end") - col("tokens")).alias("start"),
        "end",
        "origin",
        escape(col("role")).alias("role"),
        escape(col("text")).alias("text"),
    )
    return (
        turns.withColumn("end", F.sum("tokens").over(cumulative_window))
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            F.max("is_long").alias("is_long"),
        )
    )


def _build_windows(
    segments: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Return one row per window with its ``turns``; the first ``n_repeated`` are context."""
    turns = col("turns")
    first_turn = turns[0]
    starts_with_system = (col("segment") == 0) & (first_turn["role"] == "system")
    has_system = starts_with_system | (first_turn["origin"] == _CARRIED_SYSTEM)
    system_tokens = when(has_system, first_turn["end"]).otherwise(0)

    def update_window_starts(starts: Column, turn: Column) -> Column:
        current_start = try_element_at(starts, lit(-1))
        context_tokens = when(
            current_start > 0, system_tokens + history_tokens
        ).otherwise(0)
        fits_budget = coalesce(
            context_tokens + turn["end"] - current_start <= max_tokens, lit(False)
        )
        skip_split = fits_budget | (turn["origin"] != _OWN)
        return when(skip_split, starts).otherwise(array_append(starts, turn["start"]))

    window_starts = aggregate(turns, array().cast("array<long>"), update_window_starts)
    windows = segments.withColumn("cuts", evaluate_once(window_starts)).select(
        "*", posexplode("cuts").alias("part", "first")
    )
    start = col("first")
    end = coalesce(get("cuts", col("part") + 1), element_at(turns, -1)["end"])
    history_budget = least(
        lit(history_tokens), max_tokens - system_tokens - (end - start)
    )

    def is_context(turn: Column) -> Column:
        is_system_or_recent = (turn["end"] <= system_tokens) | (
            turn["start"] >= start - history_budget
        )
        return (turn["start"] < start) & is_system_or_recent

    context_turns = F.filter(turns, is_context)
    new_turns = F.filter(
        turns, lambda turn: (turn["start"] >= start) & (turn["start"] < end)
    )
    return windows.select(
        "conv_id",
        "segment",
        "part",
        "is_long",
        size(context_turns).alias("n_repeated"),
        concat(context_turns, new_turns).alias("turns"),
    )


def _render_windows(windows: DataFrame, max_tokens: int) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = concat(lit(ROLE_START), turn["role"], lit(ROLE_END))
        return concat(header, turn["text"], lit(TURN_END))

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + length(turn["role"]) + len(ROLE_START + ROLE_END)
        span = struct(start.alias("start"), length(turn["text"]).alias("length"))
        is_target = (turn["role"] == "assistant") & (acc["turns"] >= col("n_repeated"))
        spans = when(is_target, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (acc["turns"] + 1).alias("turns"),
            (start + span["length"] + len(TURN_END)).alias("chars"),
            spans.alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(
        lit(0).alias("turns"), lit(0).alias("chars"), empty_spans.alias("spans")
    )
    token_count = aggregate(
        "turns",
        lit(0).cast("long"),
        lambda total, turn: total + turn["end"] - turn["start"],
    )
    return windows.withColumns(
        {
            "n_tokens": token_count,
            "over_budget": token_count > max_tokens,
            "text": concat_ws("", transform("turns", render_turn)),
            "loss_spans": aggregate("turns", initial_state, accumulate_loss_spans)[
                "spans"
            ],
        }
    ).drop("turns")
