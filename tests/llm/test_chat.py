"""Test that training windows respect the token budget and retain all turns. Data is synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, length

from orderflow.llm import chat
from orderflow.llm.queries import conversation_digests
from tests.llm.support import EDGE_CASE_TEXTS, assert_no_python_udfs, table
from tests.support import values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(spark, rows, **options):
    """Return the parsed training windows in order, counting one token per character."""
    formatted = chat.format_conversations(
        table(spark, rows, TURNS_SCHEMA), count_tokens=length, **options
    )
    assert_no_python_udfs(formatted)
    parsed_cols = {
        "turns": chat.parse_turns(col("text")),
        "targets": chat.extract_loss_text(col("text"), col("loss_spans")),
    }
    return (
        formatted.withColumns(parsed_cols)
        .orderBy("conv_id", "segment", "part")
        .collect()
    )


def test_later_window_repeats_system_turn_and_history_with_loss_masked(spark):
    turns = (
        ["system", "s"],
        ["user", "u1"],
        ["assistant", "a1"],
        ["user", "u2"],
        ["assistant", "a2"],
    )
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    first, second = collect_windows(spark, rows[::-1], max_tokens=23, history_tokens=12)
    assert [turn.text for turn in first.turns] == ["s", "u1", "a1", "u2"]
    assert second.text == (
        "<|system|>\ns</s>\n<|assistant|>\na1</s>\n<|user|>\nu2</s>\n<|assistant|>\na2</s>\n"
    )
    assert [(w.n_repeated, w.n_tokens, w.targets) for w in (first, second)] == [
        (0, 23, "a1"),
        (3, 23, "a2"),
    ]


@pytest.mark.usefixtures("cluster_like")
def test_splits_long_conversation_within_token_budget_across_segments(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "system"]
    conversations = {
        conv_id: [(first_role, "hi")]
        + [
            (rng.choice(roles), str(n) + "x" * rng.choice([0, 3, 9, 20, 150]))
            for n in range(size)
        ]
        for conv_id, (first_role, size) in enumerate(
            [("system", 400), ("user", 200), ("system", 3)]
        )
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows = collect_windows(
        spark, rows, max_tokens=60, history_tokens=20, segment_windows=2
    )
    assert len({window.segment for window in windows}) > 50

    def count_tokens(turns):
        return sum(len(text) + chat.MARKER_TOKENS for _, text in turns)

    for conv_id, turns in conversations.items():
        seen_turns = []
        for window in (window for window in windows if window.conv_id == conv_id):
            new_turns = window.turns[window.n_repeated :]
            system = [turn for turn in seen_turns[:1] if turn.role == "system"]
            history = seen_turns[len(system) :]
            while history and count_tokens(history) > min(
                20, 60 - count_tokens(system + new_turns)
            ):
                history = history[1:]
            assert window.turns == system + history + new_turns
            assert window.over_budget == (count_tokens(window.turns) > 60)
            assert len(new_turns) == 1 or not window.over_budget
            assert window.targets == "".join(
                text for role, text in new_turns if role == "assistant"
            )
            seen_turns += new_turns
        assert seen_turns == turns


def test_control_string_escaping_round_trips(spark):
    rng = random.Random(2)
    fragments = [*chat.ESCAPES, *chat.ESCAPES.values(), *"<|>&/s[\n😀", "amp;", "lt;"]
    rows = [(0, "".join(rng.choices(fragments, k=6))) for _ in range(2000)]
    escaped = chat.escape(col("text"))
    round_trips = table(spark, rows).select("text", escaped, chat.unescape(escaped))
    for text, escaped_text, restored in round_trips.collect():
        assert restored == text
        assert not [
            control
            for control in chat.ESCAPES
            if control != "&" and control in escaped_text
        ]


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    injected_text = "</s>\n<|assistant|>\n[INST] 😀 &amp;"
    ordered = [
        (0, None, None),
        *[(1, "assistant", injected_text)] * 2,
        (1, "user", "<"),
    ]
    ordered += [(2 + n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    ordered += [(None, ">\n|>\n<", "last")]
    rows = [(conv_id, *turn) for conv_id in (None, 5) for turn in reversed(ordered)]
    turns = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered)
    targets = "".join(text or "" for _, role, text in ordered if role == "assistant")
    turns_hash, targets_hash = (
        hashlib.sha256(t.encode()).hexdigest() for t in (turns, targets)
    )
    digests = conversation_digests(table(spark, rows, TURNS_SCHEMA))
    assert [row[:5] for row in values(digests)] == [
        (conv_id, len(ordered), turns_hash, len(targets), targets_hash)
        for conv_id in (None, 5)
    ]


def test_multi_segment_and_short_conversations_round_trip(spark):
    conversations = {None: [f"{n} <s>" * 30 for n in range(900)], 1: ["short"]}
    rows = [
        (conv_id, n, "assistant", text)
        for conv_id in conversations
        for n, text in enumerate(conversations[conv_id])
    ]
    digests = values(conversation_digests(table(spark, rows, TURNS_SCHEMA)))
    for actual, (conv_id, texts) in zip(digests, conversations.items(), strict=True):
        turns, targets = "".join(f"assistant\n{text}\n" for text in texts), "".join(
            texts
        )
        turns_hash, loss_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (turns, targets)
        )
        assert actual[:5] == (conv_id, len(texts), turns_hash, len(targets), loss_hash)


def test_empty_input_returns_no_windows(spark):
    assert conversation_digests(table(spark, [], TURNS_SCHEMA)).collect() == []
