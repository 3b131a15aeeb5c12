"""Tests for chat formatting and windowing. All conversations are synthetic."""

import hashlib

import pyarrow as pa
import pytest

from postflow.llm.chat import (
    WindowConfig,
    format_conversations,
    plan_windows,
    compute_conversation_digests,
)
from postflow.llm.chat_template import escape, parse_turns, unescape
from tests.llm.corpora import make_random_text, prose
from tests.running import spark_run

RULES = WindowConfig(budget=150, history_turns=2, segment_turns=8)
CONTROL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "\n",
    "assistant",
    "😀",
]


def make_turns(num_turns):
    return [
        (("user", "assistant")[turn % 2], prose(turn, 8)) for turn in range(num_turns)
    ]


CONVERSATIONS = {
    1: [("system", "Be brief."), *make_turns(60)],
    2: [*make_turns(6), ("system", "A late rule."), *make_turns(9)],
    3: [
        (("user", "assistant")[seed % 2], make_random_text(seed, CONTROL_FRAGMENTS, 9))
        for seed in range(8)
    ],
    4: [("user", prose(1, 5_000)), ("assistant", ""), ("odd\n<|role", "x")],
}
EDGE_CASE_ROWS = [
    (5, None, "assistant", "last"),
    (5, 0, "user", "b"),
    (5, 0, "user", "a"),
    (5, 0, "user", "a"),
    (5, 1, None, None),
    (None, 0, "user", "lost"),
]
EXPECTED = CONVERSATIONS | {
    5: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("assistant", "last")]
}


def table(spark, rows):
    dtypes = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    columns = {
        name: pa.array([row[i] for row in rows], dtypes[name])
        for i, name in enumerate(dtypes)
    }
    return spark.createDataFrame(pa.table(columns | {"order": columns["role"]}))


@spark_run
def formatted(spark):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in CONVERSATIONS.items()
        for i, turn in enumerate(turns)
    ]
    windows = format_conversations(
        table(spark, [*EDGE_CASE_ROWS, *reversed(rows)]), RULES
    )
    results = (
        windows,
        compute_conversation_digests(windows),
        compute_conversation_digests(windows.repartition(5, "first_turn")),
    )
    return [sorted(df.collect()) for df in results]


@spark_run
def windows_of_nothing(spark):
    return compute_conversation_digests(
        format_conversations(table(spark, []))
    ).collect()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_round_trip_and_each_response_is_a_target_once(formatted):
    expected = []
    for conv_id, turns in EXPECTED.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        responses = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(responses), digest(responses))
        )
    assert [row[:5] for row in formatted[1]] == expected


def test_digests_are_independent_of_partitioning(formatted):
    assert formatted[2] == formatted[1]


def test_later_windows_include_system_turn_and_recent_history(formatted):
    for window in (row for row in formatted[0] if row.conv_id < 3 and row.first_turn):
        turns = CONVERSATIONS[window.conv_id]
        system_turns = turns[:1] if window.conv_id == 1 else []
        history = turns[window.first_turn - 2 : window.first_turn]
        assert (
            parse_turns(window.text)[: window.context_turns] == system_turns + history
        )


def test_only_single_oversized_turn_exceeds_token_budget(formatted):
    over_budget = [row[:2] for row in formatted[0] if row.n_tokens > RULES.budget]
    assert (
        over_budget == [row[:2] for row in formatted[0] if row.over_budget] == [(4, 0)]
    )


def test_history_is_truncated_to_fit_new_turn():
    assert list(
        plan_windows([10, 40, 40, 40, 80, 95], 0, 1, WindowConfig(budget=100))
    ) == [
        ([], range(0, 3)),
        ([0, 2], range(3, 4)),
        ([0], range(4, 5)),
        ([0], range(5, 6)),
    ]


def test_escape_round_trips_and_leaves_no_control_tokens():
    for text in (
        make_random_text(seed, CONTROL_FRAGMENTS, 12) for seed in range(2_000)
    ):
        assert "<|" not in escape(text)
        assert unescape(escape(text)) == text


def test_rejects_history_as_long_as_segment():
    with pytest.raises(ValueError, match="shorter than a segment"):
        WindowConfig(history_turns=8, segment_turns=8)


def test_empty_input_produces_no_windows(windows_of_nothing):
    assert windows_of_nothing == []
