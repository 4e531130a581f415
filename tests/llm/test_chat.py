"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import re
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import collect_sorted_rows
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text
from touchline.llm import chat
from touchline.llm.chat import (
    WindowBudget,
    Turn,
    choose_spans,
    digest_conversations,
    format_conversations,
    parse_turns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = [
    chat.TURN,
    chat.TEXT,
    chat.END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "|", ">", "[", "\n", "s"])
).map("".join)


def get_span_labels(token_counts, budget):
    """Return the turn labels of each span. A label combines role and turn number, e.g. ``u1``."""
    roles = {"s": "system", "u": "user", "a": "assistant"}
    turns = [
        Turn(roles[label[0]], label, n_tokens)
        for label, n_tokens in token_counts.items()
    ]
    return [
        tuple(" ".join(turn.written for turn in part) for part in span)
        for span in choose_spans(turns, budget)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None, database=None)
@given(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)
def test_escaping_prevents_control_token_injection(role, text):
    assert not any(token in chat.escape(text) for token in CONTROL_TOKENS)
    assert parse_turns(chat.write_turn(role, text) * 2) == [(role, text)] * 2


def test_windows_include_system_turn_and_limited_history():
    token_counts = {"s": 2, "u1": 2, "a1": 2, "u2": 3, "a2": 2, "u3": 1, "a3": 1}
    assert get_span_labels(token_counts, WindowBudget(10, history_turns=1)) == [
        ("", "s u1 a1"),
        ("s a1", "u2 a2"),
        ("s a2", "u3 a3"),
    ]
    assert get_span_labels(token_counts, WindowBudget(10, history_tokens=1)) == [
        ("", "s u1 a1"),
        ("s", "u2 a2 u3 a3"),
    ]
    assert get_span_labels(token_counts, WindowBudget(13)) == [
        ("", "s u1 a1 u2 a2 u3 a3")
    ]


def test_history_is_dropped_to_fit_budget_and_oversized_turn_is_not_split():
    token_counts = {"s": 2, "u1": 3, "a1": 7, "u2": 50, "a2": 1}
    assert get_span_labels(token_counts, WindowBudget(10)) == [
        ("", "s u1"),
        ("s", "a1"),
        ("s", "u2"),
        ("s", "a2"),
    ]


def test_long_conversation_spans_partitions_and_preserves_context(
    table, byte_bpe, uncoalesced
):
    messages = [("system", "Be brief.")] + [
        (("user", "assistant")[n % 2], f"{n} {generate_text(n, n % 9)}")
        for n in range(300)
    ]
    turns = table(
        TURNS_SCHEMA,
        [(1, turn_no, *turn) for turn_no, turn in enumerate(messages, -20)],
    )
    windows = format_conversations(
        turns, byte_bpe, WindowBudget(200, history_turns=1, segment_turns=16)
    )
    assert windows.selectExpr("spark_partition_id()").distinct().count() > 4

    tokenizer = Tokenizer.from_file(byte_bpe)
    seen_turns = []
    for window in windows.orderBy("segment", "number").collect():
        parsed = parse_turns(window.text)
        context_turns, new_turns = (
            parsed[: window.n_repeated],
            parsed[window.n_repeated :],
        )
        assert context_turns == seen_turns[:1] + seen_turns[-1:]
        assert window.n_tokens == len(tokenizer.encode(window.text).ids) <= 200
        assert [window.text[start:end] for start, end in window.loss_spans] == [
            t for r, t in new_turns if r == "assistant"
        ]
        seen_turns += new_turns
    assert seen_turns == messages


def test_turns_and_targets_round_trip_exactly_once(table, byte_bpe):
    records = [
        (1, turn_no, "assistant", text)
        for turn_no, text in enumerate([*EDGE_CASE_TEXTS, *CONTROL_TOKENS, "\\"])
    ]
    records += [
        (2, None, "assistant", "last"),
        (2, 10**15, None, "b"),
        (2, -3, chat.TEXT, generate_text(1, 50_000)),
    ]
    records += [
        (3, 0, "system", "rules"),
        *((3, 255, "assistant", str(i % 4000)) for i in range(9000)),
    ]
    records += [
        (3, 256, "user", "next"),
        (None, 0, "system", "no id"),
        (None, 999, "assistant", "far"),
    ]
    turns = table(TURNS_SCHEMA, records).selectExpr(
        "*", "'mine' AS segment", "1 AS is_context"
    )
    windows = format_conversations(turns, byte_bpe)

    expected = []
    normalized = (
        (str(conv), 2**63 if turn_no is None else turn_no, role or "", text or "")
        for conv, turn_no, role, text in records
    )
    for conv_id, conv_turns in groupby(sorted(normalized), lambda turn: turn[0]):
        messages = [turn[2:] for turn in conv_turns]
        targets = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (conv_id, len(messages), sha256(transcript), len(targets), sha256(targets))
        )
    assert (
        sorted(
            (str(row[0]), *row[1:5])
            for row in collect_sorted_rows(digest_conversations(windows))
        )
        == expected
    )
    assert all(
        re.match(r"<\|turn\|>system", text)
        for (text,) in collect_sorted_rows(
            windows.filter("nvl(conv_id, 3) = 3"), "text"
        )
    )


def test_empty_input_returns_no_windows(table, byte_bpe):
    assert digest_conversations(
        format_conversations(table(TURNS_SCHEMA, []), byte_bpe)
    ).isEmpty()
