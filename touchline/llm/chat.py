"""Format conversations into training windows of whole turns within a token budget.

A turn is serialized as ``<|turn|>role<|text|>text<|end|>`` plus a newline. Within a role or text, backslashes are
doubled, and anything resembling a control token is escaped with a backslash after its first character.

Each turn appears as a new turn in exactly one window. Later windows of a conversation start with its system turn and
recent history, and the loss mask covers only new assistant text. Long conversations are partitioned into segments by
turn number and formatted by separate tasks, each of which receives the context it needs.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.tasks import ship_library, split_batches
from touchline.llm.tokens import text_encoder

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>\n"

# Matches a backslash, or the first character of a control token from this or another common chat template.
_CONTROL_PATTERN = re.compile(r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL
)
_MAX_TURN_NUMBER = (1 << 63) - 1
_TURNS_AT_ONCE, _ROWS_PER_BATCH = 4096, 256
_WINDOWS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "number": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "n_repeated": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on tokens per window, turns and tokens of repeated history, and turn numbers per segment."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self) -> None:
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.segment_turns
        ):
            raise ValueError(
                "tokens must be positive, and the history neither negative nor as long as a segment"
            )


class Turn(NamedTuple):
    role: str
    written: str
    tokens: int
    is_context: bool = False


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def write_turn(role: str, text: str) -> str:
    return f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}"


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window back into (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def _find_first_system_turn(turns: Sequence[Turn]) -> int:
    return next(
        (i for i, turn in enumerate(turns) if turn.role == "system"), len(turns)
    )


def choose_spans(
    turns: list[Turn], budget: WindowBudget
) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Yield (repeated turns, new turns) for each window. Context-only turns must come first in ``turns``.

    History is trimmed to fit the first new turn. If the remaining turns do not all fit, the window ends on an
    assistant turn where possible.
    """
    token_offsets = [0, *accumulate(turn.tokens for turn in turns)]
    system_idx, start = _find_first_system_turn(turns), sum(
        turn.is_context for turn in turns
    )
    while start < len(turns):
        system_prefix = turns[system_idx : system_idx + 1] if system_idx < start else []
        available_tokens = budget.tokens - sum(turn.tokens for turn in system_prefix)
        history_budget = min(
            budget.history_tokens, available_tokens - turns[start].tokens
        )
        min_history_start = max(
            start - budget.history_turns, system_idx + 1 if system_prefix else 0
        )
        history_start = bisect_left(
            token_offsets,
            token_offsets[start] - history_budget,
            min_history_start,
            start,
        )
        end = max(
            bisect_right(token_offsets, token_offsets[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        if end < len(turns):
            end = next(
                (
                    stop
                    for stop in range(end, start, -1)
                    if turns[stop - 1].role == "assistant"
                ),
                end,
            )
        yield system_prefix + turns[history_start:start], turns[start:end]
        start = end


def _build_segment_windows(
    turns: Iterable[Turn], budget: WindowBudget
) -> Iterator[dict]:
    """Yield the windows of one segment. Turns are batched because duplicate turn numbers make its size unbounded."""
    context = []
    for batch in batched(turns, _TURNS_AT_ONCE):
        buffer = [*context, *batch]
        for repeated, new_turns in choose_spans(buffer, budget):
            position = sum(len(turn.written) for turn in repeated)
            spans = []
            for turn in new_turns:
                start = position + turn.written.index(TEXT) + len(TEXT)
                position = position + len(turn.written)
                if turn.role == "assistant":
                    spans.append({"start": start, "end": position - len(END)})
            yield {
                "text": "".join(turn.written for turn in repeated + new_turns),
                "n_tokens": sum(turn.tokens for turn in repeated + new_turns),
                "n_repeated": len(repeated),
                "loss_spans": spans,
            }
        system_idx, cutoff = (
            _find_first_system_turn(buffer),
            len(buffer) - budget.history_turns,
        )
        context = [
            turn._replace(is_context=True)
            for i, turn in enumerate(buffer)
            if i == system_idx or i >= cutoff
        ]


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``segment``, copying the system turn and the previous segment's last turns in as context."""
    segmented = turns.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN_NUMBER)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn(
        "segment",
        expr(
            f"turn div {budget.segment_turns:d} - int(turn % {budget.segment_turns:d} < 0)"
        ),
    )

    is_segment_tail = (
        pmod("turn", lit(budget.segment_turns))
        >= budget.segment_turns - budget.history_turns
    )
    history = segmented.where(is_segment_tail).withColumn("segment", col("segment") + 1)
    first_turn = F.min(struct("segment", "turn", "role", "text")).alias("system")
    system_turns = (
        segmented.where(col("role") == "system")
        .groupBy(col("conv_id").alias("owner"))
        .agg(first_turn)
    )
    system_context = (
        segmented.select("conv_id", "segment")
        .distinct()
        .join(system_turns, expr("conv_id <=> owner"))
        .where(col("segment") > col("system.segment"))
        .select("conv_id", "system.turn", "system.role", "system.text", "segment")
    )
    context = history.unionByName(system_context).distinct()
    return segmented.withColumn("is_context", lit(False)).unionByName(
        context.withColumn("is_context", lit(True))
    )


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch), schema)
        for batch in batched(records, _ROWS_PER_BATCH)
    )


def format_conversations(
    turns: DataFrame, tokenizer: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format turns with columns ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    ``segment`` and ``number`` order the windows within a ``conv_id``. ``text`` contains ``n_tokens`` tokens, and its
    first ``n_repeated`` turns are context. ``loss_spans`` are the code point ranges to train on. Turns are never
    truncated: one that does not fit alongside the system turn gets its own window, which exceeds the budget.

    Null roles and texts are treated as empty, null turn numbers sort last, and null IDs form one conversation. Rows
    with duplicate turn numbers are all kept, ordered by role and text. Other columns are ignored, and empty input
    produces no windows.
    """

    def tokenize_turns(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Turn]]:
        for batch in split_batches(batches, "text"):
            columns = batch.to_pydict()
            serialized = list(map(write_turn, columns["role"], columns["text"]))
            token_counts = np.diff(
                text_encoder(tokenizer).encode(pa.array(serialized))[1]
            ).tolist()
            segment_keys = zip(columns["conv_id"], columns["segment"])
            yield from zip(
                segment_keys,
                map(
                    Turn,
                    columns["role"],
                    serialized,
                    token_counts,
                    columns["is_context"],
                ),
            )

    def build_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, segment), rows in groupby(tokenize_turns(batches), itemgetter(0)):
            for window_idx, window in enumerate(
                _build_segment_windows(map(itemgetter(1), rows), budget)
            ):
                yield {
                    "conv_id": conv_id,
                    "segment": segment,
                    "number": window_idx,
                } | window

    ship_library(turns.sparkSession)
    return (
        _assign_segments(turns, budget)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "turn", "role", "text")
        .mapInArrow(
            lambda batches: _to_record_batches(build_windows(batches), _WINDOWS_SCHEMA),
            from_arrow_schema(_WINDOWS_SCHEMA),
        )
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute checksums to verify that the windows include each turn and train on each response exactly once.

    Return one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each turn's newline-terminated role and
    text), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss mask), ``formatted_chars`` and
    ``n_windows``. SHA-256 is sequential, so each conversation streams through a single task, one window at a time.
    """

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row for batch in split_batches(batches, "text") for row in batch.to_pylist()
        )
        for conv_id, conv_windows in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = dict.fromkeys(
                ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
            )
            for window in conv_windows:
                text = window["text"]
                new_turns = parse_turns(text)[window["n_repeated"] :]
                targets = "".join(
                    unescape(text[span["start"] : span["end"]])
                    for span in window["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
                )
                loss_hash.update(targets.encode())
                for name, increment in zip(
                    counts, (len(new_turns), len(targets), len(window["text"]), 1)
                ):
                    counts[name] += increment
            yield counts | {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }

    ship_library(windows.sparkSession)
    return (
        windows.select(*_WINDOWS_SCHEMA.names)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment", "number")
        .mapInArrow(
            lambda batches: _to_record_batches(
                compute_digests(batches), _DIGESTS_SCHEMA
            ),
            from_arrow_schema(_DIGESTS_SCHEMA),
        )
    )
