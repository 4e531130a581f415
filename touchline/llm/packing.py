"""Harmonic bin packing of tokenized documents into training sequences.

A piece of length ``n`` belongs to size class ``capacity // n``, and a sequence of class ``k`` is full once it holds
``k`` pieces. This requires no sorting or global state, so each task packs its own partition in a single pass,
without a shuffle and with one open sequence per size class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.tasks import ship_library, split_batches
from touchline.llm.tokens import text_encoder

_ID_TYPE = np.dtype("<u4")
_SEQUENCES_PER_TASK = 1 << 33
_TOKENS_PER_BATCH = 1 << 20
_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacking:
    """Strategy for splitting documents into pieces and packing them into sequences.

    ``capacity``: tokens per sequence. ``classes``: number of size classes; pieces in this class or higher are too short
    to justify separate classes and share a sequence, packed next-fit. ``max_slack``: maximum unused tokens in a piece's
    slot of a sequence; if set to ``capacity``, only documents longer than a sequence are split.
    """

    capacity: int = 4096
    classes: int = 32
    max_slack: int = 32

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.max_slack < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_slack must not be negative"
            )

    def cut(self, n_tokens: int) -> Iterator[int]:
        """Yield the lengths of a document's pieces. All but the last fill their slot in a sequence exactly."""
        n_full_sequences, remaining = divmod(n_tokens, self.capacity)
        yield from [self.capacity] * n_full_sequences
        while remaining and self._slack(remaining) > self.max_slack:
            # Use the largest slot size that does not leave a tiny trailing piece.
            length = self.capacity // (
                self.capacity // (remaining - self.max_slack + 1) + 1
            )
            yield length
            remaining -= length
        if remaining:
            yield remaining

    def _slack(self, length: int) -> int:
        size_class = self.capacity // length
        return self.capacity // size_class - length if size_class < self.classes else 0

    def pack(self, pieces: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield ``(size_class, sequence)`` pairs. Sequences still open at the end are repacked together as class 0."""
        open_sequences = defaultdict(list)
        small_piece_tokens = 0
        for piece in pieces:
            size_class = min(self.capacity // piece.length, self.classes)
            if size_class == self.classes:
                if small_piece_tokens + piece.length > self.capacity:
                    yield size_class, open_sequences.pop(size_class)
                    small_piece_tokens = 0
                small_piece_tokens += piece.length
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class < self.classes:
                yield size_class, open_sequences.pop(size_class)

        pending = sorted(
            (piece for sequence in open_sequences.values() for piece in sequence),
            key=lambda piece: -piece.length,
        )
        while pending:
            sequence, deferred, remaining_capacity = [], [], self.capacity
            for piece in pending:
                if piece.length <= remaining_capacity:
                    sequence.append(piece)
                    remaining_capacity -= piece.length
                else:
                    deferred.append(piece)
            yield 0, sequence
            pending = deferred


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    rule: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack the tokens into sequences. Return one row per piece.

    A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has ``doc_tokens`` in total.
    It is placed at ``offset`` in sequence ``sequence_id`` of class ``size_class``. ``ids`` holds its token ids as
    little-endian uint32. Sequence ids are unique but not consecutive. They depend on the partitioning and row order
    of ``documents``, so pass a materialized table to keep task retries deterministic.

    A null or empty text yields only ``end_id``. Long texts are split, never truncated. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored, and empty input yields no rows.
    """

    def generate_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches, "text"):
            ids, offsets = text_encoder(tokenizer_path).encode(batch["text"], end_id)
            ids = ids.astype(_ID_TYPE)
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                position = doc_start
                for length in rule.cut(doc_end - doc_start):
                    token_bytes = ids[position : position + length].tobytes()
                    yield Piece(
                        doc_id,
                        position - doc_start,
                        length,
                        doc_end - doc_start,
                        token_bytes,
                    )
                    position += length

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = enumerate(
            rule.pack(generate_pieces(batches)),
            TaskContext.get().partitionId() * _SEQUENCES_PER_TASK,
        )
        for sequences in batched(indexed, max(1, _TOKENS_PER_BATCH // rule.capacity)):
            rows = []
            for sequence_id, (size_class, sequence) in sequences:
                offset = 0
                for doc_id, start, length, doc_tokens, ids in sequence:
                    rows.append(
                        (
                            doc_id,
                            start,
                            length,
                            doc_tokens,
                            sequence_id,
                            offset,
                            size_class,
                            ids,
                        )
                    )
                    offset += length
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    ship_library(documents.sparkSession)
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = HarmonicPacking.capacity
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``capacity``, and piece ``lengths`` for attention boundaries."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        token_ids,
        lit(capacity * _ID_TYPE.itemsize),
        lit(np.array(pad_id, _ID_TYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", col("pieces.length").alias("lengths"), padded_ids.alias("ids")
    )
