import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.prose import EDGE_CASE_TEXTS, DOCUMENTS_SCHEMA, generate_text
from touchline.llm.packing import (
    HarmonicPacking,
    Piece,
    assemble_sequences,
    pack_documents,
)


def packed_lengths(rule, lengths):
    sequences = rule.pack(Piece(0, 0, length, length, b"") for length in lengths)
    return [
        (size_class, [piece.length for piece in sequence])
        for size_class, sequence in sequences
    ]


def test_class_k_sequence_is_emitted_after_k_pieces():
    lengths = [7, 5, 4, 2, 6, 4, 3, 3, 4, 3, 2, 5]
    assert packed_lengths(HarmonicPacking(capacity=12, classes=4), lengths) == [
        (1, [7]),
        (2, [5, 6]),
        (3, [4, 4, 4]),
        (4, [2, 3, 3, 3]),
        (0, [5, 2]),
    ]


@pytest.mark.parametrize(
    "lengths", [[1], [300], [1365, 585, 99], [2048, 819, 133], [4080], [4096, 4096, 1]]
)
def test_documents_are_split_at_size_class_upper_bounds(lengths):
    assert list(HarmonicPacking().cut(sum(lengths))) == lengths


@pytest.mark.parametrize(
    "rule",
    [
        HarmonicPacking(),
        HarmonicPacking(1, 1, 0),
        HarmonicPacking(100, 100, 0),
        HarmonicPacking(100, 5, 100),
    ],
)
def test_packing_preserves_token_counts_and_respects_capacity(rule):
    splits = [
        list(rule.cut(num_tokens)) for num_tokens in range(1, 2 * rule.capacity + 2)
    ]
    assert list(map(sum, splits)) == list(range(1, 2 * rule.capacity + 2))
    lengths = [length for split in splits for length in split]
    sequences = [sequence for _, sequence in packed_lengths(rule, lengths)]
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert min(lengths) > 0 and max(map(sum, sequences)) <= rule.capacity


@pytest.mark.parametrize(
    "lengths",
    [
        [2049] * 500,
        [int(random.Random(n).lognormvariate(6.5, 1)) + 1 for n in range(2000)],
    ],
)
def test_padding_stays_low_on_worst_case_for_unsplit_packing(lengths):
    sequences = packed_lengths(
        HarmonicPacking(),
        [
            length
            for num_tokens in lengths
            for length in HarmonicPacking().cut(num_tokens)
        ],
    )
    assert sum(lengths) > 0.985 * 4096 * len(sequences)


def test_documents_round_trip_through_packed_sequences(table, word_bpe):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, 3 * n)) for n in range(10, 70)),
        (99, generate_text(0, 30_000)),
    ]
    records += [(None, "no id"), (3, "one"), (3, "another text")]
    documents = (
        table(DOCUMENTS_SCHEMA, records)
        .selectExpr("*", "'mine' AS start", "0 AS ids")
        .coalesce(3)
    )
    pieces = pack_documents(
        documents, word_bpe, end_id=2, rule=HarmonicPacking(256, 8, 4)
    )
    assert "Exchange" not in physical_plan(pieces)
    piece_rows = collect_sorted_rows(
        pieces, "sequence_id", "offset", "length", "doc_id", "doc_tokens", "start"
    )

    actual = []
    for sequence_id, lengths, token_bytes in collect_sorted_rows(
        assemble_sequences(pieces, pad_id=1, capacity=256)
    ):
        sequence_pieces, ids = [
            piece[1:] for piece in piece_rows if piece[0] == sequence_id
        ], np.frombuffer(token_bytes, "<u4").tolist()
        assert [piece[0] for piece in sequence_pieces] == [0, *accumulate(lengths[:-1])]
        assert ids[sum(lengths) :] == [1] * (256 - sum(lengths))
        for offset, length, doc_id, doc_tokens, start in sequence_pieces:
            actual += [
                (str(doc_id), doc_tokens, *token)
                for token in enumerate(ids[offset : offset + length], start)
            ]

    tokenizer = Tokenizer.from_file(word_bpe)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in records
    ]
    expected = [
        (str(doc_id), len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    ]
    assert sorted(actual) == sorted(expected)


def test_empty_input_returns_no_pieces(table, word_bpe):
    assert pack_documents(table(DOCUMENTS_SCHEMA, []), word_bpe, end_id=2).isEmpty()
