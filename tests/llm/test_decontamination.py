import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tests.llm.prose import EDGE_CASE_TEXTS, DOCUMENTS_SCHEMA, generate_text
from touchline.llm.cgk import NormalizedTexts, PassageIndex, embed, substring_distance
from touchline.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    flag_documents,
    keep_uncontaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (char != pattern_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(rng, text, n_edits):
    """Return ``text`` with ``n_edits`` random character insertions, substitutions or deletions."""
    chars = list(text)
    for _ in range(n_edits):
        position = rng.randrange(len(chars))
        edit_type = rng.randrange(3)
        chars[position : position + (edit_type > 0)] = rng.choice("aeiouxyz") * (
            edit_type < 2
        )
    return "".join(chars)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=12), st.text("abé", max_size=20))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


def test_normalization_ignores_case_punctuation_and_whitespace():
    assert NormalizedTexts(["  Él,\x00 dijo:\n«NO»! ", "", "?", "a"]).texts() == [
        "él dijo no",
        "",
        "",
        "a",
    ]


def test_cgk_embedding_repeats_character_until_advance_bit_is_set():
    advance_bits = np.zeros((6, 1, 256), np.uint8)
    advance_bits[[1, 2, 4], 0, 1:] = 1
    assert (
        embed(NormalizedTexts(["abc"]).symbols, np.array([0, 1]), advance_bits)[
            :, 0
        ].T.tobytes()
        == b"aabcc\0" + b"bbc\0\0\0"
    )


@pytest.mark.parametrize("edit_rate", [0.05, 0.1])
def test_recall_meets_target_on_unseen_variants_at_max_edit_rate(edit_rate):
    rng = random.Random(4)
    passages = [generate_text(seed, rng.randint(12, 55)) for seed in range(40)] + [
        generate_text(40, 400)
    ]
    index = PassageIndex(passages, edit_rate, recall=0.95, seed=0)
    passage_ids = [i % len(passages) for i in range(164)]
    variants = [
        add_typos(rng, passages[i], int(len(passages[i]) * edit_rate))
        for i in passage_ids
    ]
    texts = [
        f"{generate_text(100 + n, n % 7)} {variant} {generate_text(900 + n, n % 5)}"
        for n, variant in enumerate(variants)
    ]
    dissimilar_texts = [
        add_typos(rng, passage, len(passage) // 3) for passage in passages
    ]

    matches = index.search(
        texts
        + dissimilar_texts
        + [passage[: len(passage) // 2] for passage in passages]
    )
    assert matches.keys() <= set(enumerate(passage_ids))
    assert len(matches) >= 0.95 * len(passage_ids)


def test_finds_exact_matches_regardless_of_surrounding_text():
    rng = random.Random(5)
    cjk_passage = "".join(map(chr, rng.sample(range(0x4E00, 0x5100), 40)))
    passages = [*(generate_text(seed, seed + 3) for seed in range(100)), cjk_passage]
    texts = [
        rng.choice(["", "漢 ", "so: "]) + text.upper() + rng.choice(["", "s", " more"])
        for text in passages
    ]
    matches = PassageIndex(passages, 0.05, recall=0.5, seed=1).search(
        [*texts, f"漢字{passages[-1]}漢字"]
    )
    assert matches == {(i, i): 0 for i in range(101)} | {(101, 100): 0}


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_chars=200)],
    ids=["one_block", "several_blocks"],
)
def test_contaminated_documents_are_flagged_and_dropped(table, search):
    first = generate_text(1, 20)
    second = generate_text(2, 30)
    third = generate_text(3, 25)
    items = [
        (1, first),
        (1, first),
        (2, first.title()),
        (3, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, generate_text(9, 50)),
        (None, generate_text(8, 50)),
    ]
    contaminated_rows = [
        (None, third),
        (10, f'He said "{first}".'),
        (11, f"{generate_text(7, 400_000)}\n{second[:50]}x{second[50:]}"),
        *[(12, f"{second} {first} {second}")] * 2,
    ]
    documents = table(DOCUMENTS_SCHEMA, clean_rows + contaminated_rows).selectExpr(
        "*", "1 AS item_id", "2 AS text_hash"
    )
    leaks = find_leaks(documents, table(BENCHMARK_SCHEMA, items), search)

    assert collect_sorted_rows(leaks.distinct(), "doc_id", "item_id", "edits") == [
        (None, None, 0),
        *[(10, item_id, 0) for item_id in (1, 2)],
        (11, 3, 1),
        *[(12, item_id, 0) for item_id in (1, 2, 3)],
    ]
    flagged = flag_documents(documents, leaks)
    assert flagged.count() == len(clean_rows + contaminated_rows)
    assert collect_sorted_rows(flagged.filter("contaminated"), "item_ids") == [
        ([],),
        ([1, 2],),
        ([1, 2, 3],),
        ([1, 2, 3],),
        ([3],),
    ]
    assert collect_sorted_rows(keep_uncontaminated(documents, leaks)) == [
        (*row, 1, 2) for row in collect_sorted_rows(table(DOCUMENTS_SCHEMA, clean_rows))
    ]


def test_empty_documents_or_benchmark_returns_no_leaks(table):
    records = [(1, generate_text(1, 20))]
    assert find_leaks(
        table(DOCUMENTS_SCHEMA, []), table(BENCHMARK_SCHEMA, records)
    ).isEmpty()
    documents = table(DOCUMENTS_SCHEMA, records)
    assert collect_sorted_rows(
        flag_documents(documents, find_leaks(documents, table(BENCHMARK_SCHEMA, [])))
    ) == [(1, False, [])]
