from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.prose import EDGE_CASE_TEXTS, generate_text
from touchline.llm import tokens
from touchline.llm.tasks import slice_bounds

EDGE_CASE_TEXT = st.text(
    st.sampled_from(" \n\t\x1c\x85\u00a0\u1680\u2028\u3000\u0301aé's1.Σ漢"), max_size=12
)


@pytest.fixture(scope="module", params=["byte_bpe", "word_bpe"])
def encoders(request):
    path = request.getfixturevalue(request.param)
    return tokens.TextEncoder(path), Tokenizer.from_file(path)


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=7
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.none() | EDGE_CASE_TEXT | st.text(max_size=30), max_size=4))
def test_ids_match_full_text_tokenization(encoders, texts):
    assert_same_ids(encoders, texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            EDGE_CASE_TEXT | st.sampled_from([" ", "\n", " <|endoftext|>", "😀"])
        ).map("".join),
        max_size=8,
    )
)
def test_words_cached_in_same_batch_get_correct_ids(encoders, texts):
    encoders[0]._forget()
    assert_same_ids(encoders, texts)


def test_cache_eviction_does_not_change_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 20_000)
    for seed in range(4):
        assert_same_ids(encoders, [generate_text(seed % 3, 500), *EDGE_CASE_TEXTS])


def test_rejects_tokenizer_incompatible_with_per_word_encoding(byte_bpe, tmp_path):
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="across spaces"):
        tokens.TextEncoder(str(tmp_path / "stripping.json"))


def test_slices_respect_size_limit_without_splitting_oversized_values():
    values = pa.array(["aa", None, "bb", "c" * 9, "d", "eeee"])
    assert list(slice_bounds(values, 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 6),
    ]
