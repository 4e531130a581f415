"""Batch tokenization using a BPE tokenizer file from the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from touchline.llm.tasks import (
    lengths_to_offsets,
    run_positions,
    slice_bounds,
    to_binary,
    to_bytes,
)

REMEMBERED_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 13

# The bytes that can begin a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXT = " It's  a\n\n test ,\t of\u00a0 12 3 \u2003ΣΑΣ e \u0301é 's \n"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path, by default in ``$TOKENIZER_DIR``. It must exist there on every executor."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a visible character, with one extra element for the end offset."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == 0x20) & ~_IS_WHITESPACE_LEAD_BYTE.take(data[1:])
    return is_word_start


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token, or None unless the tokenizer is byte-level and lossless."""
    added_tokens = tokenizer.get_added_tokens_decoder()
    changes_text = tokenizer.normalizer is not None or any(
        token.lstrip or token.rstrip for token in added_tokens.values()
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        changes_text
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return None
    byte_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths


class TextEncoder:
    """Tokenizer wrapper that produces the same token ids but caches them per distinct word.

    Text is split before every space followed by a visible character. Standard pre-tokenizers never let a token
    cross such a boundary; a tokenizer that does is rejected. The cache is cleared once its size exceeds
    ``REMEMBERED_BYTES``.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(f"The tokens of {path} reach across spaces")

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending any ``end_id`` to each text. Null counts as empty."""
        data, text_offsets = to_bytes(texts)
        is_word_start = _word_start_mask(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary(data, word_offsets).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts).take(word_indices)
        ids = self._ids.take(run_positions(starts.take(word_indices), lengths))
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, self.id_type), np.zeros(1, np.int32)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > REMEMBERED_BYTES
        ):
            self._forget()
        # Build the hash table from the requested words and probe it with the cache, to keep the table small.
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        tokenize = self._ask_apart if self._token_bytes is None else self._ask_together
        ids, lengths = [self._ids], []
        for chunk in slice_bounds(words, _BYTES_PER_CALL):
            new_ids, new_lengths = tokenize(words[chunk])
            ids.append(new_ids)
            lengths.extend(new_lengths)
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(lengths, dtype=np.int32)]
        )
        self._ids = np.concatenate(ids)

    def _ask_apart(self, words: pa.Array) -> tuple[np.ndarray, list[int]]:
        """Tokenize each word separately, returning flat token ids and per-word token counts."""
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids_per_word = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids_per_word), self.id_type), list(
            map(len, ids_per_word)
        )

    def _ask_together(self, words: pa.Array) -> tuple[np.ndarray, list[int]]:
        """Faster ``_ask_apart``: concatenate words at safe boundaries, tokenize, then split the ids by byte offset."""
        data, offsets = to_bytes(words)
        joinable = _word_start_mask(data).take(offsets) & (
            np.diff(offsets, append=len(data)) > 1
        )
        joinable[0] = False
        ids, _ = self._ask_apart(to_binary(data, offsets[~joinable]))
        return (
            ids,
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes.take(ids)), offsets
                )
            ).tolist(),
        )


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """Return the per-process encoder, whose cache is reused across tasks. By default it uses only the task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
