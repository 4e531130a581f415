"""Approximate search for a bounded set of passages using CGK embeddings (Chakraborty, Goldenberg, Koucky, STOC 2016).

A random walk emits the current character, then stays or advances based on a random bit determined by the step and
that character. Two walks misaligned by an edit tend to resynchronize, so a small edit distance maps to a small
Hamming distance between the embeddings. Sampled positions of an embedding serve as locality-sensitive hash keys.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from touchline.llm.tasks import run_positions

# Longer passages are searched in chunks. If a passage is within the edit rate, so is at least one of its chunks.
MAX_WINDOW_LENGTH = 512
TABLES_PER_WALK = 16
SAMPLES_PER_KEY = 6

_END, _SPACE = 0, 0x20
_FIRST_UNSPACED_SCRIPT = 0x0E00
_FIRST_CASELESS_PLANE = 0x20000
_SIZE_RATIO = 1.25
_CALIBRATION_TRIALS = 400
_WALKS_AT_ONCE, _MAX_WALKS = 4, 1024
_EMBEDDING_BYTES = 1 << 23
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@cache
def _build_normalization_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each code point to its normalized form and to a one-byte symbol.

    Letters, marks and numbers are lowercased; other characters become spaces.
    """
    normalized = np.arange(sys.maxunicode + 1, dtype="<u4")
    symbols = np.where(normalized == _END, _END, (normalized - 1) % 255 + 1).astype(
        np.uint8
    )
    for code in range(_FIRST_CASELESS_PLANE):
        normalized[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in "LMN"
            else _SPACE
        )
    return normalized, symbols


class NormalizedTexts:
    """Concatenated, lowercased texts with each run of non-alphanumeric characters collapsed to a single space."""

    def __init__(self, texts: Sequence[str]) -> None:
        normalization_table, symbol_table = _build_normalization_tables()
        codes = normalization_table.take(
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
        )
        codes[np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)] = _END
        self.codes = codes[1:][(codes[1:] != _SPACE) | (codes[:-1] > _SPACE)]
        self.symbols = symbol_table.take(self.codes)
        self.ends = np.flatnonzero(self.symbols == _END)
        self.starts = np.append(0, self.ends[:-1] + 1)

    def text(self, start: int, end: int) -> str:
        return self.codes[start:end].tobytes().decode("utf-32-le")

    def texts(self) -> list[str]:
        return [
            self.text(start, end).rstrip(" ")
            for start, end in zip(self.starts, self.ends)
        ]

    def word_starts(self) -> np.ndarray:
        """Return word start offsets. In scripts written without spaces, every character counts as a word start."""
        is_word_start = self.codes >= _FIRST_UNSPACED_SCRIPT
        is_word_start[1:] |= self.codes[:-1] <= _SPACE
        is_word_start[0] = True
        return np.flatnonzero(is_word_start)

    def grams(self, length: int) -> np.ndarray:
        """Hash the character n-gram starting at each position. ``length`` must be at most 16."""
        padded = np.append(self.symbols, np.zeros(16, np.uint8))
        head, tail = (
            np.ndarray(len(self.symbols), "<u8", padded, offset, 1)
            for offset in (0, max(length - 8, 0))
        )
        return (
            head * _HASH_MULTIPLIERS[1] + tail
            if length > 8
            else head & np.uint64((1 << 8 * length) - 1)
        )


class _BloomFilter:
    """A Bloom filter for 64-bit keys with a false positive rate of about 1%."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = min((64 * len(keys) + 1).bit_length(), 25)
        self._shift = np.uint64(64 - bits)
        self._marks = np.zeros(1 << bits, bool)
        self._marks[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys * _HASH_MULTIPLIERS[0]
        slots >>= self._shift
        return slots.view(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self._marks.take(self._slots(keys))


def embed(
    symbols: np.ndarray, starts: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    """Compute CGK embeddings indexed by (step, walk, start) from ``random_bits`` indexed by (step, walk, symbol)."""
    steps, num_walks, alphabet_size = random_bits.shape
    positions = np.tile(starts, (num_walks, 1))
    walk_offsets = alphabet_size * np.arange(num_walks)[:, None]
    output = np.empty((steps, num_walks, len(starts)), np.uint8)
    for step in range(steps):
        output[step] = symbols.take(positions)
        positions += random_bits[step].take(walk_offsets + output[step])
    return output


def _keys(embeddings: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Compute hash keys indexed by (walk, table, start). ``samples`` lists the steps to sample per walk and table."""
    walks = np.arange(len(samples))[:, None]
    table_salts = samples @ (2 * MAX_WINDOW_LENGTH + 1) ** np.arange(SAMPLES_PER_KEY)
    keys = np.zeros((*table_salts.shape, embeddings.shape[2], 8), np.uint8)
    for sample in range(SAMPLES_PER_KEY):
        keys[..., sample] = embeddings[samples[..., sample], walks]
    return (
        keys.view("<u8")[..., 0]
        + (table_salts.astype(np.uint64) * _HASH_MULTIPLIERS[1])[..., None]
    )


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' bit-vector algorithm)."""
    if pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = mask
    v_neg = 0
    distance = len(pattern)
    best = len(pattern)
    for char in text:
        equal = char_masks.get(char, 0) | v_neg
        diagonal = ((equal & v_pos) + v_pos) ^ v_pos | equal
        h_pos = v_neg | ~(diagonal | v_pos) & mask
        h_neg = v_pos & diagonal
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        best = min(best, distance)
        v_pos = (h_neg << 1 | ~(diagonal | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diagonal & mask
    return best


class _PassageChunk(NamedTuple):
    passage: int
    offset: int
    text: str


@dataclass(frozen=True)
class _WindowSizeClass:
    """Window parameters for chunks of similar length.

    A matching window has at least ``grams`` indexed n-grams in its first ``reach`` positions.
    """

    steps: int
    samples: np.ndarray
    grams: int
    reach: int


def _parts(passage_idx: int, passage: str) -> Iterator[_PassageChunk]:
    num_chunks = math.ceil(len(passage) / MAX_WINDOW_LENGTH)
    boundaries = [len(passage) * i // num_chunks for i in range(1, num_chunks)]
    boundaries = [
        passage.find(" ", offset, offset + MAX_WINDOW_LENGTH // 16) + 1 or offset
        for offset in boundaries
    ]
    for start, end in pairwise([0, *boundaries, len(passage)]):
        yield _PassageChunk(passage_idx, start, passage[start:end])


class PassageIndex:
    """An LSH index over the CGK embeddings of ``passages``, which must be normalized and non-empty.

    For each window size, walks are added until the target ``recall`` is reached on synthetic copies with the maximum
    number of random edits ``edit_rate`` allows. Recall is higher with fewer edits, and exact copies are always found.
    """

    def __init__(
        self, passages: Sequence[str], edit_rate: float, recall: float, seed: int
    ) -> None:
        self._passages = passages
        self._edit_rate = edit_rate
        self._random = np.random.default_rng(seed)
        self._coins = np.zeros((2 * MAX_WINDOW_LENGTH, 0, 256), np.uint8)
        self._gram = min(int(0.6 / max(edit_rate, 0.01)), 16)
        self._known_grams = _BloomFilter(NormalizedTexts(passages).grams(self._gram))

        chunks = (
            chunk
            for passage_idx, passage in enumerate(passages)
            for chunk in _parts(passage_idx, passage)
        )
        self._parts = sorted(chunks, key=lambda chunk: len(chunk.text))
        self._sizes, keys = [], []
        for _, group in groupby(
            self._parts, lambda chunk: int(math.log(len(chunk.text), _SIZE_RATIO))
        ):
            size, chunk_keys = self._calibrate([chunk.text for chunk in group], recall)
            self._sizes.append(size)
            keys.extend(chunk_keys.reshape(-1, chunk_keys.shape[2]).T)

        chunk_ids = np.repeat(
            np.arange(len(keys), dtype=np.int32), list(map(len, keys))
        )
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = chunk_ids[order]
        self._known_keys = _BloomFilter(keys)

    def _edits(self, text: str) -> int:
        return int(len(text) * self._edit_rate)

    def _damaged(self, text: str) -> str:
        """Apply the maximum allowed number of random insertions, deletions and substitutions, then append filler."""
        chars = list(text)
        for op, position, source in self._random.integers(
            (3, len(text), len(text)), size=(self._edits(text), 3)
        ):
            chars[position : position + (op > 0)] = text[source] * (op < 2).item()
        return "".join(chars) + text[::-1]

    def _walks(self, first_walk: int, steps: int) -> np.ndarray:
        """Return the random bits for the next batch of walks.

        Walks are shared across window sizes and never advance past the end of a text.
        """
        if first_walk == _MAX_WALKS:
            raise ValueError("That recall is out of reach at this edit rate")
        if first_walk == self._coins.shape[1]:
            random_bits = self._random.integers(
                2, size=(len(self._coins), _WALKS_AT_ONCE, 256), dtype=np.uint8
            )
            random_bits[..., _END] = 0
            self._coins = np.concatenate([self._coins, random_bits], axis=1)
        return self._coins[:steps, first_walk : first_walk + _WALKS_AT_ONCE]

    def _calibrate(
        self, texts: list[str], recall: float
    ) -> tuple[_WindowSizeClass, np.ndarray]:
        """Calibrate a window size class for chunk ``texts``, which must be sorted by ascending length.

        Return the size class and the chunks' hash keys, indexed by (walk, table, chunk).
        """
        source_ids = self._random.integers(len(texts), size=_CALIBRATION_TRIALS)
        normalized = NormalizedTexts(
            [*texts, *(self._damaged(texts[i]) for i in source_ids)]
        )
        steps = min(2 * len(texts[0]), len(self._coins))
        samples = []
        keys = []
        found = np.zeros(_CALIBRATION_TRIALS, bool)
        while found.mean() - found.std() / math.sqrt(_CALIBRATION_TRIALS) < recall:
            embeddings = embed(
                normalized.symbols,
                normalized.starts,
                self._walks(len(samples) * _WALKS_AT_ONCE, steps),
            )
            # A walk's output past the end of a chunk depends on the surrounding text, so those steps are never sampled.
            valid_steps = (
                (embeddings[..., : len(texts)] != _END).all(axis=2).sum(axis=0)
            )
            shape = (_WALKS_AT_ONCE, TABLES_PER_WALK, SAMPLES_PER_KEY)
            samples.append(
                self._random.integers(valid_steps[:, None, None], size=shape)
            )
            chunk_keys, trial_keys = np.split(
                _keys(embeddings, samples[-1]), [len(texts)], axis=2
            )
            found |= (chunk_keys[..., source_ids] == trial_keys).any(axis=(0, 1))
            keys.append(chunk_keys)

        # A single edit changes at most n of the n-grams (the q-gram lemma).
        min_ngrams = min(
            len(text) + 1 - self._gram * (self._edits(text) + 1) for text in texts
        )
        span = max(len(texts[-1]) + self._edits(texts[-1]) + 1 - self._gram, 0)
        return _WindowSizeClass(
            steps, np.concatenate(samples), min_ngrams, span
        ), np.concatenate(keys)

    def _windows(
        self, normalized: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, list[_WindowSizeClass]]]:
        """Yield candidate window starts and the sizes to try, pruning windows with too few indexed n-grams to match."""
        prefix_counts = np.zeros(len(normalized.symbols) + 1, np.int32)
        np.cumsum(
            self._known_grams.holds(normalized.grams(self._gram)),
            dtype=np.int32,
            out=prefix_counts[1:],
        )
        starts = normalized.word_starts()
        ends = np.repeat(
            normalized.ends,
            np.diff(np.searchsorted(starts, normalized.ends, side="right"), prepend=0),
        )

        def count_ngram_hits(span: int) -> np.ndarray:
            return prefix_counts.take(
                np.minimum(starts + span, ends)
            ) - prefix_counts.take(starts)

        is_candidate = count_ngram_hits(self._sizes[-1].reach) >= min(
            size.grams for size in self._sizes
        )
        starts, ends = starts[is_candidate], ends[is_candidate]
        for size_idx, size in reversed(list(enumerate(self._sizes))):
            has_enough_hits = count_ngram_hits(size.reach) >= size.grams
            yield starts[has_enough_hits], self._sizes[: size_idx + 1]
            starts, ends = starts[~has_enough_hits], ends[~has_enough_hits]

    def _collisions(self, normalized: NormalizedTexts) -> Iterator[tuple[int, int]]:
        """Yield the (window start, chunk index) pairs that share a hash key."""
        for starts, sizes in self._windows(normalized):
            random_bits = self._coins[
                : sizes[-1].steps, : max(len(size.samples) for size in sizes)
            ]
            batch_size = _EMBEDDING_BYTES // (
                random_bits.shape[1] * max(random_bits.shape[0], 8 * TABLES_PER_WALK)
            )
            for offset in range(0, len(starts), batch_size):
                batch_starts = starts[offset : offset + batch_size]
                embeddings = embed(normalized.symbols, batch_starts, random_bits)
                for size in sizes:
                    keys = _keys(embeddings, size.samples).ravel()
                    hits = np.flatnonzero(self._known_keys.holds(keys))
                    low, high = (
                        np.searchsorted(self._keys, keys[hits], side)
                        for side in ("left", "right")
                    )
                    windows = np.repeat(
                        batch_starts[hits % len(batch_starts)], high - low
                    )
                    yield from set(
                        zip(
                            windows.tolist(),
                            self._owners[run_positions(low, high - low)].tolist(),
                        )
                    )

    def search(self, texts: Sequence[str]) -> dict[tuple[int, int], int]:
        """Return the smallest edit distance found for each matching (text index, passage index) pair."""
        normalized, matches = NormalizedTexts(texts), {}
        for window_start, chunk_idx in self._collisions(normalized):
            chunk = self._parts[chunk_idx]
            text_idx = int(np.searchsorted(normalized.ends, window_start))
            passage = self._passages[chunk.passage]
            max_edits = self._edits(passage)
            if (best := matches.get((text_idx, chunk.passage), max_edits + 1)) > 0:
                start = max(
                    window_start - chunk.offset - max_edits, normalized.starts[text_idx]
                )
                end = min(
                    window_start - chunk.offset + len(passage) + max_edits,
                    normalized.ends[text_idx],
                )
                if (
                    distance := substring_distance(passage, normalized.text(start, end))
                ) < best:
                    matches[text_idx, chunk.passage] = distance
        return matches
