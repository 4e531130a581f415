"""Compute the word shingles of a corpus and find those that occur in more than one document.

Nearly all shingles occur once and cannot contribute to an intersection. Shingles are therefore counted in hash
buckets of bounded size, and only the shared ones are shuffled back to their documents. They are packed into arrays,
since one row per shingle would take several times the size of the text.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod

from touchline.llm.tasks import (
    lengths_to_offsets,
    release_memory,
    find_run_boundaries,
    run_positions,
    ship_library,
    split_batches,
    to_lists,
)
from touchline.scratch import materialize

SHINGLES_PER_BUCKET = 1 << 21
# To avoid skew, the most frequent shingles are pre-counted and salted across buckets. The rest are counted per bucket.
HOT_SHINGLES = 1 << 16
_HOT_SHINGLE_THRESHOLD = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each run holds shingles from one document. The variant distinguishes different texts with the same id.
_RUNS_SCHEMA = "bucket long, doc_id array<long>, variant array<int>, length array<int>, shingle array<long>"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets.

    A shingle is ``width`` consecutive words, split on ASCII whitespace and ASCII-lowercased. A non-blank text with
    fewer than ``width`` words yields one shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that windows never cross into the next text and short texts fill one window.
    padded = np.insert(
        vocab_hashes.take(words.indices.to_numpy()),
        np.repeat(np.cumsum(word_counts), width - 1),
        0,
    )
    windows = padded[: len(padded) - width + 1].copy()
    for i in range(1, width):
        windows ^= windows >> np.uint64(29)
        windows *= _HASH_MULTIPLIER
        windows += padded[i : i + len(windows)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = windows.view(np.int64).take(
        run_positions(lengths_to_offsets(word_counts + width - 1)[:-1], shingle_counts)
    )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_indices = find_run_boundaries(
        hashes, np.repeat(np.arange(len(texts), dtype=np.int32), shingle_counts)
    )[:-1]
    return hashes.take(unique_indices), np.searchsorted(unique_indices, offsets)


def _compute_digests(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return each shingle set's 128-bit digest and its variant (the first 32 bits of the digest)."""
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return digests, np.frombuffer(b"".join(digests), "<i4")[::4].copy()


def _pack_runs(
    buckets: np.ndarray, key_indices: np.ndarray, keys: Mapping, values: Mapping
) -> pa.RecordBatch:
    """Pack values into one row of runs per bucket. ``key_indices`` maps each value to its entry in ``keys``."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, key_indices = buckets.take(order), key_indices.take(order)
    bucket_offsets = find_run_boundaries(buckets)
    run_offsets = find_run_boundaries(buckets, key_indices)
    run_columns = {
        name: key.take(key_indices.take(run_offsets[:-1])) for name, key in keys.items()
    }
    run_columns["length"] = np.diff(run_offsets).astype(np.int32)
    return pa.record_batch(
        {"bucket": buckets.take(bucket_offsets[:-1])}
        | {
            name: to_lists(column, np.searchsorted(run_offsets, bucket_offsets))
            for name, column in run_columns.items()
        }
        | {
            name: to_lists(column.take(order), bucket_offsets)
            for name, column in values.items()
        }
    )


def _unpack_runs(rows: pa.Table) -> dict[str, np.ndarray]:
    release_memory()
    return {
        name: pc.list_flatten(rows[name]).to_numpy()
        for name in rows.column_names
        if name != "bucket"
    }


def _count_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the number of times each element occurs in ``shingles``, in input order."""
    order = np.argsort(shingles)
    counts = np.diff(find_run_boundaries(shingles.take(order)))
    occurrences = np.empty(len(order), np.float32)
    occurrences[order] = np.repeat(counts.astype(np.float32), counts)
    return occurrences


def _look_up(shingles: np.ndarray, frequency_table: pa.Table) -> np.ndarray:
    """Return each shingle's frequency from ``frequency_table``, or 0 if it is missing."""
    indices = pc.index_in(pa.array(shingles), value_set=frequency_table["shingle"])
    return frequency_table["frequency"].take(indices).fill_null(0).to_numpy()


class ShingledCorpus:
    """Shingle sets for ``documents``. The input is scanned twice and must not change between scans.

    ``sets`` has one row per input row, with ``doc_id``, ``n_shingles``, and the set's ``digest`` and ``variant``.
    """

    def __init__(self, documents: DataFrame, width: int) -> None:
        if width < 1:
            raise ValueError("width must be positive")
        ship_library(documents.sparkSession)
        self._texts = documents.select(col("doc_id").cast("long"), "text")
        self._width = width
        summary = materialize(self._describe())
        self.sets = summary.filter(col("n_shingles").isNotNull()).drop(
            "shingle", "frequency"
        )

        sc = documents.sparkSession.sparkContext
        total_shingles = self.sets.agg(F.sum("n_shingles")).first()[0] or 0
        self._buckets = max(
            math.ceil(total_shingles / SHINGLES_PER_BUCKET), sc.defaultParallelism
        )
        by_shingle = summary.filter(col("shingle").isNotNull()).groupBy("shingle")
        hot_shingles = by_shingle.agg(F.sum("frequency").alias("frequency")).orderBy(
            desc("frequency"), "shingle"
        )
        self._hot = sc.broadcast(hot_shingles.limit(HOT_SHINGLES).toArrow())

    def _describe(self) -> DataFrame:
        """Return one summary row per document, plus one row per frequent shingle in each batch."""
        width = self._width

        def summarize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                hashes, offsets = compute_shingle_sets(batch["text"], width)
                digests, variants = _compute_digests(hashes, offsets)
                sizes = np.diff(offsets)
                sets = {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "variant": variants,
                }
                shingles, frequencies = np.unique(hashes, return_counts=True)
                frequent = pa.table(
                    {"shingle": shingles, "frequency": frequencies}
                ).filter(frequencies >= _HOT_SHINGLE_THRESHOLD)
                yield from pa.concat_tables(
                    [pa.table(sets), frequent], promote_options="default"
                ).to_batches()

        schema = "doc_id long, n_shingles long, digest binary, variant int, shingle long, frequency long"
        return self._texts.mapInArrow(summarize_batches, schema)

    def _scatter(self) -> DataFrame:
        """Return runs of each document's shingles, bucketed by shingle hash, or by document for hot shingles."""
        width = self._width
        num_buckets = self._buckets
        hot_shingles = self._hot

        def bucket_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                rows = (
                    pa.table(batch)
                    .group_by(["doc_id", "text"], use_threads=False)
                    .aggregate([])
                )
                hashes, offsets = compute_shingle_sets(
                    rows["text"].combine_chunks(), width
                )
                keys = {
                    "doc_id": rows["doc_id"].to_numpy(),
                    "variant": _compute_digests(hashes, offsets)[1],
                }
                key_indices = np.repeat(np.arange(len(rows)), np.diff(offsets))
                salts = (keys["doc_id"] ^ keys["variant"]).take(key_indices)
                buckets = (
                    np.where(_look_up(hashes, hot_shingles.value) > 0, salts, hashes)
                    % num_buckets
                )
                yield _pack_runs(buckets, key_indices, keys, {"shingle": hashes})

        return self._texts.filter(col("doc_id").isNotNull()).mapInArrow(
            bucket_shingles, _RUNS_SCHEMA
        )

    def _count(self) -> DataFrame:
        """Return runs of shared shingles with their frequencies, bucketed by document."""
        num_buckets = self._buckets
        hot_shingles = self._hot

        def count_shingles(rows: pa.Table) -> pa.Table:
            runs = _unpack_runs(rows)
            frequencies = _count_occurrences(runs["shingle"])
            hot_frequencies = _look_up(runs["shingle"], hot_shingles.value)
            np.copyto(frequencies, hot_frequencies, where=hot_frequencies > 0)

            shared_indices = np.flatnonzero(frequencies > 1)
            key_indices = np.searchsorted(
                np.cumsum(runs["length"]), shared_indices, side="right"
            )
            keys = {name: runs[name] for name in ("doc_id", "variant")}
            values = {
                "shingle": runs["shingle"].take(shared_indices),
                "frequency": frequencies.take(shared_indices),
            }
            return pa.table(
                _pack_runs(
                    (keys["doc_id"] ^ keys["variant"]).take(key_indices) % num_buckets,
                    key_indices,
                    keys,
                    values,
                )
            )

        return (
            self._scatter()
            .groupBy("bucket")
            .applyInArrow(count_shingles, f"{_RUNS_SCHEMA}, frequency array<float>")
        )

    def shared_shingles(self, sets: DataFrame, percent: int) -> DataFrame:
        """Filter distinct ``sets`` to those sharing at least ``percent`` of their shingles with other documents.

        Returns ``doc_id``, ``n_shingles``, and the shared ``shingles`` with their ``frequencies``, rarest first.
        """

        def collect_shingles(rows: pa.Table, target_sets: pa.Table) -> pa.Table:
            runs = _unpack_runs(rows)
            starts = lengths_to_offsets(runs["length"])[:-1]
            matched_runs = pa.table(
                {name: runs[name] for name in ("doc_id", "variant", "length")}
                | {"start": starts}
            ).join(
                target_sets.append_column("owner", [np.arange(len(target_sets))]),
                ["doc_id", "variant"],
                None,
                "inner",
            )
            set_indices = np.repeat(
                matched_runs["owner"].to_numpy(), matched_runs["length"].to_numpy()
            )
            positions = run_positions(
                matched_runs["start"].to_numpy(), matched_runs["length"].to_numpy()
            )
            meets_threshold = (
                100 * np.bincount(set_indices, minlength=len(target_sets))
                >= percent * target_sets["n_shingles"].to_numpy()
            )
            set_indices, positions = (
                set_indices[meets_threshold[set_indices]],
                positions[meets_threshold[set_indices]],
            )

            order = np.lexsort(
                (
                    runs["shingle"].take(positions),
                    runs["frequency"].take(positions),
                    set_indices,
                )
            )
            set_indices = set_indices.take(order)
            positions = positions.take(order)
            unique_indices = find_run_boundaries(
                set_indices, runs["shingle"].take(positions)
            )[:-1]
            set_indices = set_indices.take(unique_indices)
            positions = positions.take(unique_indices)
            offsets = find_run_boundaries(set_indices)
            return (
                target_sets.select(["doc_id", "n_shingles"])
                .take(set_indices.take(offsets[:-1]))
                .append_column(
                    "shingles", to_lists(runs["shingle"].take(positions), offsets)
                )
                .append_column(
                    "frequencies", to_lists(runs["frequency"].take(positions), offsets)
                )
            )

        bucket = pmod(col("doc_id").bitwiseXOR(col("variant")), lit(self._buckets))
        target_sets = sets.select(
            bucket.alias("bucket"), "doc_id", "variant", "n_shingles"
        )
        schema = "doc_id long, n_shingles long, shingles array<long>, frequencies array<float>"
        return (
            self._count()
            .groupBy("bucket")
            .cogroup(target_sets.groupBy("bucket"))
            .applyInArrow(collect_shingles, schema)
        )
