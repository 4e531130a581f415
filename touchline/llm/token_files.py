"""Read and write token ids in a compact binary format.

Ids are ranked by corpus frequency, so the most frequent take one byte. Each rank is stored in one to four
little-endian data bytes. Its width is stored as two bits in separate control bytes, which lets a reader locate
every value with a vectorized table lookup.

A corpus is a directory with three parts:

``ranks``   Parquet: the ``token_id`` and ``count`` of each ``rank``.
``data``    the token files. Each is a sequence of blocks of documents, sorted by ascending document id.
``index``   Parquet: each file's ``name``, its ``start`` offset in the corpus and its ``n_tokens``. Readers
            ignore files that are not listed here.

A block header holds ``TLT1``, the document count (uint32), and the size (uint64) and CRC-32 of the payload. The
payload is a :data:`DOCUMENT_DTYPE` record per document, then each document's control bytes and data bytes.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    percentile_approx,
    posexplode,
)

from touchline.llm.tasks import (
    lengths_to_offsets,
    find_run_boundaries,
    run_positions,
    ship_library,
    split_batches,
    to_binary,
    to_bytes,
)
from touchline.llm.tokens import text_encoder
from touchline.scratch import materialize
from touchline.sources.files import exists, qualify_path

DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)

_MAGIC = b"TLT1"
_HEADER = struct.Struct("<4sIQI")
_BLOCK_BYTES, _READ_AHEAD = 1 << 18, 1 << 23
_WEIGHT_PER_FILE = 1024
# Lookup tables indexed by control byte: which of the sixteen bytes of four 32-bit values are stored.
_BYTE_WIDTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_DATA_BYTE_MASKS = (np.arange(4) < _BYTE_WIDTHS[:, :, None]).reshape(256, 16)


def encode_ranks(
    ranks: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode documents of ``token_counts`` ranks each, returning the bytes and each document's byte offset.

    Each document is zero-padded to a multiple of four values so it can be decoded independently.
    """
    group_counts = (token_counts + 3) // 4
    values = np.insert(
        ranks.astype("<u4", copy=False),
        np.repeat(np.cumsum(token_counts), 4 * group_counts - token_counts),
        0,
    )
    extra_bytes = sum(
        (values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)
    ).reshape(-1, 4)
    control = (
        extra_bytes[:, 0]
        | extra_bytes[:, 1] << 2
        | extra_bytes[:, 2] << 4
        | extra_bytes[:, 3] << 6
    )
    data = np.compress(
        _DATA_BYTE_MASKS.take(control, axis=0).ravel(), values.view(np.uint8)
    )

    control_offsets = lengths_to_offsets(group_counts)
    offsets = (
        control_offsets
        + lengths_to_offsets(_BYTE_WIDTHS.sum(axis=1).take(control))[control_offsets]
    )
    is_control = _control_mask(offsets, group_counts)
    encoded = np.empty(offsets[-1], np.uint8)
    encoded[is_control], encoded[~is_control] = control, data
    return encoded, offsets


def decode_ranks(
    encoded: np.ndarray, offsets: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Decode the output of :func:`encode_ranks` back into ranks."""
    group_counts = (token_counts + 3) // 4
    is_control = _control_mask(offsets, group_counts)
    data_mask = _DATA_BYTE_MASKS.take(encoded[is_control], axis=0).ravel()
    values = np.zeros(len(data_mask), np.uint8)
    values[np.flatnonzero(data_mask)] = encoded[~is_control]
    return np.delete(
        values.view("<u4"),
        run_positions(
            4 * lengths_to_offsets(group_counts)[:-1] + token_counts,
            4 * group_counts - token_counts,
        ),
    )


def _control_mask(offsets: np.ndarray, group_counts: np.ndarray) -> np.ndarray:
    is_control = np.zeros(offsets[-1], bool)
    is_control[run_positions(offsets[:-1], group_counts)] = True
    return is_control


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _tokenize(documents_df: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return one row of token ``ids`` per document, plus a trailing row of ``id_counts`` per non-empty partition."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
            "id_counts": pa.list_(pa.int64()),
        }
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        id_counts = np.zeros(encoder.vocabulary_size, np.int64)
        for batch in split_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"], end_id)
            id_counts += np.bincount(ids, minlength=len(id_counts))
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                to_binary(ids, offsets),
                [None] * len(batch),
            ]
            yield pa.record_batch(columns, schema=schema)
        if id_counts.any():
            yield pa.RecordBatch.from_pylist([{"id_counts": id_counts}], schema)

    texts_df = documents_df.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, n_tokens long, ids binary, id_counts array<long>",
    )


def _rank_ids(tokenized_df: DataFrame) -> DataFrame:
    """Rank every token id in the vocabulary by descending frequency, breaking ties by id."""
    counts_df = tokenized_df.select(posexplode("id_counts").alias("token_id", "count"))
    totals_df = counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))
    sorted_df = totals_df.agg(
        array_sort(collect_list(F.struct(-col("count"), "token_id", "count"))).alias(
            "ids"
        )
    )
    return sorted_df.select(posexplode("ids").alias("rank", "id")).select(
        "rank", "id.token_id", "id.count"
    )


def _load_ids_by_rank(spark: SparkSession, location: str) -> np.ndarray:
    ranks = spark.read.parquet(f"{location}/ranks").select("rank", "token_id").toArrow()
    return ranks.sort_by("rank")["token_id"].to_numpy().astype("<u4")


def _compute_file_boundaries(
    tokenized_df: DataFrame, tokens_per_file: int
) -> list[int]:
    """Return the upper ``doc_id`` bound of every file but the last, balancing files by token count."""
    num_files = math.ceil(
        (tokenized_df.agg(F.sum("n_tokens")).first()[0] or 0) / tokens_per_file
    )
    if num_files < 2:
        return []
    # Weight each document by its token count. Hash-based stochastic rounding keeps short documents represented.
    tokens_per_unit = math.ceil(tokens_per_file / _WEIGHT_PER_FILE)
    weight = expr(
        f"int((n_tokens + pmod(xxhash64(doc_id, n_tokens), {tokens_per_unit:d})) div {tokens_per_unit:d})"
    )
    weighted_df = tokenized_df.select(
        explode(array_repeat("doc_id", weight)).alias("doc_id")
    )
    quantiles = percentile_approx(
        "doc_id",
        [i / num_files for i in range(1, num_files)],
        max(10_000, 10 * num_files),
    )
    return weighted_df.agg(quantiles).first()[0] or []


def _assign_files(doc_ids: pa.Array, boundaries: np.ndarray) -> np.ndarray:
    """Return each id's file index. An id spanning several boundaries gets its own file; null ids go in the last."""
    filled_ids = doc_ids.fill_null(0).to_numpy()
    file_ids = np.maximum(
        np.searchsorted(boundaries, filled_ids),
        np.searchsorted(boundaries, filled_ids, side="right") - 1,
    )
    return np.where(np.asarray(doc_ids.is_null()), len(boundaries), file_ids)


def _encode(
    tokenized_df: DataFrame, ids_by_rank: np.ndarray, tokens_per_file: int
) -> DataFrame:
    """Encode each document as ``code`` and range-partition by ``doc_id``, with one sorted partition per ``file``."""
    spark = tokenized_df.sparkSession
    boundaries = _compute_file_boundaries(tokenized_df, tokens_per_file)
    lookup_tables = spark.sparkContext.broadcast(
        (np.argsort(ids_by_rank).astype("<u4"), np.array(boundaries, np.int64))
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks_by_id, file_boundaries = lookup_tables.value
        for batch in split_batches(batches, "ids", _BLOCK_BYTES):
            token_counts, (id_bytes, _) = batch["n_tokens"].to_numpy(), to_bytes(
                batch["ids"]
            )
            ids = id_bytes.view(f"<u{len(id_bytes) // token_counts.sum()}")
            file_ids = _assign_files(batch["doc_id"], file_boundaries)
            encoded = to_binary(*encode_ranks(ranks_by_id.take(ids), token_counts))
            yield pa.record_batch(
                {
                    "file": file_ids,
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    "code": encoded,
                }
            )

    return (
        tokenized_df.mapInArrow(
            encode_partition, "file long, doc_id long, n_tokens long, code binary"
        )
        .repartitionById(len(boundaries) + 1, col("file").cast("int"))
        .sortWithinPartitions("file", asc_nulls_last("doc_id"), "n_tokens", "code")
    )


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the file index, token count and serialized bytes of each block."""
    for batch in split_batches(batches, "code", _BLOCK_BYTES):
        file_ids = batch["file"].to_numpy()
        for start, end in pairwise(find_run_boundaries(file_ids)):
            rows = batch[start:end]
            encoded, offsets = to_bytes(rows["code"])
            fields = (
                rows["doc_id"].fill_null(0),
                rows["doc_id"].is_null(),
                rows["n_tokens"],
                np.diff(offsets),
            )
            records = np.rec.fromarrays(
                [np.asarray(field) for field in fields], dtype=DOCUMENT_DTYPE
            )
            payload = records.tobytes() + encoded.tobytes()
            header = _HEADER.pack(
                _MAGIC, len(records), len(payload), zlib.crc32(payload)
            )
            yield int(file_ids[start]), int(records["n_tokens"].sum()), header + payload


def write_token_files(
    documents_df: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 24,
) -> None:
    """Tokenize each ``text`` once, append ``end_id`` and write the corpus to the new directory ``location``.

    Each task attempt writes to a unique file name and the index is committed last, so readers never see partial
    output from a lost executor. The file system must be accessible to both Spark and PyArrow.

    Null or empty text produces only the end id, and long text is not truncated. Rows with the same id are all
    written to one file, shortest first; null ids sort last. Token frequency ties are broken by token id.
    Other columns are ignored, and empty input produces a corpus with no data files.
    """
    if tokens_per_file < 1:
        raise ValueError("tokens_per_file must be positive")
    spark = documents_df.sparkSession
    if exists(spark, location):
        raise FileExistsError(location)
    data_uri = qualify_path(spark, f"{location}/data")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, blocks in groupby(
            _serialize_blocks(batches), key=lambda block: block[0]
        ):
            file_system, data_dir = _resolve_file_system(data_uri)
            file_system.create_dir(data_dir)
            entry = {
                "file": file_id,
                "name": f"{file_id:08d}-{uuid.uuid4().hex}.tokens",
                "n_tokens": 0,
            }
            with file_system.open_output_stream(
                f"{data_dir}/{entry['name']}"
            ) as stream:
                for _, n_tokens, block_bytes in blocks:
                    stream.write(block_bytes)
                    entry["n_tokens"] += n_tokens
            yield pa.RecordBatch.from_pylist([entry])

    ship_library(spark)
    tokenized_df = materialize(
        _tokenize(documents_df, tokenizer_path, end_id), compression="zstd"
    )
    _rank_ids(tokenized_df).write.parquet(f"{location}/ranks")
    doc_tokens_df = tokenized_df.filter(col("n_tokens").isNotNull()).drop("id_counts")
    encoded_df = _encode(
        doc_tokens_df, _load_ids_by_rank(spark, location), tokens_per_file
    )
    index_df = encoded_df.mapInArrow(
        write_partition, "file long, name string, n_tokens long"
    )
    # The unpartitioned window is safe because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    index_df.withColumn("start", start).write.parquet(f"{location}/index")


def decode_file(
    stream: BinaryIO, ids_by_rank: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the :data:`DOCUMENT_DTYPE` records and token ids of each block in a file."""
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size:
            raise ValueError("The header of a block of tokens is damaged")
        magic, n_documents, size, checksum = _HEADER.unpack(header)
        if magic != _MAGIC or zlib.crc32(payload := stream.read(size)) != checksum:
            raise ValueError("A block of tokens is damaged")
        records = np.frombuffer(payload, DOCUMENT_DTYPE, n_documents)
        encoded = np.frombuffer(payload, np.uint8, offset=records.nbytes)
        ranks = decode_ranks(
            encoded,
            lengths_to_offsets(records["n_bytes"]),
            records["n_tokens"].astype(np.int64),
        )
        yield records, ids_by_rank.take(ranks)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    Files are streamed one block at a time. A corrupt or truncated file raises an error.
    """
    ids_by_rank = spark.sparkContext.broadcast(_load_ids_by_rank(spark, location))
    data_uri = qualify_path(spark, f"{location}/data")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file_system, data_dir = _resolve_file_system(data_uri)
            start = entry["start"]
            with file_system.open_input_stream(
                f"{data_dir}/{entry['name']}", buffer_size=_READ_AHEAD
            ) as stream:
                for records, ids in decode_file(stream, ids_by_rank.value):
                    offsets = lengths_to_offsets(records["n_tokens"])
                    doc_ids = pa.array(
                        records["doc_id"].copy(), mask=records["id_is_null"].copy()
                    )
                    columns = [
                        doc_ids,
                        start + offsets[:-1],
                        np.diff(offsets),
                        to_binary(ids, offsets),
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "ids"]
                    )
                    start += len(ids)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(f"{entry['name']} is damaged")

    ship_library(spark)
    index_df = spark.read.parquet(f"{location}/index")
    partitioned_index_df = index_df.repartitionById(
        max(index_df.count(), 1), col("file").cast("int")
    )
    return partitioned_index_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
