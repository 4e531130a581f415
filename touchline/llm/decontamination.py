"""Benchmark decontamination: find documents that contain an exact or approximate copy of a benchmark item.

The benchmark is the query set. It is indexed in blocks of bounded size, and each index is broadcast and matched
against every document, so document text is never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, length, sort_array, xxhash64

from touchline.llm.cgk import NormalizedTexts, PassageIndex
from touchline.llm.dropping import anti_join_keys
from touchline.llm.tasks import ship_library, split_batches
from touchline.scratch import materialize
from touchline.sources.tables import create_literal_df

_LEAKS_SCHEMA = "doc_id long, text_hash long, item_id long, edits long"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for leak detection.

    ``edit_rate``: edits allowed per character of an item.
    ``recall``: minimum recall for copies with that many edits.
    ``shortest_item``: minimum item length in characters. Shorter items are skipped because they match by chance.
    ``block_chars``: benchmark characters per index, exceeded by at most one item. This bounds the broadcast size.
    """

    edit_rate: float = 0.05
    recall: float = 0.95
    shortest_item: int = 20
    block_chars: int = 1 << 19
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.25
            and 0 < self.recall < 1
            and self.shortest_item > 0
        ):
            raise ValueError(
                "edit_rate must be from 0 to 0.25, recall between 0 and 1, and shortest_item positive"
            )


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield the benchmark items as blocks of (item ID, normalized text) pairs."""
    items = benchmark.filter(col("text").isNotNull()).select(
        col("item_id").cast("long"), "text"
    )
    block, num_chars = [], 0
    for item_id, text in (
        items.distinct().orderBy(length("text"), "text", "item_id").toLocalIterator()
    ):
        if (
            len(normalized := NormalizedTexts([text]).texts()[0])
            >= config.shortest_item
        ):
            block.append((item_id, normalized))
            num_chars += len(normalized)
        if num_chars >= config.block_chars:
            yield block
            block, num_chars = [], 0
    if block:
        yield block


def _search_block(
    texts: DataFrame, block: list[tuple[int | None, str]], config: LeakSearchConfig
) -> DataFrame:
    item_ids, passages = zip(*block)
    sc = texts.sparkSession.sparkContext
    index = sc.broadcast(
        PassageIndex(passages, config.edit_rate, config.recall, config.seed)
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            if matches := index.value.search(batch["text"].to_pylist()):
                leaks = batch.drop_columns("text").take([row for row, _ in matches])
                leaks = leaks.append_column(
                    "item_id",
                    pa.array([item_ids[item] for _, item in matches], pa.int64()),
                )
                yield leaks.append_column(
                    "edits", pa.array(list(matches.values()), pa.int64())
                )

    leaks = materialize(texts.mapInArrow(search_partition, _LEAKS_SCHEMA))
    index.unpersist()
    return leaks


def _with_text_hash(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id`` and ``edits`` for each benchmark item found in each document.

    Matching ignores case, punctuation and spacing. An item-sized window is tested at every word start, and each hash
    collision is verified against the full item, so every reported match is within the edit rate.

    Null or empty documents never match, nor do null, empty or too-short items. Long documents and items are not
    truncated. Duplicate items are reported under each of their IDs, and duplicate documents each produce their own
    rows. Null IDs are preserved, other columns are ignored, and the result is empty if either input is empty.
    """
    spark = documents.sparkSession
    ship_library(spark)
    texts = _with_text_hash(documents).filter(col("text").isNotNull())
    block_leaks = (
        _search_block(texts, block, config)
        for block in _iter_benchmark_blocks(benchmark, config)
    )
    return reduce(
        DataFrame.union, block_leaks, create_literal_df(spark, [], _LEAKS_SCHEMA)
    )


def flag_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the ``item_ids`` found in that row's text."""
    leaked_items = leaks.groupBy(
        col("doc_id").alias("leaked_id"), col("text_hash").alias("leaked_hash")
    ).agg(sort_array(collect_set("item_id")).alias("item_ids"))
    join_cond = [
        col("doc_id").eqNullSafe(col("leaked_id")),
        col("text_hash") == col("leaked_hash"),
    ]
    return (
        _with_text_hash(documents)
        .join(materialize(leaked_items), join_cond, "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def keep_uncontaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that have no leaks, preserving all columns."""
    join_cond = [
        documents["doc_id"].eqNullSafe(leaks["doc_id"]),
        xxhash64(documents["text"]) == leaks["text_hash"],
    ]
    return anti_join_keys(documents, leaks, join_cond)
