"""Jaccard join for hot shingles, which occur in so many prefixes that enumerating pairs would be quadratic.

Documents are bucketed by the largest component on each of their hot shingles (the ``crowd`` column), and each bucket
is split into blocks of bounded size. A task joins one or two blocks using the same prefix filter as the main join and
skips pairs that are already connected, so it emits fewer edges than it has documents.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from touchline.llm.tasks import lengths_to_offsets, run_positions
from touchline.scratch import materialize

DOCUMENTS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 1 << 19


def find_cell_links(cell: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Return edges between the components of similar sets: all if ``every_link``, otherwise a spanning forest."""
    sizes, matches, prefixes = (
        cell[name].to_numpy() for name in ("n_shingles", "matches", "prefix")
    )
    components, lengths = (
        cell["component"].to_numpy(),
        pc.list_value_length(cell["shingles"]).to_numpy(),
    )
    vocabulary, shingles = np.unique(
        pc.list_flatten(cell["shingles"]).to_numpy(), return_inverse=True
    )
    starts = lengths_to_offsets(lengths)[:-1]

    def count_overlap(
        row: int, candidates: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Count the shingles ``row`` shares with each candidate, using only the first ``counts[i]`` of set ``i``."""
        in_row = np.zeros(len(vocabulary), bool)
        in_row[shingles[starts[row] : starts[row] + counts[row]]] = True
        hits = in_row.take(
            shingles.take(run_positions(starts[candidates], counts[candidates]))
        )
        return np.add.reduceat(
            hits, lengths_to_offsets(counts[candidates])[:-1], dtype=np.int64
        )

    edges, unvisited = [], np.ones(len(cell), bool)
    for row in np.flatnonzero(components != cell["crowd"].to_numpy()):
        unvisited[row] = False
        candidates = np.flatnonzero(unvisited & (components != components[row]))
        candidates = candidates[
            count_overlap(row, candidates, prefixes)
            >= np.minimum(matches[row], matches[candidates])
        ]
        overlap = count_overlap(row, candidates, lengths)
        matched = np.unique(
            components[
                candidates[
                    100 * overlap
                    >= percent * (sizes[row] + sizes[candidates] - overlap)
                ]
            ]
        )
        edges += [{"a": components[row], "b": component} for component in matched]
        if not every_link:
            components = np.where(
                np.isin(components, matched), components[row], components
            )
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _required_block_count(condition: Column) -> Column:
    num_documents = count_if(condition)
    num_shingles = F.sum(when(condition, col("shared")))
    return ceil(
        greatest(num_documents / DOCUMENTS_PER_BLOCK, num_shingles / SHINGLES_PER_BLOCK)
    )


def join_hot_shingles(
    entries: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    exhaustive: bool = True,
    every_link: bool = False,
) -> DataFrame:
    """Return edges between the components of similar documents in the prefix ``entries``.

    Each entry carries its own ``component`` and the ``largest`` component in its posting list.

    If ``exhaustive``, each block outside the largest component is joined with every block. Otherwise blocks are only
    self-joined, which takes linear time and connects nearly every document that has many matches.
    """
    members = entries.selectExpr(
        "largest AS crowd", "doc_id", "component", "shared"
    ).distinct()
    is_outer = col("component") != col("crowd")
    counts = members.groupBy("crowd").agg(
        _required_block_count(is_outer).alias("outer"),
        _required_block_count(~is_outer).alias("inner"),
    )
    members = members.drop("shared").join(
        materialize(counts.filter(col("outer") > 0)), "crowd"
    )

    doc_hash = xxhash64("doc_id")
    num_outer = col("outer")
    num_blocks = col("outer") + col("inner")
    if exhaustive:
        block = when(is_outer, pmod(doc_hash, num_outer)).otherwise(
            num_outer + pmod(doc_hash, "inner")
        )
        paired_blocks = sequence(
            lit(0), when(is_outer, num_blocks).otherwise(num_outer) - 1
        )
        cell = explode(
            transform(
                paired_blocks,
                lambda x: least(block, x) * num_blocks + greatest(block, x),
            )
        )
    else:
        cell = pmod(doc_hash, num_blocks)
    cells = (
        members.join(shingle_sets, "doc_id")
        .withColumn("cell", cell)
        .groupBy("crowd", "cell")
    )
    return cells.applyInArrow(
        lambda table: find_cell_links(table, percent, every_link), "a long, b long"
    )
