"""Executor-side routines for large models: pack rows into binned blocks, build per-node histograms and score rows.

Tree nodes use heap indexing: the root is node 1, and node n has left child 2n and right child 2n + 1.
"""

import gc
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ROOT = 1
PACKED_SCHEMA = "bins binary, targets binary"

# Sized so that a block and its working arrays roughly fill the per-core CPU cache.
_ROWS_PER_BLOCK = 60_000
_ROWS_PER_CELL = 3
_BYTES_TO_REUSE = 16 << 20


class Split(NamedTuple):
    """A ``threshold`` on a feature ``slot``, which separates bins ``low`` to ``high`` of a column from the rest."""

    slot: int
    threshold: float
    column: int
    low: int
    high: int
    range_is_left: bool

    def goes_left(self, bins: np.ndarray) -> np.ndarray:
        # Bins are unsigned, so values below the range wrap around and compare as above it.
        offsets = bins[self.column] - self.low
        span = self.high - self.low
        return offsets <= span if self.range_is_left else offsets > span


class Block(NamedTuple):
    """A block of rows: column-major bin indices, targets, and the last tree's per-leaf sums of squared targets."""

    bins: np.ndarray
    targets: np.ndarray
    squares: np.ndarray


@cache
def prepare_worker() -> None:
    """Tune memory management, once per worker process, for the hundreds of short tasks in a fit.

    A worker runs garbage collection after every task, and traversing the objects of all imported modules takes
    longer than aggregating several blocks, so those objects are frozen. Allocating and freeing a large array
    stops the C allocator from returning each block's memory to the OS and then faulting it back in page by page.
    """
    gc.collect()
    gc.freeze()
    np.empty(_BYTES_TO_REUSE, np.uint8)


def pack(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray], width: int
) -> Iterator[pa.RecordBatch]:
    """Bin and serialise the input arrays into one row per block.

    The last element of each array is the label. A column's ``edges`` define at most ``width`` bins.
    """
    for *columns, labels in _iter_column_blocks(batch[0] for batch in batches):
        yield pa.record_batch(
            {
                "bins": [_bin_columns(columns, edges, width).tobytes()],
                "targets": [labels.tobytes()],
            }
        )


def unpack(packed: Sequence[bytes], width: int) -> Block:
    bins = np.frombuffer(packed[0], np.min_scalar_type(width))
    targets = np.frombuffer(packed[1], np.float64)
    return Block(bins.reshape(-1, len(targets)), targets, np.zeros(0))


def build_histograms(
    block: Block, splits: Mapping[int, Split], nodes: Sequence[int], width: int
) -> np.ndarray:
    """Return the row count and target sum for each node, column and bin."""
    bins = block.bins
    targets = block.targets
    node_indices = 0
    if ROOT not in nodes:
        node_indices = assign_node_indices(bins, splits, nodes)
        active_rows = np.flatnonzero(node_indices < len(nodes))
        bins = bins.take(active_rows, axis=1)
        targets = targets.take(active_rows)
        node_indices = node_indices.take(active_rows)
    # Use the real part for the count and the imaginary part for the sum, so both accumulate in one pass.
    weights = np.empty(len(targets), np.complex128)
    weights.real, weights.imag = 1, targets

    # When rows far outnumber cells, build a joint histogram of two columns in one pass and take its marginals.
    columns_per_pass = (
        2 if len(weights) >= _ROWS_PER_CELL * len(nodes) * width**2 else 1
    )
    histograms = []
    for columns in batched(bins, columns_per_pass):
        histogram = np.zeros((len(nodes), *[width] * len(columns)), np.complex128)
        cell_indices = np.asarray(node_indices, np.min_scalar_type(histogram.size))
        for column in columns:
            cell_indices = np.add(
                cell_indices * width, column, dtype=cell_indices.dtype
            )
        np.add.at(histogram.reshape(-1), cell_indices.astype(np.intp), weights)
        histograms += (
            [histogram.sum(axis=2), histogram.sum(axis=1)]
            if len(columns) == 2
            else [histogram]
        )
    return np.stack(histograms, axis=1)[..., None].view(np.float64)


def after_tree(
    block: Block, splits: Mapping[int, Split], steps: Mapping[int, float], scale: float
) -> Block:
    """Return the block with updated targets: each is multiplied by ``scale``, then its leaf's step is subtracted."""
    leaf_indices = assign_node_indices(block.bins, splits, list(steps)).astype(np.intp)
    targets = block.targets * scale
    targets -= np.take(list(steps.values()), leaf_indices)
    return Block(
        block.bins,
        targets,
        np.bincount(leaf_indices, np.square(block.targets), len(steps)),
    )


def sum_leaf_values(
    batches: Iterable[pa.Array],
    edges: Sequence[np.ndarray],
    width: int,
    trees: Sequence[tuple[Mapping[int, Split], Mapping[int, float]]],
) -> Iterator[pa.Array]:
    """Score each feature array by summing its leaf values across ``trees``, given as (splits, leaf values) pairs."""
    for columns in _iter_column_blocks(batches):
        bins = _bin_columns(columns, edges, width)
        predictions = np.zeros(columns.shape[1])
        for splits, leaves in trees:
            predictions += np.take(
                list(leaves.values()), assign_node_indices(bins, splits, list(leaves))
            )
        yield pa.array(predictions)


def assign_node_indices(
    bins: np.ndarray, splits: Mapping[int, Split], nodes: Sequence[int]
) -> np.ndarray:
    """Return the index in ``nodes`` of each row's terminal node, or ``len(nodes)`` if that node is not listed."""
    index_type = np.min_scalar_type(len(nodes)).type
    index_by_node = {node: index_type(index) for index, node in enumerate(nodes)}
    return np.broadcast_to(
        _traverse_subtree(ROOT, bins, splits, index_by_node, index_type(len(nodes))),
        bins.shape[1],
    )


def _traverse_subtree(
    node: int,
    bins: np.ndarray,
    splits: Mapping[int, Split],
    index_by_node: Mapping[int, np.integer],
    default_index: np.integer,
) -> np.ndarray | np.integer:
    """Return each row's terminal node index, starting from ``node``. Depth-first traversal keeps few arrays in memory."""
    if node not in splits:
        return index_by_node.get(node, default_index)
    left = _traverse_subtree(2 * node, bins, splits, index_by_node, default_index)
    right = _traverse_subtree(2 * node + 1, bins, splits, index_by_node, default_index)
    # Branchless equivalent of np.where, which would branch on every row.
    return right ^ (splits[node].goes_left(bins).view(np.uint8) * (left ^ right))


def _bin_columns(
    columns: Iterable[np.ndarray], edges: Sequence[np.ndarray], width: int
) -> np.ndarray:
    return np.array(
        list(map(np.searchsorted, edges, columns)), np.min_scalar_type(width)
    )


def _iter_column_blocks(batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    """Regroup batches of equal-length lists into (column, row) arrays of roughly one block each."""

    def to_columns(list_array: pa.Array) -> np.ndarray:
        return list_array.flatten().to_numpy().reshape(len(list_array), -1).T

    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _ROWS_PER_BLOCK:
            yield to_columns(pa.concat_arrays(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield to_columns(pa.concat_arrays(buffer))
