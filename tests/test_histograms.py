"""Test per-block histogram aggregation against a row-by-row tree traversal."""

import tracemalloc

import numpy as np
import pytest

from touchline.models.histograms import ROOT, Block, Split, after_tree, build_histograms

NUM_COLUMNS = 3


def random_block(num_rows: int, width: int) -> Block:
    rng = np.random.default_rng(0)
    bins = rng.integers(
        width, size=(NUM_COLUMNS, num_rows), dtype=np.min_scalar_type(width)
    )
    return Block(bins, rng.normal(size=num_rows), np.zeros(0))


def random_splits(depth: int, width: int) -> dict[int, Split]:
    rng = np.random.default_rng(1)
    ranges = {
        node: sorted(rng.integers(1, width, 2).tolist())
        for node in range(ROOT, 2**depth)
    }
    return {
        node: Split(0, 0.0, node % NUM_COLUMNS, *bounds, node % 2 == 0)
        for node, bounds in ranges.items()
    }


def find_leaf(bins: list[int], splits: dict[int, Split]) -> int:
    node = ROOT
    while split := splits.get(node):
        node = 2 * node + (
            (split.low <= bins[split.column] <= split.high) != split.range_is_left
        )
    return node


@pytest.mark.parametrize(
    "depth, width", [(0, 1), (0, 16), (0, 256), (3, 8), (3, 300), (10, 5)]
)
def test_rows_are_aggregated_into_their_leaf_histograms(depth, width):
    block = random_block(4000, width)
    splits = random_splits(depth, width)
    leaves = range(2**depth, 2 ** (depth + 1))
    row_leaves = [find_leaf(bins, splits) for bins in block.bins.T.tolist()]
    expected = {node: np.zeros((NUM_COLUMNS, width, 2)) for node in leaves[::-2]}
    for row_leaf, bins, target in zip(row_leaves, block.bins.T, block.targets):
        if row_leaf in expected:
            expected[row_leaf][range(NUM_COLUMNS), bins] += (1, target)
    np.testing.assert_allclose(
        build_histograms(block, splits, list(expected), width),
        list(expected.values()),
        atol=1e-11,
    )

    updated_block = after_tree(
        block, splits, {leaf: float(leaf) for leaf in leaves}, scale=2
    )
    np.testing.assert_array_equal(updated_block.targets, 2 * block.targets - row_leaves)


def test_deep_tree_has_bounded_peak_memory():
    block = random_block(50_000, 64)
    splits = random_splits(8, 64)
    tracemalloc.start()
    try:
        after_tree(block, splits, dict.fromkeys(range(256, 512), 0.5), scale=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * block.targets.nbytes
