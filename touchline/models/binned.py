"""Histogram-based gradient boosting for large datasets, using Spark aggregations over cached blocks of bin indices.

Produces the same model as MLlib's ``GBTRegressor`` at lower cost: a categorical feature is one column regardless of
its one-hot width, and only the smaller of two sibling nodes is aggregated; the other comes from histogram subtraction.
Ties in gain go to the first split, whereas MLlib's choice depends on floating-point rounding.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from touchline.models.histograms import (
    PACKED_SCHEMA,
    ROOT,
    Block,
    Split,
    after_tree,
    build_histograms,
    pack,
    prepare_worker,
    unpack,
)
from touchline.scratch import new_scratch_path, get_scratch_dir
from touchline.shipping import ship_code

_TREES_BETWEEN_CHECKPOINTS = 20
_THRESHOLD_SAMPLE_ROWS = 10_000
_SUMS_PER_REDUCER = 64

# Gains within this relative tolerance differ only due to summation order. Ties go to the first split.
_TIE_TOLERANCE = 1e-9

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class _Tree:
    """Regression tree keyed by node id: split, gain, row count, target sum and sum of squared targets."""

    splits: dict[int, Split] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    totals: dict[int, list[float]] = field(default_factory=dict)
    squares: dict[int, float] = field(default_factory=dict)

    def leaf_means(self) -> dict[int, float]:
        return {
            node: total / count
            for node, (count, total) in self.totals.items()
            if node not in self.splits
        }


def fit_binned(
    df: DataFrame,
    num_rows: int,
    slots: Sequence[tuple[str, Sequence[float] | None]],
    regressor: GBTRegressor,
) -> GBTRegressionModel:
    """Fit boosted trees with the parameters of ``regressor`` on all of ``df``, whose last column is the label.

    ``slots`` gives the source column of each element of the feature vector. For a one-hot indicator it also gives
    the element's value for each category index; numeric features use the column value directly.
    """
    spark = df.sparkSession
    get_scratch_dir(spark)
    ship_code(spark)
    edges, candidates = _find_candidate_splits(df, num_rows, slots, regressor)
    width = max(map(len, edges)) + 1
    # Spark sizes an Arrow batch column by column after every row, so one array column transfers faster than many columns.
    arrays_df = df.select(array(*df.columns).alias("values"))
    packed_df = arrays_df.mapInArrow(
        partial(pack, edges=edges, width=width), PACKED_SCHEMA
    )
    blocks = packed_df.coalesce(spark.sparkContext.defaultParallelism).rdd.map(
        partial(unpack, width=width)
    )

    weights = [1.0] + [regressor.getStepSize()] * (regressor.getMaxIter() - 1)
    trees = []
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    try:
        root_histogram, _ = _aggregate_histograms(blocks, width, {}, [ROOT])
        for iteration, weight in enumerate(weights, start=1):
            tree = _grow_tree(
                root_histogram,
                partial(_aggregate_histograms, blocks, width),
                candidates,
                regressor,
            )
            # The first tree is fitted to the labels, and later trees to twice the residual.
            leaf_updates = {
                leaf: 2 * weight * mean for leaf, mean in tree.leaf_means().items()
            }
            blocks = blocks.map(
                partial(
                    after_tree,
                    splits=tree.splits,
                    steps=leaf_updates,
                    scale=1 if trees else 2,
                )
            )
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if iteration % _TREES_BETWEEN_CHECKPOINTS == 0 and iteration < len(weights):
                blocks.checkpoint()
            root_histogram, sum_squares = _aggregate_histograms(
                blocks, width, {}, [ROOT]
            )
            cached_rdds.pop(0).unpersist()
            tree.squares = dict(zip(leaf_updates, sum_squares.tolist(), strict=True))
            for node in sorted(tree.splits, reverse=True):
                tree.squares[node] = tree.squares[2 * node] + tree.squares[2 * node + 1]
            trees.append(tree)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _to_mllib_model(spark, trees, weights, len(slots), regressor)


def _aggregate_histograms(
    blocks: RDD, width: int, splits: Mapping[int, Split], nodes: Sequence[int]
) -> list[np.ndarray]:
    """Compute the histograms of ``nodes`` and the last tree's per-leaf sums of squares in a single pass."""

    def compute_block_stats(block: Block) -> list[np.ndarray]:
        prepare_worker()
        return [build_histograms(block, splits, nodes, width), block.squares]

    depth = math.ceil(math.log(blocks.getNumPartitions() + 1, _SUMS_PER_REDUCER))
    return blocks.map(compute_block_stats).treeReduce(
        lambda left, right: list(map(np.add, left, right)), depth
    )


def _grow_tree(
    root_histogram: np.ndarray,
    aggregate_nodes: Callable,
    candidates: Sequence[Split],
    regressor: GBTRegressor,
) -> _Tree:
    """Grow a tree level by level from the root histogram, choosing the highest-gain split at each node."""
    bin_ranges = (
        np.array([(split.column, split.low, split.high) for split in candidates], int)
        .reshape(-1, 3)
        .T
    )
    tree, level_histograms = _Tree(
        totals={ROOT: root_histogram[0, 0].sum(axis=0).tolist()}
    ), {ROOT: root_histogram[0]}
    for remaining_levels in reversed(range(regressor.getMaxDepth())):
        smaller_children = []
        for node, histogram in level_histograms.items():
            if best_split := _find_best_split(
                histogram, bin_ranges, regressor.getMinInstancesPerNode()
            ):
                split_index, tree.gains[node], inside, outside = best_split
                tree.splits[node] = candidates[split_index]
                left, right = (
                    (inside, outside)
                    if candidates[split_index].range_is_left
                    else (outside, inside)
                )
                tree.totals |= {2 * node: left, 2 * node + 1: right}
                smaller_children.append(2 * node + (right[0] < left[0]))
        if not (smaller_children and remaining_levels):
            break
        child_histograms = dict(
            zip(smaller_children, aggregate_nodes(tree.splits, smaller_children)[0])
        )
        level_histograms = child_histograms | {
            node ^ 1: level_histograms[node // 2] - histogram
            for node, histogram in child_histograms.items()
        }
    return tree


def _find_best_split(
    histogram: np.ndarray, bin_ranges: np.ndarray, min_rows: int
) -> tuple[int, float, list, list] | None:
    """Return the index and gain of the bin range that most reduces variance, and the count and sum on each side."""
    column, low, high = bin_ranges
    cumulative = histogram.cumsum(axis=1)
    inside = cumulative[column, high] - cumulative[column, low - 1]
    outside = cumulative[column, -1] - inside
    valid_indices = np.flatnonzero(np.minimum(inside[:, 0], outside[:, 0]) >= min_rows)
    (count, total), (other_count, other_total) = (
        inside[valid_indices].T,
        outside[valid_indices].T,
    )
    gains = (
        count
        * other_count
        * ((total / count - other_total / other_count) / (count + other_count)) ** 2
    )
    if not gains.max(initial=0) > np.finfo(float).eps:
        return None
    best = np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))
    return (
        valid_indices[best],
        float(gains[best]),
        inside[valid_indices[best]].tolist(),
        outside[valid_indices[best]].tolist(),
    )


def _find_candidate_splits(
    df: DataFrame,
    num_rows: int,
    slots: Sequence[tuple[str, Sequence[float] | None]],
    regressor: GBTRegressor,
) -> tuple[list[np.ndarray], list[Split]]:
    """Compute each column's bin edges and all candidate splits from a sample of the rows."""
    fraction = min(
        1.0, max(regressor.getMaxBins() ** 2, _THRESHOLD_SAMPLE_ROWS) / num_rows
    )
    sample = _sample_rows(df, fraction, regressor.getSeed())
    thresholds = []
    for name, values_by_category in slots:
        column = sample[df.columns.index(name)]
        values = (
            column
            if values_by_category is None
            else np.take(values_by_category, column.astype(int))
        )
        thresholds.append(
            _find_thresholds(values, fraction * num_rows, regressor.getMaxBins())
        )
    return build_binned_splits(df.columns[:-1], slots, thresholds)


def build_binned_splits(
    columns: Sequence[str],
    slots: Sequence[tuple[str, Sequence[float] | None]],
    thresholds_by_slot: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], list[Split]]:
    """Return the bin edges of ``columns`` and a split for each of the ascending ``thresholds_by_slot``.

    A split's bin range never includes the first bin.
    """
    edges, splits = {}, []
    for slot, ((name, values_by_category), thresholds) in enumerate(
        zip(slots, thresholds_by_slot, strict=True)
    ):
        edges[name] = (
            thresholds
            if values_by_category is None
            else np.arange(len(values_by_category) - 1)
        )
        bin_values = (
            np.append(thresholds, np.inf)
            if values_by_category is None
            else np.array(values_by_category)
        )
        for threshold in thresholds.tolist():
            is_left = bin_values <= threshold
            if range_bins := np.flatnonzero(is_left != is_left[0]).tolist():
                splits.append(
                    Split(
                        slot,
                        threshold,
                        columns.index(name),
                        range_bins[0],
                        range_bins[-1],
                        not is_left[0],
                    )
                )
    return [edges[name] for name in columns], splits


def _sample_rows(df: DataFrame, fraction: float, seed: int) -> np.ndarray:
    """Collect the sample MLlib uses to find thresholds, indexed by column. PySpark's samplers pick different rows."""
    spark = df.sparkSession
    sample_seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sample_jdf = spark._jsparkSession.createDataFrame(
        df._jdf.javaRDD().sample(False, fraction, sample_seed), df._jdf.schema()
    )
    return np.array(DataFrame(sample_jdf, spark).collect(), float).T


def _find_thresholds(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return midpoints for roughly equal-frequency bins. As in MLlib, the sample is zero-padded to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (num_zeros := expected_size - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    stride = expected_size / num_bins
    thresholds, target_count = [], stride
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += stride
    return np.array(thresholds)


def _to_mllib_model(
    spark: SparkSession,
    trees: Sequence[_Tree],
    weights: Sequence[float],
    num_features: int,
    regressor: GBTRegressor,
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them back, for native scoring, saving and loading."""

    def build_metadata(class_name: str, **extra_fields: object) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            base_fields
            | {"uid": regressor.uid, "paramMap": {}, "defaultParamMap": {}}
            | extra_fields
        )

    location = new_scratch_path(spark, "trees")
    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel",
        paramMap=params,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    trees_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel"), weight)
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _node_records(tree)
    ]
    for subdir, file_format, records, schema in (
        ("metadata", "text", [(model_metadata,)], "value string"),
        (
            "treesMetadata",
            "parquet",
            trees_metadata,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", nodes, _NODE_SCHEMA),
    ):
        df = spark.createDataFrame(spark.sparkContext.parallelize(records, 1), schema)
        df.write.save(f"{location}/{subdir}", file_format)
    return GBTRegressionModel.load(location)


def _node_records(tree: _Tree) -> list[tuple]:
    mllib_ids = {node: mllib_id for mllib_id, node in enumerate(sorted(tree.totals))}
    records = []
    for node, mllib_id in mllib_ids.items():
        (count, total), sum_squares, split = (
            tree.totals[node],
            tree.squares[node],
            tree.splits.get(node),
        )
        stats = (
            total / count,
            (sum_squares - total * total / count) / count,
            [count, total, sum_squares],
            int(count),
        )
        children = (mllib_ids.get(2 * node, -1), mllib_ids.get(2 * node + 1, -1))
        split_data = (split.slot, [split.threshold], -1) if split else (-1, [], -1)
        records.append(
            (mllib_id, *stats, tree.gains.get(node, -1.0), *children, split_data)
        )
    return records
