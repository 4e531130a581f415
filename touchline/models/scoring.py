"""Vectorised block scoring for MLlib trees, avoiding MLlib's per-row vector construction and tree traversal."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from touchline.models.binned import build_binned_splits
from touchline.models.histograms import ROOT, sum_leaf_values
from touchline.shipping import ship_code

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def make_block_scorer(
    spark: SparkSession,
    model: GBTRegressionModel,
    columns: Sequence[str],
    slots: Sequence[tuple[str, Sequence[float] | None]],
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that scores an array of the compact ``columns``. ``slots`` must match those used in training."""
    ship_code(spark)
    parsed_trees = list(_parse_trees(model))
    used_conditions = {
        condition for conditions, _ in parsed_trees for condition in conditions.values()
    }
    thresholds = [
        np.sort(
            [
                threshold
                for split_slot, threshold in used_conditions
                if split_slot == slot
            ]
        )
        for slot in range(len(slots))
    ]
    edges, splits = build_binned_splits(columns, slots, thresholds)
    width = max(map(len, edges)) + 1
    split_by_condition = {(split.slot, split.threshold): split for split in splits}
    trees = [
        (
            {
                node: split_by_condition[condition]
                for node, condition in conditions.items()
            },
            leaves,
        )
        for conditions, leaves in parsed_trees
    ]

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return sum_leaf_values(batches, edges, width, trees)

    return arrow_udf(score, "double")


def _parse_trees(
    model: GBTRegressionModel,
) -> Iterator[tuple[dict[int, tuple[int, float]], dict[int, float]]]:
    """Yield each tree's (slot, threshold) conditions by internal node and weighted predictions by leaf.

    MLlib's debug string lists nodes in pre-order, left before right, with values at full precision.
    """
    node_matches = iter(_NODE_PATTERN.findall(model.toDebugString))
    for weight in model.treeWeights:
        conditions, leaves, stack = {}, {}, [ROOT]
        while stack:
            node, (slot, threshold, prediction) = stack.pop(), next(node_matches)
            if prediction:
                leaves[node] = float(weight) * float(prediction)
            else:
                conditions[node] = (int(slot), float(threshold))
                stack += [2 * node + 1, 2 * node]
        yield conditions, leaves
