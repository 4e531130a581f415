"""Distributed connected components using hooking and contraction."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from touchline.scratch import materialize


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``, or to the node itself if it is not in ``components``."""
    lookup = components.select(
        col("node").alias("_node"), col("component").alias("_component")
    )
    joined = df.join(lookup, col(node_col) == col("_node"), "left")
    return joined.withColumn(output_col, coalesce("_component", node_col)).drop(
        "_node", "_component"
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at the root of its tree by pointer jumping. Each iteration halves the depth."""
    while True:
        grandparents = materialize(with_component(forest, forest, "component", "above"))
        forest = grandparents.select("node", col("above").alias("component"))
        if grandparents.filter(col("above") != col("component")).isEmpty():
            return forest


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected ``edges`` between columns ``a`` and ``b``.

    Return each ``node`` with its ``component``, the smallest node it can reach. That smallest node has no row itself.

    Each iteration hooks every node onto its smallest neighbour and contracts the resulting trees. Two iterations at
    least halve the node count. The edges of a high-degree node are only aggregated to a minimum or joined, both of
    which Spark distributes across tasks. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    forests = []
    while True:
        endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
        edges = materialize(
            edges.filter(col("a") != col("b")).select(*endpoints).distinct()
        )
        parents = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("component")
        )
        if edges.isEmpty():
            break
        forests.append(_compress_paths(parents))
        edges = with_component(
            with_component(edges, forests[-1], "a", "a"), forests[-1], "b", "b"
        )
    if len(forests) > 1:
        return _compress_paths(reduce(DataFrame.union, forests))
    return forests[0] if forests else parents.limit(0)
