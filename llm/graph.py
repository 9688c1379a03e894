"""Connected components of graphs too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.frames import stored


def stars(pairs: np.ndarray) -> np.ndarray:
    """The fewest pairs that connect what pairs (n x 2) connect: each node with the smallest it hangs together with."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    label = np.arange(len(nodes))
    while (differ := label[a] != label[b]).any():
        a, b = a[differ], b[differ]
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label != (further := label[label])).any():
            label = further
    moved = label != np.arange(len(nodes))
    return np.column_stack((nodes[label[moved]], nodes[moved]))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); the component is its smallest node.

    Each round a node takes the least label around it and passes it on to the
    node that its old label names; then it takes its old label's own label.  So
    whole groups move at once, and the rounds grow with the logarithm of the
    longest path.  Every round is stored and read back: lineage stays short, a lost
    executor costs one, and Spark knows the real sizes.  Its estimates for a
    join of joins multiply, and after many rounds the number alone fills the memory.
    """
    edges = stored(edges, "component-edges")  # read twice
    both = stored(edges.union(edges.select("b", "a")).where("a <> b").distinct(), "component-edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = stored(labels.select("node", F.least("node", "component").alias("component")), "component-labels")
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        ahead = labels.select(F.col("node").alias("named"), F.col("component").alias("further"))
        step = labels.join(around, F.col("node") == F.col("a")).join(ahead, F.col("component") == F.col("named"))
        step = step.select("node", F.col("component").alias("old"), F.least("further", "near").alias("label"))
        passed = step.groupBy(F.col("old").alias("node")).agg(F.lit(None).cast("bigint").alias("old"), F.min("label").alias("label"))
        moved = step.unionByName(passed).groupBy("node").agg(F.max("old").alias("old"), F.min("label").alias("component"))
        moved = stored(moved, "component-labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
