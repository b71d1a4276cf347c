"""Links between records: spanning edges within a task, connected components across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.operators.graph import min_label_components
from drillscope.session import materialize


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one edge for each node that connect the same nodes as the edges a-b."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every end of the edges (a, b); a component is named by its smallest node."""
    edges = materialize(edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("label", F.col("node"))
    return min_label_components(nodes, edges).withColumnRenamed("label", "component")
