"""Connected components of a link table, by repeated contraction.

In every round each node looks at most two links away for the neighbour with the lowest
random rank and takes that neighbour as its label; links are then redrawn between labels.
Stars and cliques collapse in one round and long chains shrink by a constant factor, so
the number of rounds grows with the logarithm of the longest chain. Links, labels and
nodes stay distributed; a node with very many links is only ever aggregated or met in a
plain join, which adaptive execution can split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brainframe.session import written_copy


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; nodes of one component share a root.

    Links are undirected; loops and repeats are allowed. Nodes without a link to another
    node have no row. The root is some node of the component, not its smallest.
    """
    current = written_copy(_proper(links.select("a", "b")))
    steps = []
    while not current.isEmpty():
        labels = written_copy(_labels(current, len(steps)))
        steps.append(labels)
        left = labels.select(F.col("node").alias("a"), F.col("root").alias("_a"))
        right = labels.select(F.col("node").alias("b"), F.col("root").alias("_b"))
        redrawn = current.join(left, "a").join(right, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        current = written_copy(_proper(redrawn))
    if not steps:
        return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0]
    for labels in steps[1:]:
        later = labels.select(F.col("node").alias("root"), F.col("root").alias("_later"))
        roots = roots.join(later, "root", "left").select("node", F.coalesce("_later", "root").alias("root"))
    return roots


def _proper(links: DataFrame) -> DataFrame:
    """Links between different nodes, once each."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _labels(links: DataFrame, turn: int) -> DataFrame:
    """For each node, the lowest-ranked node at most two links away (itself included)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def rank(column: str):
        return F.struct(F.xxhash64(F.lit(turn), F.col(column)).alias("r"), F.col(column).alias("node"))

    near = both.groupBy("a").agg(F.min(rank("b")).alias("n"))
    near = written_copy(near.select(F.col("a").alias("b"), F.least("n", rank("a")).alias("n")))
    # Every node is its neighbours' neighbour, so its own rank takes part as well.
    return both.join(near, "b").groupBy("a").agg(F.min("n").alias("n")).select(
        F.col("a").alias("node"), F.col("n.node").alias("root"))


def merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (each entry names the lowest index of its component) after linking i with j."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up
    return root
