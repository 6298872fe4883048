"""Scores of trees and forests at several depths from one fit.

Trees grow level by level, so the first levels of a deep tree are the tree that
a lower ``maxDepth`` gives. A fit of the deepest one therefore tells the scores
of all: each leaf stands for the node above it at which a shallower tree ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import run_dir

LEAF = "_leaf"


def nested_points(estimator: Estimator, grid: list[dict]) -> list[list[int]]:
    """Numbers of the grid points that one fit serves, the deepest first: those that differ in depth only."""
    if not isinstance(estimator, (DecisionTreeClassifier, RandomForestClassifier)):
        return [[i] for i in range(len(grid))]
    groups: dict = {}
    for i, point in enumerate(grid):
        groups.setdefault(tuple(sorted((p.name, v) for p, v in point.items() if p.name != "maxDepth")), []).append(i)
    return [sorted(group, key=lambda i: -depth_of(estimator, grid[i])) for group in groups.values()]


def depth_of(estimator: Estimator, point: dict) -> int:
    """The largest depth of trees at a grid point."""
    return point.get(estimator.maxDepth, estimator.getOrDefault("maxDepth"))


def _shares(weights: np.ndarray) -> np.ndarray:
    """Every row divided by its sum; rows of zeros stay."""
    total = weights.sum(axis=1, keepdims=True)
    return np.divide(weights, total, out=np.zeros_like(weights), where=total != 0)


def _ends(nodes: list, depth: int) -> np.ndarray:
    """Class weights of the node at which each leaf of a tree ends when it has at most ``depth`` levels of splits.

    ``nodes`` are in the order of their ids, each before those below it. As in
    a fit, two leaves of one node that predict the same class become one.
    """
    level = np.zeros(len(nodes), dtype=int)
    for node in nodes:
        if node.leftChild >= 0:
            level[[node.leftChild, node.rightChild]] = level[node.id] + 1
    says = [None] * len(nodes)  # the class that a node predicts if it is a leaf
    for node in reversed(nodes):
        if node.leftChild < 0 or level[node.id] >= depth:
            says[node.id] = node.prediction
        elif says[node.leftChild] == says[node.rightChild]:
            says[node.id] = says[node.leftChild]
    end = list(range(len(nodes)))
    for node in nodes:
        if node.leftChild >= 0 and says[node.id] is not None:
            end[node.leftChild] = end[node.rightChild] = end[node.id]
        elif node.leftChild >= 0:
            end[node.leftChild], end[node.rightChild] = node.leftChild, node.rightChild
    return np.array([nodes[end[node.id]].impurityStats for node in nodes if node.leftChild < 0])


def _trees(model: Model, df: DataFrame) -> list[list]:
    """The nodes of every tree, from the saved model."""
    path = run_dir(df.sparkSession, "trees")
    model.write().save(path)
    saved = df.sparkSession.read.parquet(f"{path}/data")
    if "nodeData" in saved.columns:
        saved = saved.select("treeID", "nodeData.*")
    else:
        saved = saved.withColumn("treeID", F.lit(0))
    trees: dict = {}
    for node in saved.select("treeID", "id", "prediction", "impurityStats", "leftChild", "rightChild").collect():
        trees.setdefault(node.treeID, []).append(node)
    return [sorted(trees[k], key=lambda node: node.id) for k in sorted(trees)]


def _votes(shares: list[list[np.ndarray]]):
    """Probability of class 1 at every depth from the leaves of a row; ``shares`` has the votes by depth, tree and leaf."""
    def run(leaves: pa.Array) -> pa.Array:
        leaf = leaves.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(leaves), -1)
        scores = np.empty((len(leaves), len(shares)))
        for i, trees in enumerate(shares):
            votes = sum(share[leaf[:, k]] for k, share in enumerate(trees))
            scores[:, i] = _shares(votes)[:, 1]
        offsets = np.arange(len(leaves) + 1, dtype=np.int32) * len(shares)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(scores.ravel()))
    return run


def scores_at_depths(model: Model, scored: DataFrame, depths: list[int]) -> Column:
    """``array<double>``: the probability of class 1 if the trees of ``model`` had ended at each of ``depths``.

    ``scored`` comes from the model, with the leaves in column ``LEAF``.
    """
    trees = _trees(model, scored)
    shares = [[_shares(_ends(nodes, depth)) for nodes in trees] for depth in depths]
    leaves = F.array(LEAF) if dict(scored.dtypes)[LEAF] == "double" else vector_to_array(LEAF)
    return F.arrow_udf(_votes(shares), "array<double>")(leaves)
