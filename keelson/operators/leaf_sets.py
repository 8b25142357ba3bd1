"""Scores of a fitted forest for rows in which one value is exchanged.

For each value of a feature and each tree, the leaves that the value still
allows are bits of one number. The bits that all values of a row share are its
leaf, so exchanging one value needs no new walk through the trees.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# Leaves of a tree whose bits fit one number: those of depth 5.
LEAVES = 32
ALL = np.uint32(2 ** LEAVES - 1)
# Rows scored at once, few enough for a processor's cache.
ROWS = 256


def _place(leaf: np.ndarray) -> np.ndarray:
    """A different number below 32 for each single bit (a de Bruijn sequence)."""
    return (leaf * np.uint32(0x077CB531)) >> np.uint32(27)


@dataclass
class LeafSets:
    """``edges`` are the thresholds of each feature, ``allowed`` (value, tree)
    the leaves left by each value between them, ``share`` (tree, place) the
    share of class 1 in a leaf."""
    edges: list[np.ndarray]
    allowed: list[np.ndarray]
    share: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel) -> "LeafSets":
        """Read the nodes of a fitted forest of two classes, at most 5 deep."""
        path = f"{checkpoint_dir(spark)}/forest-{uuid.uuid4().hex}"
        model.save(path)
        node, stats = F.col("nodeData"), F.col("nodeData.impurityStats")
        nodes = spark.read.parquet(f"{path}/data").select(
            F.col("treeID").alias("tree"), node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
            node["split"]["featureIndex"].alias("feature"), F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
            F.try_divide(stats[1], stats[0] + stats[1]).alias("share")).toPandas()
        return cls.from_nodes(nodes, model.numFeatures, model.getNumTrees)

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, features: int, trees: int) -> "LeafSets":
        """``nodes`` has a row for each (tree, id); children have larger ids, and leaves have no ``left``, shown as -1."""
        inner = nodes[nodes["left"] >= 0]
        edges = [np.unique(inner.loc[inner["feature"] == f, "threshold"]) for f in range(features)]
        allowed = [np.full((len(e) + 1, trees), ALL) for e in edges]
        share = np.zeros((trees, LEAVES))
        for tree, own in nodes.sort_values("id", ascending=False).groupby("tree"):
            if (own["left"] < 0).sum() > LEAVES:
                raise ValueError(f"a tree has more than {LEAVES} leaves")
            below, bit = {}, 1
            for n in own.itertuples():
                if n.left < 0:
                    below[n.id] = np.uint32(bit)
                    share[tree, _place(np.array([bit], np.uint32))[0]] = n.share
                    bit *= 2
                    continue
                below[n.id] = below[n.left] | below[n.right]
                cut = np.searchsorted(edges[n.feature], n.threshold) + 1
                allowed[n.feature][:cut, tree] &= ~below[n.right]
                allowed[n.feature][cut:, tree] &= ~below[n.left]
            for values in allowed:
                values[:, tree] &= below[0]
        return cls(edges, allowed, share)

    def _leaves(self, feature: int, x: np.ndarray) -> np.ndarray:
        return self.allowed[feature][np.searchsorted(self.edges[feature], x)]

    def exchanged(self, x: np.ndarray, other: np.ndarray, changed: Sequence[int]) -> np.ndarray:
        """(rows, changed): the score of each row of ``x`` with only that feature taken from ``other``."""
        out = np.empty((len(x), len(changed)))
        first = np.arange(len(self.share), dtype=np.uint32) * np.uint32(LEAVES)
        for start in range(0, len(x), ROWS):
            part = slice(start, start + ROWS)
            own = [self._leaves(f, x[part, f]) for f in range(x.shape[1])]
            before = [ALL, *accumulate(own[:-1], np.bitwise_and)]
            after = [ALL, *accumulate(own[:0:-1], np.bitwise_and)][::-1]
            for i, f in enumerate(changed):
                leaf = self._leaves(f, other[part, f]) & before[f] & after[f]
                out[part, i] = self.share.take(_place(leaf) + first).mean(axis=1)
        return out
