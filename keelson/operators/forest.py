"""Many decision trees grown together on resamples that the caller knows.

MLlib keeps to itself which rows a tree's bootstrap left out. Here every row
carries its count in each tree's resample, and all trees grow by one level in
one pass over the rows, so 300 trees take as many Spark jobs as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import hashed_uniform, poisson1


def resample_counts(key: str, trees: int, seed: int = 42) -> Column:
    """How often a row is drawn into the bootstrap resample of each tree; 0 leaves it out."""
    return F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: poisson1(hashed_uniform(seed, key, t)).cast("tinyint"))


@dataclass
class Forest:
    """Trees as arrays over (tree, node); the children of node i are 2i + 1 and 2i + 2, and leaves have feature -1."""
    features: tuple[str, ...]
    feature: np.ndarray
    threshold: np.ndarray
    share: np.ndarray

    def nodes(self, x: np.ndarray, tree: int) -> np.ndarray:
        """The node that each row of ``x`` ends in."""
        node, rows = np.zeros(len(x), dtype=int), np.arange(len(x))
        while True:
            feature = self.feature[tree, node]
            inner = feature >= 0
            if not inner.any():
                return node
            above = x[rows, feature] > self.threshold[tree, node]
            node = np.where(inner, 2 * node + 1 + above, node)

    def scores(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """(keep..., scores): each tree's share of class 1 for the row."""
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    x = np.vstack(rows.pop("_x"))
                    found = np.stack([self.share[t, self.nodes(x, t)] for t in range(len(self.share))], axis=1)
                    yield rows.assign(scores=list(found))

        data = df.select(*keep, feature_values(self.features))
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema)
        return data.mapInPandas(score, f"{kept}, scores array<double>")


def feature_values(features: Sequence[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features]).alias("_x")


def _thresholds(df: DataFrame, features: Sequence[str], bins: int) -> list[np.ndarray]:
    """Values that may split a feature: its quantiles, without repeats."""
    shares = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), shares, 10_000).alias(f) for f in features]).first()
    return [np.unique(row[f] or []) for f in features]


def split_values(df: DataFrame, features: Sequence[str], bins: int = 256) -> list[np.ndarray]:
    """All values of a feature that has fewer than ``bins``, else its quantiles."""
    shares = [i / bins for i in range(1, bins)]
    cells = [F.struct(F.lit(i).alias("i"), F.col(f).cast("double").alias("x")) for i, f in enumerate(features)]
    each = df.select(F.inline(F.array(*cells))).distinct().groupBy("i").agg(F.count("x"), F.percentile_approx("x", shares, 10_000))
    few = {i: np.unique(x) for i, n, x in each.collect() if n < bins}
    return [few.get(i, many) for i, many in enumerate(_thresholds(df, features, bins))]


def grow_trees(df: DataFrame, features: Sequence[str], counts: str, trees: int, depth: int = 5, label: str = "label",
               class_weights: tuple[float, float] = (1.0, 1.0), per_node: int | None = None, bins: int = 64,
               seed: int = 42) -> Forest:
    """Grow ``trees`` Gini trees on binary labels, each on its own resample.

    ``counts`` is the column of ``resample_counts``. Each node tries
    ``per_node`` features (the square root of their number unless given) at up
    to ``bins`` - 1 quantiles. Features must not be null. Rows are counted in
    whole numbers, so the trees do not depend on how rows are partitioned. Of
    equally good splits the first feature and smallest value win. Only counts
    per node and the finished nodes leave the tasks, and their number depends
    on the forest, not on the rows.
    """
    edges = _thresholds(df, features, bins)
    width = per_node or max(1, round(math.sqrt(len(features))))
    size = 2 ** (depth + 1) - 1
    forest = Forest(tuple(features), np.full((trees, size), -1), np.zeros((trees, size)), np.full((trees, size), 0.5))
    weights = np.array(class_weights)
    data = df.select(feature_values(features), F.col(label).cast("int").alias("_y"), F.col(counts).alias("_n"))

    for level in range(depth):
        first, here = 2 ** level - 1, 2 ** level
        tried = np.array([[np.sort(np.random.default_rng([seed, t, first + i]).permutation(len(features))[:width])
                           for i in range(here)] for t in range(trees)])
        shape = (here, width, bins, 2)

        def count_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            cells = np.zeros((trees, math.prod(shape)), dtype=np.int64)
            for rows in batches:
                if not len(rows):
                    continue
                x, drawn, y = np.vstack(rows["_x"]), np.vstack(rows["_n"]), rows["_y"].to_numpy()
                place = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
                for t in range(trees):
                    node = forest.nodes(x, t) - first
                    used = np.flatnonzero((node >= 0) & (drawn[:, t] > 0))
                    node = node[used]
                    value = place[used[:, None], tried[t, node]]
                    cell = np.ravel_multi_index((node[:, None], np.arange(width), value, y[used, None]), shape)
                    cells[t] += np.bincount(cell.ravel(), np.repeat(drawn[used, t], width), cells.shape[1]).astype(np.int64)
            tree, cell = np.nonzero(cells)
            yield pd.DataFrame({"tree": tree, "cell": cell, "n": cells[tree, cell]})

        def best_splits(rows: pd.DataFrame) -> pd.DataFrame:
            t = rows["tree"].iat[0]
            n = np.zeros(math.prod(shape))
            n[rows["cell"]] = rows["n"]
            left = np.cumsum(n.reshape(shape), axis=2)
            total = left[:, :, -1:]
            sides = np.stack([left, total - left]) * weights
            mass = sides.sum(-1)
            purity = np.where((mass > 0).all(0), (np.square(sides).sum(-1) / np.maximum(mass, 1e-300)).sum(0), -np.inf)
            both = (total * weights)[:, 0, 0]
            node = np.flatnonzero(both.sum(-1) > 0)
            both = both[node]
            whole = both.sum(-1)
            # Rounding lets equal splits differ in their last digits.
            purity = np.round(purity.reshape(here, -1)[node] / whole[:, None], 12)
            slot, value = np.divmod(purity.argmax(1), bins)
            better = purity.max(1) > np.round(np.square(both).sum(-1) / whole ** 2, 12)
            share = sides[..., 1] / np.maximum(mass, 1e-300)
            return pd.DataFrame({
                "tree": t, "node": first + node, "feature": np.where(better, tried[t, node, slot], -1), "place": value,
                "share": both[:, 1] / whole,
                "left": share[0, node, slot, value], "right": share[1, node, slot, value]})

        counted = data.mapInPandas(count_rows, "tree int, cell long, n long").groupBy("tree", "cell").agg(F.sum("n").alias("n"))
        found = counted.groupBy("tree").applyInPandas(
            best_splits, "tree int, node int, feature int, place int, share double, left double, right double").toPandas()
        for s in found.itertuples():
            forest.share[s.tree, s.node] = s.share
            if s.feature >= 0:
                forest.feature[s.tree, s.node] = s.feature
                forest.threshold[s.tree, s.node] = edges[s.feature][s.place]
                forest.share[s.tree, [2 * s.node + 1, 2 * s.node + 2]] = s.left, s.right
        if not (found["feature"] >= 0).any():
            break
    return forest
