"""Forests of trees without a depth limit, kept as a table.

The nodes of such trees grow with the rows, so neither the driver nor one task
holds a forest. ``grow_trees`` grows the first levels over all rows where there
are many. Below them each task finishes the part of one tree that begins at one
node, from the rows that reach it, and the parts are rows of a DataFrame.
Scoring brings rows and parts together by the same nodes.

A tree that stops at some depth is the top of the same tree grown further, so
one forest scores every depth.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .forest import Forest, feature_values, grow_trees, resample_counts, split_values

# Training rows from which one task finishes its part of a tree.
PART_ROWS = 100_000
PART = "tree int, start int, feature binary, place binary, share binary, mass double, gains array<double>"


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _depth(node: int) -> int:
    return (node + 1).bit_length() - 1


def grow_part(places: np.ndarray, drawn: np.ndarray, weights: np.ndarray, width: int, rng: np.random.Generator,
              depth: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one Gini tree, all nodes of a level at once.

    ``places`` (rows x features) are values as numbers from 0 to 255, ``drawn``
    (rows x 2) how often each row counts for each label. Returns for each node,
    level by level, the feature (-1 in leaves), the largest place that goes
    left and the share of class 1, and the purity gained by each feature. The
    children of the k-th inner node, from 0, are nodes 2k + 1 and 2k + 2. Of
    equally good splits the first feature and smallest value win.
    """
    total, node = drawn.sum(0, keepdims=True), np.zeros(len(places), dtype=np.int64)
    gains, levels = np.zeros(places.shape[1]), []
    while len(total):
        mass = total * weights
        whole = mass.sum(1)
        feature, place = np.full(len(total), -1, dtype=np.int16), np.zeros(len(total), dtype=np.uint8)
        levels.append((feature, place, mass[:, 1] / whole))
        tried = np.sort(np.argsort(rng.random((len(total), places.shape[1])), axis=1)[:, :width], axis=1)
        mixed = total.min(1)[node] > 0
        places, drawn, node = places[mixed], drawn[mixed], node[mixed]
        if not len(node) or len(levels) - 1 == depth:
            break

        # Rows by node, tried feature and place; the last row of each place ends a possible left side.
        key = ((node[:, None] * width + np.arange(width)) * 256 + np.take_along_axis(places, tried[node], axis=1)).ravel()
        order = np.argsort(key)
        key = key[order]
        end = np.append(np.flatnonzero(key[1:] != key[:-1]), len(key) - 1)
        left, (slot, value) = np.cumsum(drawn[order // width], axis=0)[end], np.divmod(key[end], 256)
        first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        before = np.concatenate([np.zeros((1, 2), dtype=left.dtype), left[first[1:] - 1]])
        left = left - np.repeat(before, np.diff(np.append(first, len(slot))), axis=0)
        own = slot // width
        sides = np.stack([left, total[own] - left])
        weighted = sides * weights
        heavy = weighted.sum(-1)
        # Rounding lets equal splits differ in their last digits.
        purity = np.round((np.square(weighted).sum(-1) / np.maximum(heavy, 1e-300)).sum(0) / whole[own], 12)
        found = np.flatnonzero((heavy[1] > 0) & (purity > np.round(np.square(mass).sum(1) / whole ** 2, 12)[own]))
        best = np.zeros(len(total))
        np.maximum.at(best, own[found], purity[found])
        split, at = np.unique(own[found[purity[found] == best[own[found]]]], return_index=True)
        at = found[purity[found] == best[own[found]]][at]

        feature[split], place[split] = tried[split, slot[at] % width], value[at]
        np.add.at(gains, feature[split], (purity[at] - np.square(mass[split]).sum(1) / whole[split] ** 2) * whole[split])
        rank = np.full(len(total), -1)
        rank[split] = np.arange(len(split))
        inner = rank[node] >= 0
        places, drawn, node = places[inner], drawn[inner], node[inner]
        above = places[np.arange(len(node)), feature[node]] > place[node]
        node = 2 * rank[node] + above
        total = sides[:, at].transpose(1, 0, 2).reshape(-1, 2)
    return *(np.concatenate(x) for x in zip(*levels)), gains


@dataclass
class DeepForest:
    """``top`` holds the first levels; ``parts`` one row for each tree and node of ``top`` where a part begins."""
    features: tuple[str, ...]
    values: list[np.ndarray]
    top: Forest
    parts: DataFrame

    def scores(self, df: DataFrame, key: str, depths: Sequence[int | None] = (None,)) -> DataFrame:
        """(key, scores): the mean share of class 1 over the trees for each of ``depths``, None being
        the whole tree. ``key`` is unique."""
        top, width = self.top, len(self.features)

        def score(group: tuple, rows: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
            tree, start = map(int, group)
            if not len(rows):
                return pd.DataFrame({key: [], "shares": []})
            places = _joined(rows["places"], np.uint8).reshape(-1, width)
            level, node, at = _depth(start), np.zeros(len(places), dtype=np.int64), np.arange(len(places))
            shares = {d: np.full(len(places), top.share[tree, ((start + 1) >> max(level - d, 0)) - 1]) for d in depths if d is not None}
            shares.setdefault(None, np.full(len(places), top.share[tree, start]))
            if len(parts):
                feature, place, share = (np.frombuffer(parts[c].iat[0], kind) for c, kind in
                                         (("feature", np.int16), ("place", np.uint8), ("share", np.float64)))
                child = 2 * np.cumsum(feature >= 0) - 1
                while True:
                    if level in shares:
                        shares[level] = share[node]
                    inner = feature[node] >= 0
                    if not inner.any():
                        break
                    above = places[at, feature[node]] > place[node]
                    node = np.where(inner, child[node] + above, node)
                    level += 1
                shares |= {d: share[node] for d in depths if d is None or d > level}
            return pd.DataFrame({key: np.concatenate(rows["ids"].to_numpy()), "shares": list(np.stack([shares[d] for d in depths], axis=1))})

        kind = df.schema[key].dataType.simpleString()
        rows = _dealt(df.select(F.col(key).alias("_id"), feature_values(self.features)), self.values, top, f"ids array<{kind}>")
        found = (rows.groupBy("tree", "start").cogroup(self.parts.groupBy("tree", "start"))
                 .applyInPandas(score, f"`{key}` {kind}, shares array<double>"))
        # The order in which trees are added changes the last digits.
        return found.groupBy(key).agg(F.array(*[F.round(F.avg(F.col("shares")[i]), 12) for i in range(len(depths))]).alias("scores"))

    @property
    def featureImportances(self) -> DenseVector:
        """Purity gained by each feature: shares of each tree's gain, averaged over the trees."""
        top, gains = self.top, np.zeros((len(self.top.share), len(self.features)))
        mass = np.zeros(top.share.shape)
        for part in self.parts.select("tree", "start", "mass", "gains").collect():
            gains[part.tree] += part.gains
            mass[part.tree, part.start] = part.mass
        purity = np.square(top.share) + np.square(1 - top.share)
        for node in reversed(range(top.share.shape[1] // 2)):
            inner, sides = np.flatnonzero(top.feature[:, node] >= 0), [2 * node + 1, 2 * node + 2]
            mass[inner, node] = mass[inner][:, sides].sum(1)
            gained = (mass[inner][:, sides] * purity[inner][:, sides]).sum(1) - mass[inner, node] * purity[inner, node]
            gains[inner, top.feature[inner, node]] += gained
        whole = gains.sum(1, keepdims=True)
        shares = np.divide(gains, whole, out=np.zeros_like(gains), where=whole > 0).sum(0)
        return Vectors.dense(shares / (shares.sum() or 1.0))

    def save(self, path: str) -> None:
        """Write the forest to the new folder ``path``."""
        self.parts.write.parquet(f"{path}/parts")
        top = [x.tolist() for x in (self.top.feature, self.top.threshold, self.top.share)]
        about = json.dumps({"features": self.features, "values": [v.tolist() for v in self.values], "top": top})
        self.parts.sparkSession.createDataFrame([(about,)], "about string").write.json(f"{path}/about")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeepForest:
        about = json.loads(spark.read.json(f"{path}/about").first()["about"])
        features = tuple(about["features"])
        return cls(features, [np.array(v) for v in about["values"]], Forest(features, *map(np.array, about["top"])),
                   spark.read.schema(PART).parquet(f"{path}/parts"))


def _dealt(df: DataFrame, values: list[np.ndarray], top: Forest, more: str) -> DataFrame:
    """Rows packed together by tree and by the node of ``top`` that they reach. With a column ``_n``
    of resample counts, only rows that a tree has drawn go to it."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            x = np.vstack(rows["_x"])
            places = np.stack([np.searchsorted(v, x[:, f]) for f, v in enumerate(values)], axis=1).astype(np.uint8)
            drawn = np.vstack(rows["_n"]).astype(np.uint8) if "_n" in rows else None
            out = []
            for t in range(len(top.share)):
                start = top.nodes(x, t)
                for s in np.unique(start):
                    own = np.flatnonzero((start == s) & (drawn[:, t] > 0) if drawn is not None else start == s)
                    if drawn is None:
                        out.append((t, s, places[own].tobytes(), rows["_id"].to_numpy()[own]))
                    elif len(own):
                        out.append((t, s, places[own].tobytes(), drawn[own, t].tobytes(), rows["_y"].to_numpy(np.uint8)[own].tobytes()))
            yield pd.DataFrame(out, columns=["tree", "start", "places", *(c.split()[0] for c in more.split(", "))])

    return df.mapInPandas(deal, f"tree int, start int, places binary, {more}")


def grow_deep_forest(df: DataFrame, key: str, features: Sequence[str], trees: int, depth: int | None = None, label: str = "label",
                     class_weights: tuple[float, float] = (1.0, 1.0), seed: int = 42) -> DeepForest:
    """Grow ``trees`` Gini trees on binary labels until their leaves are pure, or to ``depth``.

    Each tree has its own bootstrap resample, drawn by a hash of ``key``. Each
    node tries the square root of the number of features, rounded up, at each
    of a feature's values, or at 255 quantiles where it has more. Features must
    not be null. The trees do not depend on how rows are partitioned.
    """
    features, values = tuple(features), split_values(df, features)
    width, weights = math.ceil(math.sqrt(len(features))), np.array(class_weights)
    data = df.select("*", resample_counts(key, trees, seed).alias("_n"))
    n = df.count()
    shared = math.ceil(math.log2(n / PART_ROWS)) + 1 if n > PART_ROWS else 0
    shared = shared if depth is None else min(shared, depth)
    if shared:
        data = data.checkpoint()
    top = grow_trees(data, features, "_n", trees, shared, label, class_weights, width, 256, seed)

    def grow(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree, start = map(int, group)
        places = _joined(rows["places"], np.uint8).reshape(-1, len(features))
        drawn = np.zeros((len(places), 2), dtype=np.int64)
        drawn[np.arange(len(places)), _joined(rows["y"], np.uint8)] = _joined(rows["n"], np.uint8)
        left = None if depth is None else depth - _depth(start)
        feature, place, share, gains = grow_part(places, drawn, weights, width, np.random.default_rng([seed, tree, start]), left)
        return pd.DataFrame([(tree, start, feature.tobytes(), place.tobytes(), share.tobytes(), float((drawn * weights).sum()), gains)],
                            columns=[c.split()[0] for c in PART.split(", ")])

    dealt = _dealt(data.select(feature_values(features), F.col(label).alias("_y"), "_n"), values, top, "n binary, y binary")
    return DeepForest(features, values, top, dealt.groupBy("tree", "start").applyInPandas(grow, PART))
