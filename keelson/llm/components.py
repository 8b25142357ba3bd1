"""Connected components of a link table, without gathering any neighbourhood."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import checkpoint_dir


def local_roots(n: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n places the smallest place it reaches, over pairs that come in batches."""
    root = np.arange(n)
    for i, j in pairs:
        while len(i):
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            apart = low != high
            i, j = i[apart], j[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns, the ends of undirected links between long ids.

    Returns (node, component): every node that reaches a smaller id, with the
    smallest that it reaches. A component's smallest node does not appear, nor
    do nodes without links to others. Links with a null end are ignored.

    Each round turns every larger neighbour of a node towards the smallest
    neighbour, then every smaller one, until all links point at their
    component's smallest node. Rounds grow with the logarithm of the longest
    path. Only minima per node are aggregated, so a node may have any number
    of links. Each round is written to the shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("differ"))
    pairs = pairs.where("differ").select("high", "low").distinct().checkpoint()
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        pairs = _towards_smallest(_turn_larger(pairs)).distinct().checkpoint()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low"))).first())


def _turn_larger(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return (
        pairs.join(smallest, pairs["low"] == smallest["node"], "left")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    both = pairs.join(smallest, pairs["high"] == smallest["node"])
    return both.select(
        F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link")
    ).select("link.*").where("high > low")
