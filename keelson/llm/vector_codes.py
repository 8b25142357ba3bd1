"""Near-duplicate embeddings by randomised-rotation binary codes.

Each unit vector is turned by a random rotation and kept as the signs of its
components, with one correction factor: its inner product with the vector
that the signs stand for. Signs and factor give an unbiased estimate of the
cosine with any other vector, and a bound on the estimate's error for pairs
at the threshold. Only pairs whose estimate can reach it are recomputed in
double precision. The bound holds for every vector, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components, local_roots
from keelson.session import checkpoint_dir

#: Vectors of one label are dealt to pieces of about this size, and each pair of pieces is compared in a cell of its own.
PIECE = 2048
QUERIES = 512


@lru_cache(maxsize=8)
def rotation(size: int, seed: int = 17) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated vectors, their signs, and the correction factors of unit vectors."""
    turned = units @ rotation(units.shape[1])
    signs = np.where(turned >= 0, 1.0, -1.0).astype(np.float32)
    return turned.astype(np.float32), signs, np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of all unit vectors in left and right with a cosine of at least ``threshold``."""
    turned, _, _ = encode(left)
    _, signs, factor = encode(right)
    # A pair's cosine c is estimated with an error of at most sqrt(1 - c * c) * sqrt(1 - f * f) / f.
    error = np.sqrt(max(0.0, 1 - threshold**2)) * np.sqrt(np.maximum(0.0, 1 - factor**2)) / factor
    least = ((threshold - error) * factor * np.sqrt(left.shape[1]) - 1e-4).astype(np.float32)
    for start in range(0, len(left), QUERIES):
        i, j = np.nonzero(turned[start : start + QUERIES] @ signs.T >= least)
        i += start
        exact = np.concatenate([np.einsum("ij,ij->i", left[i[k : k + 100_000]], right[j[k : k + 100_000]]) for k in range(0, max(1, len(i)), 100_000)])
        yield i[exact >= threshold], j[exact >= threshold]


def _cell(threshold: float):
    def run(rows: pa.Table) -> pa.Table:
        """Each vector's links and a link that joins it to the others of its component, within one cell."""
        own, node, copies = (rows.column(c).to_numpy() for c in ("own", "node", "copies"))
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        low = own == own.min()
        sides = [np.flatnonzero(low), np.flatnonzero(~low)]
        within = rows.column("within")[0].as_py()
        links = np.zeros(len(node), np.int64)

        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            left, right = (sides[0], sides[0]) if within else sides
            for i, j in linked_pairs(units[left], units[right], threshold):
                i, j = left[i], right[j]
                if within:
                    i, j = i[i < j], j[i < j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                yield i, j

        root = local_roots(len(node), pairs())
        found = links > 0
        return pa.table({"node": node[found], "links": links[found], "root": node[root[found]]})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, links, component) of every row of ``vectors``.

    Rows link if their labels are equal and the cosine of their vectors is at
    least ``threshold``. ``links`` counts the other rows linked directly,
    ``component`` is the smallest key that a row reaches, its own included.
    Rows without a label, and vectors that are null, empty, zero or hold a
    null or non-finite component, link with nothing; so do vectors of
    different lengths. Equal vectors are compared once and counted as often
    as they stand.
    """
    checkpoint_dir(vectors.sparkSession)
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    rows = rows.select("*", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")).alias("node"))
    distinct = rows.where("node is not null").groupBy("node", "label", "vector").agg(F.min("key").alias("first"), F.count("*").alias("copies")).checkpoint()

    group = [F.col("label"), F.size("vector").alias("length")]
    sizes = distinct.groupBy(*group).agg(F.ceil(F.count("*") / PIECE).alias("pieces"))
    dealt = distinct.select("node", "vector", "copies", *group).join(sizes, ["label", "length"])
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("other")
    dealt = dealt.select("*", F.pmod(F.xxhash64("node", F.lit(1)), "pieces").alias("own")).select("*", other)
    cells = dealt.select("label", "length", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "vector",
                         (F.col("own") == F.col("other")).alias("within"))
    found = cells.groupBy("label", "length", "low", "high").applyInArrow(_cell(threshold), "node long, links long, root long").checkpoint()

    roots = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.select("node", "first", "copies").join(links, "node", "left").join(roots, "node", "left")
    named = named.select("node", "first", "copies", "links", F.coalesce("component", "node").alias("root")).checkpoint()
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    named = named.join(smallest, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component")
    return rows.drop("vector", "label").join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("component", "key").cast("long").alias("component"))
