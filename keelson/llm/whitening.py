"""Whitening of embeddings from an exact covariance by bit-sliced scatter.

Components become whole numbers. For every two dimensions the sum of their
products is needed over all distinct vectors: each dimension is shifted to
start at zero and cut into bit planes, 64 rows of a plane to a machine word,
and the number of bits that two planes share, weighted by the planes' places,
gives the exact sum. The sums are centred as integers, so that the covariance
is rounded only once, before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored

ROWS_AT_ONCE = 8192


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Planes (bit, column, word) of the non-negative numbers in (row, column); bit r of a word is row r."""
    rows, columns = numbers.shape
    words = -(-rows // 64)
    planes = np.zeros((max(1, int(numbers.max()).bit_length()), columns, words), "<u8")
    bits = np.zeros((words * 64, columns), np.uint8)
    for b, plane in enumerate(planes):
        bits[:rows] = numbers >> b & 1
        plane[:] = np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view("<u8")
    return planes


def cross_products(numbers: np.ndarray) -> np.ndarray:
    """The exact sum over all rows of the product of every two columns, as Python integers above the diagonal and on it."""
    low = numbers.min(axis=0)
    planes = bit_planes(numbers - low)
    bits, columns, _ = planes.shape
    kind = np.int64 if 2 * bits + len(numbers).bit_length() < 63 else object
    weights = np.array([1 << b for b in range(bits)], kind)
    sums = (weights @ np.bitwise_count(planes).sum(axis=-1, dtype=np.int64).astype(kind)).astype(object)
    products = np.zeros((columns, columns), kind)
    for i in range(columns):
        for weight, plane in zip(weights, planes[:, i]):
            shared = np.bitwise_count(plane & planes[:, i:]).sum(axis=-1, dtype=np.int64)
            products[i, i:] += weight * (weights @ shared.astype(kind))
    low = low.astype(object)
    return np.triu(products.astype(object) + np.outer(low, sums) + np.outer(sums, low) + len(numbers) * np.outer(low, low))


def whole_numbers(vector: str, scale: float) -> Column:
    """``floor(scale * component)`` of each component; null for a vector that is null or holds a null or non-finite one."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    numbers = F.col(vector).cast("array<double>")
    return F.when(~F.exists(numbers, odd), F.transform(numbers, lambda x: F.floor(x * scale).cast("long")))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The column ``numbers`` in blocks of rows, shorter vectors filled up with zeros."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.column("numbers").slice(start, ROWS_AT_ONCE)
            lengths = part.value_lengths().to_numpy(zero_copy_only=False)
            block = np.zeros((len(part), size), np.int64)
            block[np.arange(size) < lengths[:, None]] = part.flatten().to_numpy()
            yield block


def _summed_products(vectors: DataFrame, size: int, products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``products`` of all rows of ``vectors``, added up within each task and then over tasks. Only sums reach the driver."""
    arrow = pa.decimal128(38) if kind.startswith("decimal") else pa.float64()
    written = Decimal if kind.startswith("decimal") else float

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(products, _matrices(batches, size)))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(map(written, total[i, j]), arrow)], ["i", "j", "total"])

    sums = vectors.mapInArrow(run, f"i long, j long, total {kind}").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    found = np.zeros((max((r.i for r in sums), default=-1) + 1,) * 2, object)
    for r in sums:
        found[r.i, r.j] = found[r.j, r.i] = int(r.total) if kind.startswith("decimal") else r.total
    return found


@dataclass(frozen=True)
class Whitening:
    """What was learned: ``directions`` (dimension, component) by falling ``variances``, both over ``rows`` distinct vectors."""

    scale: float
    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, numbers: np.ndarray) -> np.ndarray:
        """``rows`` times each number less its dimension's sum: the distance from the mean, in whole numbers."""
        return self.rows * numbers - self.sums

    def project(self, numbers: np.ndarray) -> np.ndarray:
        return self.deviations(numbers).astype(float) @ (self.directions / (self.rows * np.sqrt(self.variances)))


def fit(vectors: DataFrame, vector: str = "embedding", scale: float = 64.0, components: int = 16) -> Whitening:
    """Learn the whitening of ``vectors`` from each distinct vector of whole numbers once.

    Vectors that are null or hold a null or non-finite component are left
    out, and shorter vectors count as filled up with zeros. There are no more
    components than dimensions, and none along which nothing varies: one
    distinct vector, or none, gives no component. ``identity_error`` is the
    largest entry by which the covariance of the whitened vectors, taken from
    the data again, differs from the identity. A constant added to all whole
    numbers would change nothing. ``scale`` times a component must stay below
    2**40 in size.
    """
    distinct = stored(vectors.select(whole_numbers(vector, scale).alias("numbers")).where("numbers is not null").distinct(), "distinct-vectors")
    size = distinct.agg(F.max(F.size("numbers"))).first()[0] or 0
    with_one = lambda numbers: np.c_[np.ones(len(numbers), np.int64), numbers]  # gives the count and the plain sums too
    totals = _summed_products(distinct, size, lambda x: cross_products(with_one(x)), "decimal(38,0)")
    if len(totals) < 2:
        return Whitening(scale, 0, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    rows, sums = totals[0, 0], totals[0, 1:]
    centred = rows * totals[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / rows**2).astype(float)
    variances, directions = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    varies = variances[:components] > max(variances[0], 0) * size * np.finfo(float).eps
    kept = np.flatnonzero(varies)
    found = Whitening(scale, rows, sums.astype(np.int64), directions[:, kept], variances[kept], variances[kept] / max(np.trace(covariance), np.finfo(float).tiny))
    if not len(kept):
        return found

    def whitened_products(numbers: np.ndarray) -> np.ndarray:
        whitened = with_one(found.project(numbers))
        return whitened.T @ whitened

    again = _summed_products(distinct, size, whitened_products, "double").astype(float) / rows
    error = np.abs(again[1:, 1:] - np.outer(again[0, 1:], again[0, 1:]) - np.eye(len(kept))).max()
    return Whitening(**{**vars(found), "identity_error": float(error)})


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", into: str = "whitened", deviation: str = "deviation") -> DataFrame:
    """``vectors`` with their whitened components in ``into``, array<double>, and the exact squared distance from the mean,
    times the square of ``model.rows``, in ``deviation``. Columns already called so are replaced.

    Vectors that are null or hold a null or non-finite component are dropped,
    and no other row. No vector may be longer than the longest that was fitted.
    """
    kept = [c for c in vectors.columns if c not in (into, deviation)]
    size = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).select(kept)
            for at, numbers in enumerate(_matrices([batch.select([" numbers"]).rename_columns(["numbers"])], size)):
                own = rows.slice(at * ROWS_AT_ONCE, len(numbers))
                apart = model.deviations(numbers)
                exact = size * int(np.abs(apart).max(initial=0)) ** 2 < 1 << 63
                squares = (apart**2).sum(axis=1) if exact else (apart.astype(object) ** 2).sum(axis=1)
                projected = model.project(numbers)
                offsets = np.arange(len(numbers) + 1, dtype=np.int32) * projected.shape[1]
                own = own.append_column(into, pa.ListArray.from_arrays(pa.array(offsets), pa.array(projected.ravel())))
                own = own.append_column(deviation, pa.array(map(Decimal, squares.tolist()), pa.decimal128(38)))
                yield from own.combine_chunks().to_batches()

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*kept).schema]
    usable = vectors.select(*kept, whole_numbers(vector, model.scale).alias(" numbers")).where("` numbers` is not null")
    return usable.mapInArrow(run, ", ".join([*fields, f"`{into}` array<double>", f"`{deviation}` decimal(38,0)"]))
