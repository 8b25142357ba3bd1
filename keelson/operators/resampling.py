"""Bootstrap statistics of many resamples at once, without copying rows.

A row has a Poisson(1) count in each resample; n equal rows together have a
Poisson(n) count, so equal rows are counted first and drawn for together.
Draws depend on the seed and the row alone. Each pass over the rows adds up
sums for all resamples, and a resample's sums meet in one group of fixed
size, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each round cuts the range of every median into PARTS.
ROUNDS, PARTS, STEPS = 8, 16, 12


#: Distinct rows drawn for in one piece.
AT_ONCE = 500


def _draws(seed: int, units: Sequence[int], counts: Sequence[int], replicates: int) -> np.ndarray:
    """Rows by replicates: how often each distinct row stands in each resample."""
    return np.array([np.random.default_rng([seed, u % (1 << 64)]).poisson(n, replicates) for u, n in zip(units, counts)], float)


def resampled_means(values: DataFrame, replicates: int, seed: int) -> DataFrame:
    """(replicate, mean) over resamples of ``values``, one numeric column without nulls."""
    column = values.columns[0]
    distinct = values.groupBy(F.col(column).cast("double").alias("x")).agg(F.count("*").alias("n")).select("x", "n", F.xxhash64("x").alias("unit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, replicates))
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                x, n, unit = (c.to_pylist() for c in batch.slice(start, AT_ONCE).columns)
                drawn = _draws(seed, unit, n, replicates)
                sums += np.array(x) @ drawn, drawn.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(replicates)), *map(pa.array, sums)], ["replicate", "total", "size"])

    parts = distinct.mapInArrow(run, "replicate long, total double, size double").groupBy("replicate").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
    return parts.where("size > 0").select("replicate", (F.col("total") / F.col("size")).alias("mean"))


def resampled_auc(scored: DataFrame, scores: Sequence[str], replicates: int, seed: int, label: str = "label") -> DataFrame:
    """(rep, auc_<score>, ...): the AUC of each score on the same resamples.

    Rows without a label or one of the scores are left out, and so are
    resamples with one class only. Rows are dealt by ranges of a score; a
    range adds up the pairs it decides, and its positives beat the negatives
    of all ranges below it.
    """
    rows = scored.where(" and ".join(f"`{c}` is not null" for c in (*scores, label)))
    rows = rows.groupBy(*scores, label).agg(F.count("*").alias("n")).withColumn("unit", F.xxhash64(*scores, label))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        won, positive, negative = np.zeros((3, replicates))
        lowest, left, held = None, None, np.zeros((2, replicates))  # ``held``: classes of the score that may go on
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                score, hit, n, unit = (np.array(c.to_pylist()) for c in batch.slice(start, AT_ONCE).columns)
                lowest = score[0] if lowest is None else lowest
                drawn = _draws(seed, unit.tolist(), n.tolist(), replicates)
                for value in np.unique(score):
                    if value != left:
                        won += held[1] * (negative + held[0] / 2)
                        negative, positive = negative + held[0], positive + held[1]
                        left, held = value, np.zeros((2, replicates))
                    here = score == value
                    held += drawn[here & (hit == 0)].sum(axis=0), drawn[here & (hit == 1)].sum(axis=0)
        won += held[1] * (negative + held[0] / 2)
        if lowest is not None:
            parts = [won, positive + held[1], negative + held[0]]
            yield pa.RecordBatch.from_arrays([pa.array([float(lowest)] * replicates), pa.array(range(replicates)), *map(pa.array, parts)],
                                             ["lowest", "rep", "won", "positive", "negative"])

    found = None
    for score in scores:
        ranged = rows.select(F.col(score).cast("double").alias("score"), F.col(label).cast("int"), "n", "unit").repartitionByRange("score")
        parts = ranged.sortWithinPartitions("score").mapInArrow(run, "lowest double, rep long, won double, positive double, negative double")
        below = F.coalesce(F.sum("negative").over(Window.partitionBy("rep").orderBy("lowest").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        totals = parts.withColumn("won", F.col("won") + F.col("positive") * below).groupBy("rep").agg(*(F.sum(c).alias(c) for c in ("won", "positive", "negative")))
        auc = F.try_divide("won", F.col("positive") * F.col("negative"))
        own = totals.select("rep", auc.alias(f"auc_{score}")).where(F.col(f"auc_{score}").isNotNull())
        found = own if found is None else found.join(own, "rep")
    return found


def _summed(rows: DataFrame, refits: int, seed: int, sums: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The totals of ``sums(counts, features, label)`` over all rows, one line for each resample.

    ``rows`` holds an id, a label and the features; ``counts`` is rows by resamples.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                columns = [c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]]
                ids = batch.column(0).to_pylist()
                counts = np.array([np.random.default_rng([seed, i % (1 << 64)]).poisson(1, refits) for i in ids], float)
                total = total + sums(counts, np.column_stack(columns[1:]), columns[0])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(refits)), pa.array(list(total), pa.list_(pa.float64()))], ["refit", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = np.sum([x.as_py() for x in group.column("sums")], axis=0)
        return pa.table({"refit": group.column("refit")[:1], "sums": pa.array([total.tolist()], pa.list_(pa.float64()))})

    shape = "refit long, sums array<double>"
    found = rows.mapInArrow(run, shape).groupBy("refit").applyInArrow(add, shape).collect()  # one row for each resample
    return np.array([r["sums"] for r in sorted(found)])


def bootstrap_logistic(train: DataFrame, key: str, features: Sequence[str], label: str = "label", refits: int = 500, seed: int = 42,
                       C: float = 1.0) -> np.ndarray:
    """Standardised coefficients (resample by feature); a resample with one class only is left out.

    Each resample has its own medians for missing values (the lower middle
    value, by narrowing its range), means, standard deviations, balanced class
    weights and fit. ``key`` is an integer column. The penalty is that of
    ``models.fit_logistic``.
    """
    rows = train.select(key, F.col(label).cast("double"), *(F.col(f).cast("double") for f in features)).checkpoint()
    ends = rows.agg(*(F.min(f).alias(f"low {f}") for f in features), *(F.max(f).alias(f"high {f}") for f in features)).first()
    p = len(features)
    low = np.tile([ends[i] or 0.0 for i in range(p)], (refits, 1))
    high = np.tile([ends[p + i] or 0.0 for i in range(p)], (refits, 1))
    if rows.where(" or ".join(f"`{f}` is null" for f in features)).limit(1).count():
        known = _summed(rows, refits, seed, lambda n, x, y: n.T @ ~np.isnan(x))
        for _ in range(ROUNDS):
            cuts = low[:, None] + (high - low)[:, None] * (np.arange(PARTS + 1) / PARTS)[:, None]
            under = lambda n, x, y: np.stack([n[:, r] @ (x[:, None] <= cuts[r]).reshape(len(x), -1) for r in range(refits)])
            half = 2 * _summed(rows, refits, seed, under).reshape(cuts.shape) >= known[:, None]
            half[:, -1] = True
            at = np.maximum(half.argmax(axis=1), 1)[:, None]
            low, high = (np.take_along_axis(cuts, i, axis=1)[:, 0] for i in (at - 1, at))
    median = high

    filled = lambda x, r: np.where(np.isnan(x), median[r], x)
    first = _summed(rows, refits, seed, lambda n, x, y: np.stack(
        [np.r_[n[:, r].sum(), n[:, r] @ y, n[:, r] @ filled(x, r), n[:, r] @ filled(x, r) ** 2] for r in range(refits)]))
    size, positive = first[:, 0], first[:, 1]
    mean = first[:, 2 : 2 + p] / size[:, None]
    spread = np.sqrt(np.maximum(first[:, 2 + p :] / size[:, None] - mean**2, 0))
    spread[spread < 1e-12] = 1
    both = (positive > 0) & (positive < size)
    weight = np.column_stack([size / np.maximum(2 * (size - positive), 1), size / np.maximum(2 * positive, 1)])

    found = np.zeros((refits, p + 1))
    for _ in range(STEPS):
        def step(n: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
            out = []
            for r in range(refits):
                z = np.column_stack([(filled(x, r) - mean[r]) / spread[r], np.ones(len(x))])
                chance = 1 / (1 + np.exp(-(z @ found[r])))
                w = C * n[:, r] * weight[r][y.astype(int)]
                out.append(np.r_[z.T @ (w * (chance - y)), ((z * (w * chance * (1 - chance))[:, None]).T @ z).ravel()])
            return np.stack(out)

        sums = _summed(rows, refits, seed, step)
        penalty = np.r_[np.ones(p), 0]
        slope = sums[:, : p + 1] + found * penalty
        curve = sums[:, p + 1 :].reshape(refits, p + 1, p + 1) + np.diag(penalty + 1e-9)
        change = np.linalg.solve(curve, slope[:, :, None])[:, :, 0]
        found = found - change
        if np.abs(change[both]).max(initial=0) < 1e-8:
            break
    return found[both, :p]
