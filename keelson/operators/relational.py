"""General relational operators: ordered de-duplication, insert-or-ignore,
insert-or-replace, key overlap and global numbering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key in ``order`` (``dropDuplicates`` would keep
    an arbitrary one). Spark turns ``row_number() == 1`` into a per-group
    limit that runs before the window."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Insert-or-replace by stamp: one row per key, the row with the latest
    stamp; among rows sharing it every column takes its largest non-null
    value. Runs as one hash aggregate with map-side partial aggregation."""
    others = [c for c in df.columns if c not in keys and c != stamp]
    aggs = [F.max(stamp).alias(stamp)] + [F.max(F.struct(F.col(stamp), F.col(c))).alias(f"_m_{c}") for c in others]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_m_{c}")[c].alias(c) for c in others], stamp).select(*df.columns)


def merge_new(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-or-ignore: incoming rows whose key is unseen are added once
    (the first by all columns); existing rows always win."""
    fresh = incoming.join(existing.select(*keys), list(keys), "left_anti")
    fresh = first_per_key(fresh, keys, [F.col(c) for c in fresh.columns if c not in keys])
    return existing.unionByName(fresh.select(*existing.columns))


def key_overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys on each side, their intersection and both match
    rates (4 dp, null for an empty side)."""
    ka = a.select(key).filter(F.col(key).isNotNull()).distinct()
    kb = b.select(key).filter(F.col(key).isNotNull()).distinct()
    tagged = (ka.withColumn("_a", F.lit(1)).join(kb.withColumn("_b", F.lit(1)), key, "full"))
    out = tagged.agg(F.count("_a").alias("n_a"), F.count("_b").alias("n_b"),
                     F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("matched"))
    return out.withColumns({
        "rate_a": F.round(F.try_divide(F.col("matched").cast("double"), F.col("n_a")), 4),
        "rate_b": F.round(F.try_divide(F.col("matched").cast("double"), F.col("n_b")), 4),
    })


def in_ranges(df: DataFrame, order: Sequence[Column | str], ranges: int | None = None) -> DataFrame:
    """``df`` dealt out in ranges of ``order``, with the number of its range
    in ``_range``. Rows that are equal in ``order`` share a range. The rows
    are written once, so that every later use agrees on the ranges."""
    checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return dealt.withColumn("_range", F.spark_partition_id()).checkpoint()


def prefix_sum(df: DataFrame, values: Sequence[str], order: Sequence[Column | str], by: Sequence[str] = (),
               prefix: str = "cum_", ranges: int | None = None) -> DataFrame:
    """Running totals of ``values`` in ``order`` (within ``by`` groups),
    inclusive of the current row, without moving a whole group into one task.

    Rows are cut into ranges of the order; each range sums its rows, the
    small table of range sums gives every range its offset, and totals run
    inside each range. Ties in ``order`` are broken arbitrarily.
    """
    data = in_ranges(df, [*by, *order], ranges)
    sums = data.groupBy(*by, "_range").agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    wo = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("_range").alias("_r0"), *[F.col(b).alias(f"_b_{b}") for b in by],
                          *[F.coalesce(F.sum(f"_s_{v}").over(wo), F.lit(0)).alias(f"_o_{v}") for v in values])
    same = reduce(Column.__and__, [F.col(b).eqNullSafe(F.col(f"_b_{b}")) for b in by], F.col("_range") == F.col("_r0"))
    w = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = data.join(offsets, same).withColumns({f"{prefix}{v}": F.sum(v).over(w) + F.col(f"_o_{v}") for v in values})
    return out.drop("_range", "_r0", *[f"_b_{b}" for b in by], *[f"_o_{v}" for v in values])


def sequence_number(df: DataFrame, order: Sequence[Column | str], out: str = "seq", by: Sequence[str] = (),
                    ranges: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (within ``by`` groups) with the
    distributed prefix sum above; pass a unique order for stable numbers."""
    ones = df.withColumn("_one", F.lit(1))
    return (prefix_sum(ones, ["_one"], order, by, prefix="_cum", ranges=ranges)
            .withColumnRenamed("_cum_one", out).drop("_one"))


def nth_latest_value(df: DataFrame, column: str, n: int) -> Column:
    """The n-th largest distinct value of ``column``, or the smallest when
    there are fewer than n (a scalar subquery)."""
    top = df.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(F.col(column).desc()).limit(n)
    return top.agg(F.min(column)).scalar()
