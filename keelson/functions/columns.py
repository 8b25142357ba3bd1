"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard normal quantiles used for parametric VaR at 95% and 99%.
Z_95 = -1.6448536
Z_99 = -2.3263479
Z_BY_LEVEL = {0.95: Z_95, 0.99: Z_99}


def normal_quantile(level: float) -> float:
    """The standard normal quantile below which a share of ``1 - level`` lies; ``level`` is between 0 and 1."""
    return Z_BY_LEVEL.get(level) or NormalDist().inv_cdf(1 - level)


_MASK_53 = (1 << 53) - 1


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_corr(x, y) -> Column:
    """Pearson correlation over rows where both are non-null; null when a
    side is constant or fewer than two rows exist (never raises)."""
    x, y = col(x), col(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def div_or_zero(a, b) -> Column:
    return F.coalesce(F.try_divide(col(a).cast("double"), col(b).cast("double")), F.lit(0.0))


def skewness_corrected(x) -> Column:
    """Sample skewness with the sqrt(n(n-1))/(n-2) bias correction; null when
    n < 3 or the column is constant."""
    x = col(x)
    n = F.count(x).cast("double")
    g1 = F.try_divide(F.try_multiply(F.skewness(x), F.sqrt(n * (n - 1))), n - 2)
    return F.when((n >= 3) & (F.stddev_samp(x) > 0), g1)


def hashed_uniform(seed: int, *keys) -> Column:
    """A uniform number in (0, 1) that depends only on the seed and the keys,
    so it does not change with partitioning or row order."""
    h = F.xxhash64(F.lit(seed), *[col(k) for k in keys])
    return (h.bitwiseAND(F.lit(_MASK_53)).cast("double") + 0.5) / float(1 << 53)


def hashed_normal(seed: int, *keys) -> Column:
    """A standard normal number from two hashed uniforms (Box-Muller)."""
    u1 = hashed_uniform(seed, *keys, F.lit(1))
    u2 = hashed_uniform(seed, *keys, F.lit(2))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def poisson1(u: Column, kmax: int = 16) -> Column:
    """Poisson(1) count by inverting its distribution function at ``u``."""
    cdf = 0.0
    term = math.exp(-1.0)
    expr = None
    for k in range(kmax):
        cdf += term
        cond = u <= F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        term /= k + 1
    return expr.otherwise(F.lit(kmax))


def normal_pdf(x: Column) -> Column:
    return F.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)


def bounded_broadcast(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Broadcast a dimension table only after checking its size.

    Above ``max_rows`` the table is returned as is and Spark plans a
    shuffle join (or broadcasts by its own size estimate under AQE).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def scalar(df: DataFrame) -> Column:
    """A one-row, one-column aggregate used as a scalar subquery."""
    return df.scalar()


def one_row(agg_df: DataFrame) -> Column:
    """A one-row aggregate as a struct-valued scalar subquery; its fields
    are read with ``s["name"]``, and Spark runs the subquery once."""
    return agg_df.select(F.struct(*agg_df.columns).alias("s")).scalar()
