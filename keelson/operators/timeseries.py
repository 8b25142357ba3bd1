"""Per-series window operators over long (series, date, value) tables.

Frames count rows (trading days), not calendar days. Every window is
partitioned by the series key, so a series is one task's sorted run and
no operator moves the whole table into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(by: Sequence[str], order: str):
    return Window.partitionBy(*by).orderBy(order)


def moving_average(df: DataFrame, value: str = "close", windows=(5, 20, 60), by=("ticker",),
                   order: str = "trade_date", prefix: str = "ma") -> DataFrame:
    """Trailing mean over the row and the n-1 previous rows; null until n
    values exist."""
    w = _w(by, order)
    cols = {}
    for n in windows:
        frame = w.rowsBetween(1 - n, 0)
        cols[f"{prefix}{n}"] = F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))
    return df.withColumns(cols)


def returns(df: DataFrame, value: str = "close", by=("ticker",), order: str = "trade_date",
            simple: str = "ret", log: str | None = "log_ret") -> DataFrame:
    """Return against the previous row of the series; null on the first row
    and when the previous value is 0."""
    prev = F.lag(value).over(_w(by, order))
    ratio = F.try_divide(F.col(value), prev)
    cols = {simple: ratio - 1}
    if log:
        cols[log] = F.when(ratio > 0, F.log(ratio))
    return df.withColumns(cols)


def rebase(df: DataFrame, value: str = "close", by=("ticker",), order: str = "trade_date",
           base: float = 100.0, out: str = "rebased") -> DataFrame:
    """Divide by the series value on the panel's first date; a series absent
    on that date is null throughout."""
    d0 = df.select(F.min(order)).scalar()
    first = F.first(F.when(F.col(order) == d0, F.col(value)), ignorenulls=True).over(Window.partitionBy(*by))
    return df.withColumn(out, F.lit(base) * F.try_divide(F.col(value), first))


def ma_signals(df: DataFrame, by=("ticker",), order: str = "trade_date") -> DataFrame:
    """Golden or dead crosses of ma5 over ma20 and bullish alignment."""
    w = _w(by, order)
    p5, p20 = F.col("_p5"), F.col("_p20")
    signal = (F.when((F.col("ma5") > F.col("ma20")) & (p5 <= p20), "golden")
              .when((F.col("ma5") < F.col("ma20")) & (p5 >= p20), "dead")
              .otherwise("none"))
    bullish = F.coalesce((F.col("ma5") > F.col("ma20")) & (F.col("ma20") > F.col("ma60")), F.lit(False))
    # Previous averages are taken before the warm-up rows are dropped, so the
    # first full row still sees the row before it.
    return (df.withColumns({"_p5": F.lag("ma5").over(w), "_p20": F.lag("ma20").over(w)})
            .filter(F.col("ma5").isNotNull() & F.col("ma20").isNotNull()
                    & F.col("_p5").isNotNull() & F.col("_p20").isNotNull())
            .withColumns({"signal": signal, "bullish": bullish})
            .drop("_p5", "_p20"))


def bollinger(df: DataFrame, value: str = "close", n: int = 20, k: float = 2.0, by=("ticker",),
              order: str = "trade_date") -> DataFrame:
    """n-row mean plus and minus k sample SDs, and %b."""
    frame = _w(by, order).rowsBetween(1 - n, 0)
    full = F.count(value).over(frame) == n
    mid = F.when(full, F.avg(value).over(frame))
    sd = F.when(full, F.stddev_samp(value).over(frame))
    out = df.withColumns({"mid": mid, "_sd": sd})
    out = out.withColumns({"upper": F.col("mid") + k * F.col("_sd"), "lower": F.col("mid") - k * F.col("_sd")})
    pct_b = F.when(F.col("upper") != F.col("lower"),
                   (F.col(value) - F.col("lower")) / (F.col("upper") - F.col("lower")))
    return out.withColumn("pct_b", pct_b).drop("_sd")


def rsi(df: DataFrame, value: str = "close", n: int = 14, by=("ticker",), order: str = "trade_date") -> DataFrame:
    """Relative strength index from plain means of the last n gains and losses."""
    w = _w(by, order)
    change = F.col(value) - F.lag(value).over(w)
    out = df.withColumn("_chg", change).withColumns({
        "_gain": F.greatest(F.col("_chg"), F.lit(0.0)),
        "_loss": F.greatest(-F.col("_chg"), F.lit(0.0)),
    })
    frame = w.rowsBetween(1 - n, 0)
    full = F.count("_chg").over(frame) == n
    out = out.withColumns({
        "avg_gain": F.when(full, F.avg("_gain").over(frame)),
        "avg_loss": F.when(full, F.avg("_loss").over(frame)),
    })
    g, lo = F.col("avg_gain"), F.col("avg_loss")
    value_rsi = (F.when(g.isNull() | lo.isNull(), F.lit(None).cast("double"))
                 .when((lo == 0) & (g == 0), F.lit(50.0))
                 .when(lo == 0, F.lit(100.0))
                 .otherwise(100.0 - 100.0 / (1.0 + g / lo)))
    return out.withColumn("rsi", value_rsi).drop("_chg", "_gain", "_loss")


def forward_fill(df: DataFrame, columns: Sequence[str], order: str, by: Sequence[str] = ()) -> DataFrame:
    """Carry the last non-null value down in ``order``."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def running_max(value: str, by=("portfolio_id",), order: str = "trade_date") -> Column:
    return F.max(value).over(_w(by, order).rowsBetween(Window.unboundedPreceding, 0))
