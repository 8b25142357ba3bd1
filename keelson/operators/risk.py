"""Portfolio and risk operators.

Returns, VaR and drawdown are signed: a loss is negative. Portfolios are
keyed by ``portfolio_id``; one job covers any number of them. Holdings are
never shuffled by ticker, so a ticker held in a third of all portfolios does
not make a hot task.

``portfolio_series`` and what builds on it return a row for each portfolio and
date. ``portfolio_measures`` is for many portfolios: a task works out whole
series from a panel of prices, and only their measures leave it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bounded_broadcast, hashed_normal, normal_quantile
from ..sources.panels import write_panel

P = "portfolio_id"
# Cells of a holdings-by-dates matrix that a task fills at once.
CELLS = 1_000_000
# Position rows that one task groups at once.
LOTS = 250_000


def close_series(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One close per (ticker, trade_date): bars of known tickers with a
    close, the latest-loaded row winning and the largest close on ties."""
    known = bounded_broadcast(instruments.select("ticker").distinct())
    return (bars.filter(F.col("close").isNotNull() & F.col("trade_date").isNotNull())
            .join(known, "ticker", "left_semi")
            .groupBy("ticker", "trade_date")
            .agg(F.max(F.struct("loaded_at", "close")).alias("_m"))
            .select("ticker", "trade_date", F.col("_m.close").alias("close")))


def _priced_lots(positions: DataFrame) -> DataFrame:
    """Rows with a positive quantity and a price, dealt by portfolio into
    partitions of about ``LOTS`` rows, so that a task's memory stays the same
    however many positions there are. Adaptive execution keeps a given number
    of partitions; it would merge these before holdings are joined to dates."""
    session = positions.sparkSession
    n = max(int(session.conf.get("spark.sql.shuffle.partitions")), math.ceil(positions.count() / LOTS))
    return positions.filter((F.col("quantity") > 0) & F.col("current_price").isNotNull()).repartition(n, P)


def position_weights(positions: DataFrame) -> DataFrame:
    """Market value and weight of each (portfolio, ticker).

    Exact repeated rows count once; lots of one ticker add up; rows with a
    null or non-positive quantity or a null price are left out. One
    exchange by portfolio serves the de-duplication, the per-ticker sum and
    the per-portfolio total.
    """
    per_ticker = (_priced_lots(positions).distinct()
                  .groupBy(P, "ticker")
                  .agg(F.sum(F.col("quantity") * F.col("current_price")).alias("value")))
    total = F.sum("value").over(Window.partitionBy(P))
    return per_ticker.withColumn("weight", F.col("value") / total)


def sector_concentration(positions: DataFrame) -> DataFrame:
    """Sector weights and the Herfindahl index of sector weights per portfolio."""
    rows = _priced_lots(positions).distinct()
    total = F.sum("value").over(Window.partitionBy(P))
    sectors = (rows.withColumn("sector", F.coalesce(F.col("sector"), F.lit("unknown")))
               .groupBy(P, "sector")
               .agg(F.sum(F.col("quantity") * F.col("current_price")).alias("value"))
               .withColumn("sector_weight", F.col("value") / total))
    hhi = F.sum(F.col("sector_weight") * F.col("sector_weight")).over(Window.partitionBy(P))
    band = F.when(F.col("hhi") > 0.25, "high").when(F.col("hhi") > 0.15, "moderate").otherwise("diversified")
    return (sectors.withColumn("hhi", hhi).withColumn("band", band)
            .select(P, "sector", "sector_weight", "hhi", "band"))


def _holdings(weights: DataFrame) -> DataFrame:
    """Positive-weight holdings. They stay in the partitions that
    ``position_weights`` dealt, whose number grows with the positions."""
    return weights.filter(F.col("weight") > 0).select(P, "ticker", "weight")


def first_complete_date(holdings: DataFrame, closes: DataFrame) -> DataFrame:
    """(portfolio, _t0): the first date on which every held ticker has a close.

    Each ticker's dates are bits of 64-day masks, so a portfolio's common
    dates are the masks' intersection: a 64th of the rows of an expansion.
    """
    day = F.datediff("trade_date", F.lit("1970-01-01").cast("date"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(64)))
    masks = closes.groupBy("ticker", F.floor(day / 64).alias("_part")).agg(F.bit_or(bit).alias("_mask"))
    common = (holdings.join(masks, "ticker").groupBy(P, "_part")
              .agg(F.bit_and("_mask").alias("_mask"), F.count("*").alias("_n"), F.first("_held").alias("_held"))
              .filter((F.col("_n") == F.col("_held")) & (F.col("_mask") != 0)))
    first = F.col("_part") * 64 + F.instr(F.reverse(F.bin("_mask")), "1") - 1
    return common.groupBy(P).agg(F.date_add(F.lit("1970-01-01").cast("date"), F.min(first).cast("int")).alias("_t0"))


def portfolio_series(weights: DataFrame, series: DataFrame) -> DataFrame:
    """Per (portfolio, date): buy-and-hold ``nav`` and daily-rebalanced
    ``ret`` from one expansion of holdings by the ticker series.

    ``series`` is (ticker, trade_date, close[, ret]). ``nav = sum w * close /
    close(t0)`` is set on complete dates (every held ticker has a close), t0
    being the portfolio's first complete date, so nav is 1 there. ``ret =
    sum w * r`` is set on dates where every held ticker has a return. Holdings
    are expanded by dates once, for both measures.
    """
    has_ret = "ret" in series.columns
    h = _holdings(weights).withColumn("_held", F.count("*").over(Window.partitionBy(P)))
    px = series.select("ticker", "trade_date", "close", *(["ret"] if has_ret else []))
    t0 = first_complete_date(h, px)
    base = (h.join(t0, P)
            .join(px.select("ticker", F.col("trade_date").alias("_t0"), F.col("close").alias("_c0")), ["ticker", "_t0"])
            .select(P, "ticker", "weight", (F.col("weight") / F.col("_c0")).alias("_units"), "_held", "_t0"))
    aggs = [F.count("*").alias("_n"), F.first("_held").alias("_held"),
            F.sum(F.col("_units") * F.col("close")).alias("_nav")]
    if has_ret:
        aggs += [F.count("ret").alias("_nr"), F.sum(F.col("weight") * F.col("ret")).alias("_ret")]
    j = base.join(px, "ticker").filter(F.col("trade_date") >= F.col("_t0"))
    agg = j.groupBy(P, "trade_date").agg(*aggs)
    out = agg.withColumn("nav", F.when(F.col("_n") == F.col("_held"), F.col("_nav")))
    out = out.withColumn("ret", F.when(F.col("_nr") == F.col("_held"), F.col("_ret")) if has_ret
                         else F.lit(None).cast("double"))
    return out.select(P, "trade_date", "nav", "ret")


def portfolio_nav(weights: DataFrame, closes: DataFrame) -> DataFrame:
    """Buy-and-hold value on each portfolio's complete dates (see
    ``portfolio_series``)."""
    s = portfolio_series(weights, closes.select("ticker", "trade_date", "close"))
    return s.filter(F.col("nav").isNotNull()).select(P, "trade_date", "nav")


def drawdown(nav: DataFrame, by=(P,), order: str = "trade_date") -> DataFrame:
    """``nav / running max - 1`` per portfolio."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (nav.withColumn("running_max", F.max("nav").over(w))
            .withColumn("drawdown", F.col("nav") / F.col("running_max") - 1))


def max_drawdown(dd: DataFrame, by=(P,), order: str = "trade_date") -> DataFrame:
    """Lowest drawdown per portfolio with its first trough date, the first
    date of the peak before it, and the first later date that regains the
    peak (null if never). All steps share one partitioning by portfolio."""
    wp = Window.partitionBy(*by)
    trough = F.min(F.struct(F.col("drawdown"), F.col(order))).over(wp)
    out = dd.withColumn("_tr", trough)
    out = out.withColumn("_peak", F.max(F.when(F.col(order) == F.col("_tr")[order], F.col("running_max"))).over(wp))
    peak_date = F.min(F.when((F.col(order) <= F.col("_tr")[order]) & (F.col("nav") == F.col("_peak")),
                             F.col(order))).over(wp)
    recovery = F.min(F.when((F.col(order) > F.col("_tr")[order]) & (F.col("nav") >= F.col("_peak")),
                            F.col(order))).over(wp)
    out = out.withColumns({"peak_date": peak_date, "recovery_date": recovery})
    return (out.groupBy(*by)
            .agg(F.first(F.least(F.col("_tr.drawdown"), F.lit(0.0))).alias("max_drawdown"),
                 F.first(F.col("_tr")[order]).alias("trough_date"),
                 F.first("peak_date").alias("peak_date"),
                 F.first("recovery_date").alias("recovery_date")))


def portfolio_returns(weights: DataFrame, rets: DataFrame, value: str = "ret") -> DataFrame:
    """Daily-rebalanced return ``sum w * r`` on dates where every held ticker
    has a return."""
    h = _holdings(weights).withColumn("_held", F.count("*").over(Window.partitionBy(P)))
    r = rets.filter(F.col(value).isNotNull()).select("ticker", "trade_date", value)
    return (h.join(r, "ticker")
            .groupBy(P, "trade_date")
            .agg(F.count("*").alias("_n"), F.first("_held").alias("_held"),
                 F.sum(F.col("weight") * F.col(value)).alias("ret"))
            .filter(F.col("_n") == F.col("_held"))
            .select(P, "trade_date", "ret"))


def var_table(port_rets: DataFrame, levels: Sequence[float] = (0.95, 0.99), by=(P,), value: str = "ret",
              min_n: int = 2) -> DataFrame:
    """Historical VaR (linear-interpolated quantile), CVaR (mean at or below
    it) and parametric VaR per portfolio and level."""
    wp = Window.partitionBy(*by)
    out = port_rets.withColumns({
        "_n": F.count(value).over(wp),
        "_mean": F.avg(value).over(wp),
        "_sd": F.stddev_samp(value).over(wp),
    })
    out = out.withColumns({f"_q{i}": F.percentile(value, 1 - lv).over(wp) for i, lv in enumerate(levels)})
    aggs = [F.first("_n").alias("n"), F.first("_mean").alias("_mean"), F.first("_sd").alias("_sd")]
    for i, _ in enumerate(levels):
        aggs += [F.first(f"_q{i}").alias(f"_q{i}"),
                 F.avg(F.when(F.col(value) <= F.col(f"_q{i}"), F.col(value))).alias(f"_c{i}")]
    per = out.groupBy(*by).agg(*aggs).filter(F.col("n") >= min_n)
    rows = F.array(*[
        F.struct(F.lit(float(lv)).alias("level"), F.col(f"_q{i}").alias("hist_var"),
                 F.col(f"_c{i}").alias("cvar"),
                 (F.col("_mean") + F.col("_sd") * F.lit(normal_quantile(lv))).alias("param_var"))
        for i, lv in enumerate(levels)])
    return (per.select(*by, "n", F.inline(rows))
            .select(*by, "level", "n", "hist_var", "cvar", "param_var"))


def return_moments(port_rets: DataFrame, by=(P,), value: str = "ret") -> DataFrame:
    return port_rets.groupBy(*by).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                                      F.stddev_samp(value).alias("sd"))


def portfolio_measures(weights: DataFrame, series: DataFrame, measure: Callable[..., dict], schema: str) -> DataFrame:
    """``measure`` of every portfolio's daily series, as rows of (portfolio, held, *schema*).

    ``series`` is (ticker, trade_date, close and/or ret). ``measure(days, nav=,
    ret=)`` gets matrices of portfolios by dates with NaN where there is no value
    (see ``portfolio_series`` for both) and returns a column for each name in
    ``schema``. Portfolios with a ticker that has no series are left out. The
    series stay inside the task: holdings are shuffled once, and disk and memory
    do not grow with holdings x dates.
    """
    values = [c for c in ("close", "ret") if c in series.columns]
    panel, places = write_panel(series, "ticker", "trade_date", values)
    held = (weights.filter(F.col("weight") > 0).join(bounded_broadcast(places), "ticker", "left").groupBy(P)
            .agg(F.collect_list(F.struct("_tile", "_row", "weight")).alias("_held"), F.count_if(F.col("_row").isNull()).alias("_unknown"))
            .filter(F.col("_unknown") == 0).select(P, "_held"))
    names = [f.split()[0] for f in schema.split(", ")]

    def daily(tile, row, weight, cuts):
        found = {("nav" if v == "close" else v): np.empty((len(cuts) - 1, len(panel.days))) for v in values}
        for value, out in zip(values, found.values()):
            x = panel.rows(value, tile, row)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                np.dot(weight[a:b], x[a:b], out=out[i])
                if value == "close":
                    complete = ~np.isnan(out[i])
                    if complete.any():
                        with np.errstate(divide="raise"):
                            units = weight[a:b] / x[a:b, complete.argmax()]
                        np.dot(units, x[a:b], out=out[i])
        return found

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            lists = batch.column(1)
            tile, row, weight = (c.to_numpy() for c in lists.flatten().flatten())
            cuts = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            first = 0
            while first < len(batch):
                last = max(first + 1, np.searchsorted(cuts, cuts[first] + CELLS // len(panel.days), "right") - 1)
                own = slice(cuts[first], cuts[last])
                found = measure(panel.days, **daily(tile[own], row[own], weight[own], cuts[first:last + 1] - cuts[first]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(np.diff(cuts[first:last + 1])), *[pa.array(found[n], from_pandas=True) for n in names]],
                    names=[P, "held", *names])
                first = last

    return held.mapInArrow(run, f"{P} long, held long, {schema}")


DRAWDOWN = "max_drawdown double, trough_date date, peak_date date, recovery_date date"


def drawdown_measures(days: np.ndarray, nav: np.ndarray, **_) -> dict:
    """The columns of ``max_drawdown`` for each row of ``nav``; null where a row has no value."""
    rows, any_day = np.arange(len(nav)), ~np.isnan(nav).all(axis=1)
    peaks = np.fmax.accumulate(nav, axis=1)
    fall = np.where(np.isnan(nav), np.inf, nav / peaks - 1)
    trough = fall.argmin(axis=1)
    peak = peaks[rows, trough][:, None]
    later = np.arange(len(days)) > trough[:, None]
    regained = later & (nav >= peak)
    never = np.datetime64("NaT")
    return {"max_drawdown": np.where(any_day, np.minimum(fall[rows, trough], 0.0), np.nan),
            "trough_date": np.where(any_day, days[trough], never),
            "peak_date": np.where(any_day, days[(~later & (nav == peak)).argmax(axis=1)], never),
            "recovery_date": np.where(regained.any(axis=1), days[regained.argmax(axis=1)], never)}


MOMENTS = "n long, mean double, sd double"


def moment_measures(days: np.ndarray, ret: np.ndarray, **_) -> dict:
    """Number, mean and sample SD of the returns in each row; null for too few."""
    n = np.count_nonzero(~np.isnan(ret), axis=1)
    mean = np.divide(np.nansum(ret, axis=1), n, out=np.full(len(n), np.nan), where=n > 0)
    squares = np.nansum(np.square(ret - mean[:, None]), axis=1)
    return {"n": n, "mean": mean, "sd": np.sqrt(np.divide(squares, n - 1, out=np.full(len(n), np.nan), where=n > 1))}


def tail_schema(levels: Sequence[float]) -> str:
    return ", ".join(f"q{i} double, c{i} double" for i, _ in enumerate(levels))


def tail_measures(ret: np.ndarray, levels: Sequence[float]) -> dict:
    """For each level the quantile ``1 - level`` of a row's returns (linear-interpolated) and the mean of those at or below it."""
    ordered, rows = np.sort(ret, axis=1), np.arange(len(ret))  # NaN comes last
    last = np.maximum(np.count_nonzero(~np.isnan(ret), axis=1) - 1, 0)
    found = {}
    for i, level in enumerate(levels):
        at = last * (1 - level)
        low = np.floor(at).astype(int)
        below, above = ordered[rows, low], ordered[rows, np.ceil(at).astype(int)]
        quantile = np.where(below == above, below, (low + 1 - at) * below + (at - low) * above)
        tail = ordered[:, :int(low.max(initial=0)) + 1]
        # Returns equal to the quantile may go on behind it.
        while tail.shape[1] < ordered.shape[1] and (ordered[:, tail.shape[1]] <= quantile).any():
            tail = ordered[:, :2 * tail.shape[1]]
        worst = tail <= quantile[:, None]
        n = np.count_nonzero(worst, axis=1)
        mean = np.divide(np.where(worst, tail, 0.0).sum(axis=1), n, out=np.full(len(n), np.nan), where=n > 0)
        found |= {f"q{i}": quantile, f"c{i}": mean}
    return found


def portfolio_var(weights: DataFrame, rets: DataFrame, levels: Sequence[float] = (0.95, 0.99)) -> DataFrame:
    """``var_table`` of the daily-rebalanced returns of many portfolios."""
    def measure(days, ret):
        return moment_measures(days, ret) | tail_measures(ret, levels)

    per = portfolio_measures(weights, rets.select("ticker", "trade_date", "ret"), measure, f"{MOMENTS}, {tail_schema(levels)}")
    rows = F.array(*[
        F.struct(F.lit(float(level)).alias("level"), "n", F.col(f"q{i}").alias("hist_var"), F.col(f"c{i}").alias("cvar"),
                 (F.col("mean") + F.col("sd") * F.lit(normal_quantile(level))).alias("param_var"))
        for i, level in enumerate(levels)])
    return per.filter(F.col("n") >= 2).select(P, F.inline(rows))


def monte_carlo_var(moments: DataFrame, n_draws: int = 10_000, seed: int = 7,
                    levels: Sequence[float] = (0.95, 0.99)) -> DataFrame:
    """Monte Carlo VaR and CVaR from ``n_draws`` normal values per portfolio,
    drawn with its mean and SD. Draws depend on the seed and the portfolio
    alone; only their quantiles leave the task that made them."""

    def run(batches):
        for batch in batches:
            rows = []
            for portfolio, mean, sd in zip(*(c.to_pylist() for c in batch.columns)):
                draws = np.random.default_rng([seed, portfolio % (1 << 64)]).normal(mean, sd, n_draws)
                for level in levels:
                    var = float(np.quantile(draws, 1 - level))
                    rows.append({P: portfolio, "level": float(level), "mc_var": var, "mc_cvar": float(draws[draws <= var].mean())})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([(P, pa.int64()), ("level", pa.float64()), ("mc_var", pa.float64()), ("mc_cvar", pa.float64())])
    return (moments.filter(F.col("n") >= 2).select(P, "mean", "sd")
            .mapInArrow(run, f"{P} long, level double, mc_var double, mc_cvar double"))


def betas(rets: DataFrame, market: DataFrame | None = None, value: str = "ret") -> DataFrame:
    """OLS slope, intercept and r2 of each ticker's return on the market
    return; without an index the market is the equal-weight mean return."""
    r = rets.filter(F.col(value).isNotNull()).select("ticker", "trade_date", value)
    if market is None:
        market = r.groupBy("trade_date").agg(F.avg(value).alias("mkt"))
    j = r.join(market, "trade_date")
    y, x = F.col(value), F.col("mkt")
    return (j.groupBy("ticker")
            .agg(F.count("*").alias("n"), F.regr_slope(y, x).alias("beta"),
                 F.regr_intercept(y, x).alias("alpha"), F.regr_sxx(y, x).alias("_sxx"),
                 F.regr_sxy(y, x).alias("_sxy"), F.regr_syy(y, x).alias("_syy"))
            .filter((F.col("n") >= 2) & (F.col("_sxx") > 0))
            .withColumn("r2", F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy")))
            .select("ticker", "n", "beta", "alpha", "r2"))


def factor_pnl(exposures: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per (scenario, ticker): sum of loading * shock; absent factors are 0."""
    return (exposures.join(F.broadcast(scenarios), "factor")
            .groupBy("scenario", "ticker")
            .agg(F.sum(F.col("loading") * F.col("shock")).alias("pnl")))


def stress(weights: DataFrame, ticker_pnl: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    """Portfolio P&L ``sum w * pnl`` per scenario and the holding with the
    lowest unweighted P&L (smallest ticker text on ties). Holdings without
    a P&L row count as 0. ``ticker_pnl`` is (scenario, ticker, pnl) and is
    bounded by the instrument master."""
    h = _holdings(weights)
    expanded = h.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in scenarios])))
    j = expanded.join(ticker_pnl, ["scenario", "ticker"], "left").withColumn("pnl", F.coalesce("pnl", F.lit(0.0)))
    return (j.groupBy(P, "scenario")
            .agg(F.round(F.sum(F.col("weight") * F.col("pnl")), 4).alias("port_pnl"),
                 F.min(F.struct("pnl", "ticker")).alias("_w"))
            .select(P, "scenario", "port_pnl", F.col("_w.ticker").alias("worst_ticker"),
                    F.round("_w.pnl", 4).alias("worst_pnl")))


def market_crisis(rets: DataFrame, value: str = "ret") -> DataFrame:
    """The deepest fall of the equal-weight market level, as one row: crisis_start, crisis_end, market_change.

    The level has one row for each date, which a single task can order.
    """
    market = rets.filter(F.col(value).isNotNull()).groupBy("trade_date").agg(F.avg(value).alias("ret")).withColumn(P, F.lit(0))
    so_far = Window.partitionBy(P).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    level = market.select(P, "trade_date", F.product(1 + F.col("ret")).over(so_far).alias("nav"))
    return max_drawdown(drawdown(level)).select(F.col("peak_date").alias("crisis_start"), F.col("trough_date").alias("crisis_end"),
                                                F.col("max_drawdown").alias("market_change"))


def crisis_replay(weights: DataFrame, closes: DataFrame, crisis: DataFrame) -> DataFrame:
    """What each portfolio, as held today, would lose if the prices of ``crisis`` (see ``market_crisis``) came again.

    A ticker without a close by the start of the crisis, or with a close of
    0 there, moves with the market. Changes are rounded to 6 decimals.
    """
    days = F.broadcast(crisis)  # one row
    last = lambda day: F.max(F.when(F.col("trade_date") <= F.col(day), F.struct("trade_date", "close")))["close"]
    moves = (closes.join(days, F.col("trade_date") <= F.col("crisis_end")).groupBy("ticker")
             .agg(F.try_divide(last("crisis_end"), last("crisis_start")).alias("ratio")))
    change = F.coalesce(F.col("ratio") - 1, F.col("market_change"))
    held = weights.select(P, "ticker", "weight").join(bounded_broadcast(moves), "ticker", "left").join(days, F.lit(True))
    found = held.withColumn("change", change).groupBy(P, *crisis.columns).agg(
        F.round(F.sum(F.col("weight") * F.col("change")), 6).alias("port_change"),
        F.min(F.struct(F.round("change", 6).alias("change"), "ticker")).alias("_w"))
    return found.select(P, "crisis_start", "crisis_end", F.round("market_change", 6).alias("market_change"), "port_change",
                        F.col("_w.ticker").alias("worst_ticker"), F.col("_w.change").alias("worst_change"))


def rolling_var(port_rets: DataFrame, window: int = 60, level: float = 0.95, by=(P,),
                order: str = "trade_date", value: str = "ret") -> DataFrame:
    """VaR from the previous ``window`` returns (not the day itself); rows
    before the window fills are dropped. A violation is strictly below."""
    frame = Window.partitionBy(*by).orderBy(order).rowsBetween(-window, -1)
    out = port_rets.withColumns({
        "_cnt": F.count(value).over(frame),
        "var": F.percentile(value, 1 - level).over(frame),
    })
    return (out.filter(F.col("_cnt") == window)
            .withColumn("violation", F.col(value) < F.col("var")).drop("_cnt"))


def var_backtest(rolled: DataFrame, level: float = 0.95, by: Sequence[str] = ()) -> DataFrame:
    """Violation count against ``(1 - level) * n``; adequate when within
    ``max(2, 0.4 * expected)``."""
    expected = F.col("n_days") * (1 - level)
    return (rolled.groupBy(*by)
            .agg(F.count("*").alias("n_days"), F.count_if("violation").alias("violations"))
            .withColumn("expected", expected)
            .withColumn("rate", F.try_divide(F.col("violations").cast("double"), F.col("n_days")))
            .withColumn("adequate", F.abs(F.col("violations") - F.col("expected"))
                        <= F.greatest(F.lit(2.0), 0.4 * F.col("expected"))))
