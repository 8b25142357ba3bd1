"""Market jobs: landing bars, price indicators, portfolio risk and reviews.

Each job takes a SparkSession and the folder holding the tables
(``bars``, ``instruments``, ``positions``, ``reviews``) and returns a
DataFrame. The clean close series (latest-loaded row per ticker and day)
is the common input of the price jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import Z_95, bounded_broadcast, scalar
from ..operators import annotations as ann
from ..operators import relational as rel
from ..operators import risk
from ..operators import timeseries as ts
from ..session import checkpoint_dir
from ..sources.runs import append_run
from ..sources.tables import Tables, read_table

P = risk.P

# The five core tickers of the reference portfolio, held at 0.20 each.
CORE_TICKERS = ("00017Q", "00318Q", "02245Q", "04480Q", "09120Q")
CORE_WEIGHT = 0.20

# Factor scenarios: (scenario, factor, shock).
FACTOR_SCENARIOS = (
    ("market_crash", "market", -0.20), ("market_crash", "rate", 0.0), ("market_crash", "fx", -0.05),
    ("rate_shock", "market", -0.05), ("rate_shock", "rate", -0.10), ("rate_shock", "fx", 0.0),
    ("fx_shock", "market", -0.03), ("fx_shock", "rate", 0.0), ("fx_shock", "fx", -0.15),
)
MARKET_SHOCK = -0.15
CORE_STRESS_SHOCK = -0.10

BAR_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("vendor", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]


# ---------------------------------------------------------------- inputs

def closes(t: Tables) -> DataFrame:
    return risk.close_series(t.bars, t.instruments)


def ticker_returns(t: Tables) -> DataFrame:
    return ts.returns(closes(t))


def weights(t: Tables) -> DataFrame:
    return risk.position_weights(t.positions)


def core_weights(spark: SparkSession) -> DataFrame:
    rows = [(0, tk, CORE_WEIGHT) for tk in CORE_TICKERS]
    return spark.createDataFrame(rows, f"{P} long, ticker string, weight double")


def _core_closes(t: Tables) -> DataFrame:
    """Closes of the core tickers on dates where all five have one."""
    c = closes(t).filter(F.col("ticker").isin(*CORE_TICKERS))
    full = c.groupBy("trade_date").agg(F.count("*").alias("_n")).filter(F.col("_n") == len(CORE_TICKERS))
    return c.join(full.select("trade_date"), "trade_date", "left_semi")


def _core_panel(t: Tables, spark: SparkSession) -> DataFrame:
    """Per complete date: NAV, buy-and-hold and rebalanced returns.

    Ticker returns run between consecutive complete dates.
    """
    cc = ts.returns(_core_closes(t), log=None)
    rebalanced = (cc.groupBy("trade_date")
                  .agg(F.sum(F.lit(CORE_WEIGHT) * F.col("ret")).alias("rebalanced"),
                       F.count("ret").alias("_nr")))
    nav = risk.portfolio_nav(core_weights(spark), _core_closes(t))
    nav = risk.drawdown(nav)
    w = Window.partitionBy(P).orderBy("trade_date")
    nav = nav.withColumn("buy_hold", F.col("nav") / F.lag("nav").over(w) - 1)
    return nav.join(rebalanced, "trade_date", "left").withColumn(
        "rebalanced", F.when(F.col("_nr") == len(CORE_TICKERS), F.col("rebalanced"))).drop("_nr")


# ---------------------------------------------------------------- landing

def tag_bar_load(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every landed bar with ``reason`` (null when accepted): unknown ticker
    (exact text match only), null close, null trade date, high below low."""
    known = bounded_broadcast(instruments.select("ticker").distinct().withColumn("_known", F.lit(True)))
    tagged = bars.select(*BAR_COLUMNS).join(known, "ticker", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_ticker")
              .when(F.col("close").isNull(), "null_close")
              .when(F.col("trade_date").isNull(), "null_trade_date")
              .when(F.col("high") < F.col("low"), "high_below_low"))
    return tagged.withColumn("reason", reason).drop("_known")


def clean_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    accepted = tag_bar_load(bars, instruments).filter(F.col("reason").isNull()).drop("reason")
    return rel.latest_per_key(accepted, ["ticker", "trade_date"], "loaded_at").select(*BAR_COLUMNS)


def load_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean price table: one row per accepted (ticker, trade_date), the
    latest delivery winning; re-running gives the same table."""
    return clean_bars(read_table(spark, root, "bars", BAR_SCHEMA), read_table(spark, root, "instruments"))


def bar_checks(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Constraint report of a bar load, one row per check."""
    known = bounded_broadcast(instruments.select("ticker").distinct().withColumn("_known", F.lit(1)))
    tagged = bars.join(known, "ticker", "left")
    per_key = (tagged.groupBy("ticker", "trade_date")
               .agg(F.count("*").alias("_rows"),
                    F.count_if(F.col("_known").isNull()).alias("_unknown"),
                    F.count_if(F.col("close").isNull()).alias("_null_close"),
                    F.count_if(F.col("high") < F.col("low")).alias("_hbl")))
    totals = per_key.agg(F.sum("_rows").alias("rows_checked"),
                         F.sum("_unknown").alias("unknown_ticker"),
                         F.sum("_null_close").alias("null_close"),
                         F.sum("_hbl").alias("high_below_low"),
                         F.count_if(F.col("_rows") > 1).alias("duplicate_key"))
    checks = ["unknown_ticker", "null_close", "high_below_low", "duplicate_key"]
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations"))
                     for c in checks])
    return (totals.select(F.coalesce("rows_checked", F.lit(0)).cast("long").alias("rows_checked"), F.inline(rows))
            .select("check", "violations", "rows_checked", (F.col("violations") == 0).alias("ok")))


def bar_load_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bar_checks(t.bars, t.instruments)


# ---------------------------------------------------------------- indicators

def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return ticker_returns(Tables(spark, root)).select("ticker", "trade_date", "ret", "log_ret")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return ts.moving_average(closes(Tables(spark, root))).select(
        "ticker", "trade_date", "close", "ma5", "ma20", "ma60")


def rebased_prices(spark: SparkSession, root: str) -> DataFrame:
    return ts.rebase(closes(Tables(spark, root))).select("ticker", "trade_date", "rebased")


def ma_cross_signals(spark: SparkSession, root: str) -> DataFrame:
    ma = ts.moving_average(closes(Tables(spark, root)))
    return ts.ma_signals(ma).select("ticker", "trade_date", "signal", "bullish")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    return ts.bollinger(closes(Tables(spark, root))).select("ticker", "trade_date", "mid", "upper", "lower", "pct_b")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    return ts.rsi(closes(Tables(spark, root))).select("ticker", "trade_date", "avg_gain", "avg_loss", "rsi")


def price_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Last close (truncated), last MA20 and MA60 (0 dp) and the
    first-to-last return in percent (2 dp) per ticker."""
    ma = ts.moving_average(closes(Tables(spark, root)), windows=(20, 60))
    agg = ma.groupBy("ticker").agg(
        F.max_by(F.struct("close", "ma20", "ma60"), "trade_date").alias("_last"),
        F.min_by("close", "trade_date").alias("_first"))
    return agg.select(
        "ticker",
        F.col("_last.close").cast("long").alias("last_close"),
        F.round("_last.ma20", 0).alias("ma20_last"),
        F.round("_last.ma60", 0).alias("ma60_last"),
        F.round((F.try_divide(F.col("_last.close"), F.col("_first")) - 1) * 100, 2).alias("total_return_pct"))


def close_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Date by core-ticker closes and whether all five trade that day."""
    c = closes(Tables(spark, root)).filter(F.col("ticker").isin(*CORE_TICKERS))
    wide = c.groupBy("trade_date").pivot("ticker", list(CORE_TICKERS)).agg(F.first("close"))
    out = wide.select("trade_date", *[F.col(tk).alias(f"c_{tk}") for tk in CORE_TICKERS])
    complete = F.lit(True)
    for tk in CORE_TICKERS:
        complete = complete & F.col(f"c_{tk}").isNotNull()
    return out.withColumn("complete", complete)


def weekly_return(spark: SparkSession, root: str) -> DataFrame:
    """Latest close against the close exactly seven calendar days earlier."""
    t = Tables(spark, root)
    c = closes(t)
    latest = c.groupBy("ticker").agg(F.max_by("close", "trade_date").alias("_now"), F.max("trade_date").alias("today"))
    past = c.select("ticker", F.col("trade_date").alias("past_date"), F.col("close").alias("_past"))
    j = latest.withColumn("past_date", F.date_sub("today", 7)).join(past, ["ticker", "past_date"])
    names = t.instruments.select("ticker", "name")
    return (j.join(names, "ticker")
            .select("ticker", "name", "today", F.round("_now", 0).alias("close_now"), "past_date",
                    F.round("_past", 0).alias("close_past"),
                    F.round(F.try_divide((F.col("_now") - F.col("_past")) * 100, F.col("_past")), 2).alias("ret_7d_pct")))


def sector_price_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    prices = clean_bars(t.bars, t.instruments)
    return (prices.join(t.instruments.select("ticker", "name", "sector"), "ticker")
            .groupBy("ticker", "name", "sector")
            .agg(F.count("trade_date").alias("days"), F.round(F.avg("close"), 0).alias("mean_close"),
                 F.max("high").alias("max_high"), F.min("low").alias("min_low"),
                 F.sum("volume").alias("total_volume")))


# ---------------------------------------------------------------- holdings

def position_weights(spark: SparkSession, root: str) -> DataFrame:
    return weights(Tables(spark, root)).select(P, "ticker", "value", "weight")


def sector_concentration(spark: SparkSession, root: str) -> DataFrame:
    return risk.sector_concentration(Tables(spark, root).positions)


def holding_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Value counts of ticker and sector over all position rows; null sector
    is its own value."""
    pos = Tables(spark, root).positions
    total = scalar(pos.agg(F.count("*")))
    counts = (pos.groupingSets([["ticker"], ["sector"]], "ticker", "sector")
              .agg(F.count("*").alias("n"), F.grouping_id().alias("_g")))
    return counts.select(
        F.when(F.col("_g") == 1, "ticker").otherwise("sector").alias("dimension"),
        F.when(F.col("_g") == 1, F.col("ticker")).otherwise(F.col("sector")).alias("value"),
        "n", (F.col("n") / total).alias("share"))


# ---------------------------------------------------------------- portfolio risk

def portfolio_drawdowns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    found = risk.portfolio_measures(weights(t), closes(t), risk.drawdown_measures, risk.DRAWDOWN)
    return found.filter(F.col("trough_date").isNotNull()).drop("held")


def portfolio_var(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return risk.portfolio_var(weights(t), ticker_returns(t))


def portfolio_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per portfolio: holdings, maximum drawdown, 95% historical VaR and CVaR,
    from one reading of its tickers' closes and returns."""
    def measure(days, nav, ret):
        return risk.drawdown_measures(days, nav) | risk.moment_measures(days, ret) | risk.tail_measures(ret, [0.95])

    t = Tables(spark, root)
    found = risk.portfolio_measures(weights(t), ticker_returns(t), measure, f"{risk.DRAWDOWN}, {risk.MOMENTS}, {risk.tail_schema([0.95])}")
    known = F.col("n") >= 2
    return (found.filter(F.col("trough_date").isNotNull())
            .select(P, F.col("held").alias("holdings"), F.when(known, F.col("n")).otherwise(0).alias("n_returns"), "max_drawdown",
                    F.when(known, F.col("q0")).alias("var95"), F.when(known, F.col("c0")).alias("cvar95")))


def monte_carlo_var(spark: SparkSession, root: str) -> DataFrame:
    return risk.monte_carlo_var(_return_moments(Tables(spark, root)))


def _return_moments(t: Tables) -> DataFrame:
    """Number, mean and SD of each portfolio's daily returns."""
    return risk.portfolio_measures(weights(t), ticker_returns(t).select("ticker", "trade_date", "ret"), risk.moment_measures, risk.MOMENTS)


def portfolio_volatility(spark: SparkSession, root: str) -> DataFrame:
    """sqrt(w'Sw) over each portfolio's complete return dates, which equals
    the sample SD of its daily-rebalanced return; annualised by sqrt(252)."""
    m = _return_moments(Tables(spark, root))
    return (m.filter(F.col("n") >= 2)
            .select(P, "n", F.col("sd").alias("daily_vol"), (F.col("sd") * F.sqrt(F.lit(252.0))).alias("annual_vol")))


def market_betas(spark: SparkSession, root: str) -> DataFrame:
    return risk.betas(ticker_returns(Tables(spark, root)))


def one_factor_stress(spark: SparkSession, root: str, shock: float = MARKET_SHOCK) -> DataFrame:
    """Portfolio loss under one market shock from each holding's beta."""
    t = Tables(spark, root)
    b = risk.betas(ticker_returns(t)).select("ticker", "beta")
    h = weights(t).filter(F.col("weight") > 0).join(F.broadcast(b), "ticker", "left")
    pnl = F.coalesce(F.col("beta") * F.lit(shock), F.lit(0.0))
    return (h.withColumn("pnl", pnl).groupBy(P)
            .agg(F.round(F.sum(F.col("weight") * F.col("pnl")), 4).alias("port_pnl"),
                 F.count("beta").alias("n_with_beta"),
                 F.min(F.struct("pnl", "ticker")).alias("_w"))
            .select(P, F.lit(shock).alias("shock"), "port_pnl", "n_with_beta",
                    F.col("_w.ticker").alias("worst_ticker"), F.round("_w.pnl", 4).alias("worst_pnl")))


def exposures(instruments: DataFrame) -> DataFrame:
    """Long (ticker, factor, loading) rows from the instrument master."""
    return (instruments.select("ticker", F.explode("exposures").alias("e"))
            .select("ticker", F.col("e.factor").alias("factor"), F.col("e.loading").alias("loading")))


def scenario_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(FACTOR_SCENARIOS), "scenario string, factor string, shock double")


def factor_stress(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pnl = risk.factor_pnl(exposures(t.instruments), scenario_table(spark))
    names = sorted({s for s, _, _ in FACTOR_SCENARIOS})
    return risk.stress(weights(t), bounded_broadcast(pnl), names)


def stress_log_rows(spark: SparkSession, result: DataFrame, run_date: dt.date) -> DataFrame:
    """Stress results as log rows with the scenario parameters as JSON."""
    params = (scenario_table(spark).groupBy("scenario")
              .agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(F.struct("factor", "shock"))))).alias("params")))
    return (result.join(F.broadcast(params), "scenario")
            .select(F.lit(run_date).alias("run_date"), "scenario", "params", P, "port_pnl", "worst_ticker", "worst_pnl"))


def append_stress_run(spark: SparkSession, root: str, log_dir: str, run_date: dt.date) -> int:
    """Append one factor stress test to the log; returns its run id."""
    return append_run(stress_log_rows(spark, factor_stress(spark, root), run_date), log_dir)


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.stats import pairwise_correlations
    r = ticker_returns(Tables(spark, root)).filter(F.col("ret").isNotNull())
    out = pairwise_correlations(r, "ticker", "trade_date", "ret", min_n=3)
    return out.select(F.col("a").alias("ticker_a"), F.col("b").alias("ticker_b"), "n", "corr")


# ---------------------------------------------------------------- core portfolio

def core_nav_series(spark: SparkSession, root: str) -> DataFrame:
    nav = risk.drawdown(risk.portfolio_nav(core_weights(spark), _core_closes(Tables(spark, root))))
    return nav.select("trade_date", "nav", "running_max", "drawdown")


def rebalance_gap(spark: SparkSession, root: str) -> DataFrame:
    panel = _core_panel(Tables(spark, root), spark)
    return (panel.filter(F.col("buy_hold").isNotNull())
            .select("trade_date", "rebalanced", "buy_hold", (F.col("rebalanced") - F.col("buy_hold")).alias("gap")))


def diversification_benefit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cc = ts.returns(_core_closes(t), log=None).filter(F.col("ret").isNotNull())
    per_ticker = cc.groupBy("ticker").agg(F.percentile("ret", 0.05).alias("var95"))
    port = (cc.groupBy("trade_date").agg(F.sum(F.lit(CORE_WEIGHT) * F.col("ret")).alias("ret"))
            .agg(F.percentile("ret", 0.05).alias("var95")))
    weighted = scalar(per_ticker.agg(F.sum(F.lit(CORE_WEIGHT) * F.col("var95"))))
    tick = per_ticker.select("ticker", F.lit(CORE_WEIGHT).alias("weight"), "var95",
                             F.lit(None).cast("double").alias("benefit"))
    prow = port.select(F.lit("PORTFOLIO").alias("ticker"), F.lit(1.0).alias("weight"), "var95",
                       (F.col("var95") - weighted).alias("benefit"))
    return tick.unionByName(prow)


def core_risk_metrics(spark: SparkSession, t: Tables) -> DataFrame:
    """(metric, value) rows of the core portfolio risk report."""
    nav = risk.drawdown(risk.portfolio_nav(core_weights(spark), _core_closes(t)))
    w = Window.partitionBy(P).orderBy("trade_date")
    rets = nav.withColumn("ret", F.col("nav") / F.lag("nav").over(w) - 1)
    stats = rets.groupBy(P).agg(
        F.min("drawdown").alias("max_drawdown"),
        F.percentile("ret", 0.05).alias("hist_var_95"),
        F.percentile("ret", 0.01).alias("hist_var_99"),
        (F.avg("ret") + F.stddev_samp("ret") * F.lit(Z_95)).alias("param_var_95"))
    cvar = (rets.join(stats.select(P, "hist_var_95"), P)
            .groupBy(P).agg(F.avg(F.when(F.col("ret") <= F.col("hist_var_95"), F.col("ret"))).alias("cvar_95")))
    market = (exposures(t.instruments).filter((F.col("factor") == "market") & F.col("ticker").isin(*CORE_TICKERS))
              .agg(F.sum(F.lit(CORE_WEIGHT) * F.col("loading") * F.lit(CORE_STRESS_SHOCK)).alias("s")))
    stress = F.coalesce(scalar(market), F.lit(0.0))
    names = ["max_drawdown", "hist_var_95", "hist_var_99", "param_var_95", "cvar_95"]
    rows = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names],
                   F.struct(F.lit("stress_market").alias("metric"), stress.alias("value")))
    return stats.join(cvar, P).select(F.inline(rows))


def core_risk_report(spark: SparkSession, root: str) -> DataFrame:
    return core_risk_metrics(spark, Tables(spark, root))


def write_risk_report(spark: SparkSession, root: str, out_dir: str, run_date: dt.date) -> str:
    """Write the core report as a dated CSV folder and return its path."""
    path = f"{out_dir}/risk_report_{run_date.isoformat()}"
    core_risk_report(spark, root).coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def core_backtest(spark: SparkSession, t: Tables, window: int = 60) -> DataFrame:
    panel = _core_panel(t, spark).filter(F.col("rebalanced").isNotNull())
    rolled = risk.rolling_var(panel.select(P, "trade_date", F.col("rebalanced").alias("ret")), window=window)
    return risk.var_backtest(rolled)


def var_backtest_log(spark: SparkSession, root: str) -> DataFrame:
    return core_backtest(spark, Tables(spark, root)).select("n_days", "violations", "expected", "rate", "adequate")


def append_backtest_run(spark: SparkSession, root: str, log_dir: str, run_date: dt.date, window: int = 60) -> int:
    """Append one backtest to the log, with its parameters as JSON; returns its run id."""
    params = F.to_json(F.struct(F.lit(window).alias("window"), F.lit(0.95).alias("level"),
                                F.array(*[F.lit(x) for x in CORE_TICKERS]).alias("tickers")))
    run = core_backtest(spark, Tables(spark, root), window)
    return append_run(run.withColumns({"run_date": F.lit(run_date), "params": params}), log_dir)


# ---------------------------------------------------------------- reviews

def review_scores(spark: SparkSession, root: str) -> DataFrame:
    return ann.review_scores(Tables(spark, root).reviews)


def nth_latest_reviews(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    r = Tables(spark, root).reviews
    d = rel.nth_latest_value(r, "review_date", n)
    return (r.filter(F.col("review_date") >= d)
            .select("review_id", "ticker", "review_date", F.substring("response", 1, 80).alias("preview"),
                    ann.review_score("response").alias("score")))


def daily_price_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    latest = closes(t).groupBy("ticker").agg(F.max("trade_date").alias("as_of"),
                                             F.max_by("close", "trade_date").alias("_close"))
    rv = t.reviews.select("ticker", F.col("review_date").alias("as_of"), "review_id", "persona",
                          ann.review_score("response").alias("score"))
    return (latest.join(t.instruments.select("ticker", "name", "sector"), "ticker")
            .join(rv, ["ticker", "as_of"], "left")
            .select("ticker", "name", "sector", "as_of", F.round("_close", 0).alias("close"),
                    "review_id", "persona", "score"))


def review_log_append(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Append later reviews to the log of earlier ones with new increasing
    ids in (created_at, review_id) order; repeats are kept."""
    r = Tables(spark, root).reviews.withColumn("score", ann.review_score("response"))
    params = F.to_json(F.struct("model", "persona"))
    log = r.filter(F.col("review_date") < F.lit(cutoff))
    batch = r.filter(~(F.col("review_date") < F.lit(cutoff)) | F.col("review_date").isNull())
    top = F.coalesce(scalar(log.agg(F.max("review_id"))), F.lit(0))
    numbered = rel.sequence_number(batch, ["created_at", "review_id"], out="_rank")
    cols = ["review_id", "ticker", "review_date", "score"]
    old = log.select(F.col("review_id").alias("new_id"), *cols, params.alias("params"))
    new = numbered.select((top + F.col("_rank")).cast("long").alias("new_id"), *cols, params.alias("params"))
    return old.unionByName(new)


def review_drift(spark: SparkSession, root: str, days: int = 3) -> DataFrame:
    t = Tables(spark, root)
    c = closes(t)
    scores = (t.reviews.withColumn("score", ann.review_score("response"))
              .groupBy("ticker", F.col("review_date").alias("trade_date"))
              .agg(F.avg("score").alias("score")).filter(F.col("score").isNotNull()))
    today = c.groupBy("ticker").agg(F.max("trade_date").alias("today"))
    obs = c.join(scores, ["ticker", "trade_date"])
    now = today.join(obs.withColumnRenamed("trade_date", "today"), ["ticker", "today"])
    past = (obs.select("ticker", F.date_add("trade_date", days).alias("today"),
                       F.col("close").alias("_c0"), F.col("score").alias("_s0")))
    j = now.join(past, ["ticker", "today"])
    out = j.select("ticker", "today", (F.col("close") - F.col("_c0")).alias("close_change"),
                   (F.col("score") - F.col("_s0")).alias("score_change"))
    top = scalar(out.agg(F.max(F.abs("score_change"))))
    return out.withColumn("most_moved", F.abs("score_change") == top)


def price_review_requests(spark: SparkSession, root: str, last_n: int = 20) -> DataFrame:
    t = Tables(spark, root)
    c = closes(t)
    hist = ann.json_history(c, ["ticker"], "trade_date",
                            {"date": F.date_format("trade_date", "yyyy-MM-dd"), "close": F.col("close")}, last_n)
    return (hist.join(t.instruments.select("ticker", "name"), "ticker")
            .select("ticker", "name", F.col("n_days").cast("int").alias("n_days"), "history"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the position jobs and the price-series jobs return, over tables
# registered as views under their own names; tests compare the jobs with them.

POSITION_WEIGHTS_SQL = """
WITH kept AS (
    SELECT DISTINCT * FROM positions
), holdings AS (
    SELECT portfolio_id, ticker, SUM(quantity * current_price) AS value
    FROM kept
    WHERE quantity > 0 AND current_price IS NOT NULL
    GROUP BY portfolio_id, ticker
)
SELECT portfolio_id, ticker, value, value / SUM(value) OVER (PARTITION BY portfolio_id) AS weight
FROM holdings
"""

SECTOR_CONCENTRATION_SQL = """
WITH kept AS (
    SELECT DISTINCT * FROM positions
    WHERE quantity > 0 AND current_price IS NOT NULL
), by_sector AS (
    SELECT portfolio_id, COALESCE(sector, 'unknown') AS sector, SUM(quantity * current_price) AS value
    FROM kept
    GROUP BY portfolio_id, COALESCE(sector, 'unknown')
), weighted AS (
    SELECT portfolio_id, sector, value / SUM(value) OVER (PARTITION BY portfolio_id) AS sector_weight
    FROM by_sector
), scored AS (
    SELECT *, SUM(sector_weight * sector_weight) OVER (PARTITION BY portfolio_id) AS hhi FROM weighted
)
SELECT portfolio_id, sector, sector_weight, hhi,
       CASE WHEN hhi > 0.25 THEN 'high' WHEN hhi > 0.15 THEN 'moderate' ELSE 'diversified' END AS band
FROM scored
"""

HOLDING_FREQUENCIES_SQL = """
SELECT 'ticker' AS dimension, ticker AS value, COUNT(*) AS n,
       COUNT(*) / (SELECT COUNT(*) FROM positions) AS share
FROM positions GROUP BY ticker
UNION ALL
SELECT 'sector' AS dimension, sector AS value, COUNT(*) AS n,
       COUNT(*) / (SELECT COUNT(*) FROM positions) AS share
FROM positions GROUP BY sector
"""

# One close per (ticker, trade_date) of known tickers: latest load wins,
# largest close on ties.
CLOSES_SQL = """
SELECT ticker, trade_date, close FROM (
    SELECT b.ticker, b.trade_date, b.close,
           ROW_NUMBER() OVER (PARTITION BY b.ticker, b.trade_date
                              ORDER BY b.loaded_at DESC NULLS LAST, b.close DESC) AS rk
    FROM bars b
    WHERE b.close IS NOT NULL AND b.trade_date IS NOT NULL
      AND b.ticker IN (SELECT ticker FROM instruments)
) WHERE rk = 1
"""

DAILY_RETURNS_SQL = f"""
WITH closes AS ({CLOSES_SQL}), ratios AS (
    SELECT ticker, trade_date,
           close / NULLIF(LAG(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) AS ratio
    FROM closes
)
SELECT ticker, trade_date, ratio - 1 AS ret, CASE WHEN ratio > 0 THEN LN(ratio) END AS log_ret
FROM ratios
"""

MOVING_AVERAGES_SQL = f"""
WITH closes AS ({CLOSES_SQL})
SELECT ticker, trade_date, close,
       CASE WHEN COUNT(close) OVER w5 = 5 THEN AVG(close) OVER w5 END AS ma5,
       CASE WHEN COUNT(close) OVER w20 = 20 THEN AVG(close) OVER w20 END AS ma20,
       CASE WHEN COUNT(close) OVER w60 = 60 THEN AVG(close) OVER w60 END AS ma60
FROM closes
WINDOW w5 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w60 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

REBASED_PRICES_SQL = f"""
WITH closes AS ({CLOSES_SQL}), base AS (
    SELECT ticker, close AS first_close FROM closes
    WHERE trade_date = (SELECT MIN(trade_date) FROM closes)
)
SELECT c.ticker, c.trade_date, 100.0 * c.close / NULLIF(b.first_close, 0) AS rebased
FROM closes c LEFT JOIN base b ON b.ticker = c.ticker
"""

WEEKLY_RETURN_SQL = f"""
WITH aged AS (
    SELECT ticker, close, MAX(trade_date) OVER (PARTITION BY ticker) AS today, today - trade_date AS age FROM ({CLOSES_SQL})
), ends AS (
    SELECT ticker, today, MAX(close) FILTER (age = 0) AS now, MAX(close) FILTER (age = 7) AS past
    FROM aged WHERE age IN (0, 7) GROUP BY ALL
)
SELECT ticker, name, today, ROUND(now, 0) AS close_now, today - 7 AS past_date, ROUND(past, 0) AS close_past,
       ROUND((now - past) * 100 / NULLIF(past, 0), 2) AS ret_7d_pct
FROM ends JOIN instruments USING (ticker) WHERE past IS NOT NULL
"""

# Accepted bars of known tickers, one row per (ticker, trade_date): rows of
# the latest load, each column its largest non-null value among them.
CLEAN_BARS_SQL = """
WITH accepted AS (
    SELECT * FROM bars
    WHERE ticker IN (SELECT ticker FROM instruments)
      AND close IS NOT NULL AND trade_date IS NOT NULL AND NOT COALESCE(high < low, FALSE)
), top AS (
    SELECT ticker, trade_date, MAX(loaded_at) AS ts FROM accepted GROUP BY ticker, trade_date
)
SELECT a.ticker, a.trade_date, MAX(a.open) AS open, MAX(a.high) AS high, MAX(a.low) AS low,
       MAX(a.close) AS close, MAX(a.volume) AS volume
FROM accepted a JOIN top t
  ON a.ticker = t.ticker AND a.trade_date = t.trade_date
 AND (a.loaded_at = t.ts OR (a.loaded_at IS NULL AND t.ts IS NULL))
GROUP BY a.ticker, a.trade_date
"""

SECTOR_PRICE_SUMMARY_SQL = f"""
WITH prices AS ({CLEAN_BARS_SQL})
SELECT p.ticker, i.name, i.sector, COUNT(p.trade_date) AS days, ROUND(AVG(p.close), 0) AS mean_close,
       MAX(p.high) AS max_high, MIN(p.low) AS min_low, SUM(p.volume) AS total_volume
FROM prices p JOIN instruments i ON i.ticker = p.ticker
GROUP BY p.ticker, i.name, i.sector
"""

PRICE_SNAPSHOT_SQL = f"""
WITH averaged AS ({MOVING_AVERAGES_SQL}), ends AS (
    SELECT ticker, MIN(trade_date) AS first_date, MAX(trade_date) AS last_date FROM averaged GROUP BY ticker
)
SELECT e.ticker, CAST(TRUNC(l.close) AS BIGINT) AS last_close, ROUND(l.ma20, 0) AS ma20_last,
       ROUND(l.ma60, 0) AS ma60_last,
       ROUND((l.close / NULLIF(f.close, 0) - 1) * 100, 2) AS total_return_pct
FROM ends e
JOIN averaged l ON l.ticker = e.ticker AND l.trade_date = e.last_date
JOIN averaged f ON f.ticker = e.ticker AND f.trade_date = e.first_date
"""

BOLLINGER_BANDS_SQL = f"""
WITH closes AS ({CLOSES_SQL}), banded AS (
    SELECT ticker, trade_date, close,
           CASE WHEN COUNT(close) OVER w = 20 THEN AVG(close) OVER w END AS mid,
           CASE WHEN COUNT(close) OVER w = 20 THEN STDDEV_SAMP(close) OVER w END AS sd
    FROM closes
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), bands AS (
    SELECT ticker, trade_date, close, mid, mid + 2.0 * sd AS upper, mid - 2.0 * sd AS lower FROM banded
)
SELECT ticker, trade_date, mid, upper, lower,
       CASE WHEN upper <> lower THEN (close - lower) / (upper - lower) END AS pct_b
FROM bands
"""

RSI_14_SQL = f"""
WITH closes AS ({CLOSES_SQL}), changes AS (
    SELECT ticker, trade_date, close - LAG(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS chg
    FROM closes
), means AS (
    SELECT ticker, trade_date,
           CASE WHEN COUNT(chg) OVER w = 14 THEN AVG(CASE WHEN chg > 0 THEN chg ELSE 0.0 END) OVER w END AS avg_gain,
           CASE WHEN COUNT(chg) OVER w = 14 THEN AVG(CASE WHEN chg < 0 THEN -chg ELSE 0.0 END) OVER w END AS avg_loss
    FROM changes
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT ticker, trade_date, avg_gain, avg_loss,
       CASE WHEN avg_gain IS NULL OR avg_loss IS NULL THEN NULL
            WHEN avg_loss = 0 AND avg_gain = 0 THEN 50.0
            WHEN avg_loss = 0 THEN 100.0
            ELSE 100.0 - 100.0 / (1.0 + avg_gain / avg_loss) END AS rsi
FROM means
"""

MA_CROSS_SIGNALS_SQL = f"""
WITH averaged AS ({MOVING_AVERAGES_SQL}), paired AS (
    SELECT *, LAG(ma5) OVER w AS p5, LAG(ma20) OVER w AS p20
    FROM averaged
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date,
       CASE WHEN ma5 > ma20 AND p5 <= p20 THEN 'golden'
            WHEN ma5 < ma20 AND p5 >= p20 THEN 'dead'
            ELSE 'none' END AS signal,
       COALESCE(ma5 > ma20 AND ma20 > ma60, FALSE) AS bullish
FROM paired
WHERE ma5 IS NOT NULL AND ma20 IS NOT NULL AND p5 IS NOT NULL AND p20 IS NOT NULL
"""

_CORE_CLOSE_COLUMNS = ",\n       ".join(
    f"MAX(CASE WHEN ticker = '{tk}' THEN close END) AS c_{tk}" for tk in CORE_TICKERS)

CLOSE_MATRIX_SQL = f"""
WITH closes AS ({CLOSES_SQL}), wide AS (
    SELECT trade_date,
       {_CORE_CLOSE_COLUMNS}
    FROM closes
    WHERE ticker IN ({", ".join(f"'{tk}'" for tk in CORE_TICKERS)})
    GROUP BY trade_date
)
SELECT *, {" AND ".join(f"c_{tk} IS NOT NULL" for tk in CORE_TICKERS)} AS complete
FROM wide
"""
