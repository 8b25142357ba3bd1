"""Portfolio measures on hand-worked prices."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from keelson.operators import risk
from keelson.operators import timeseries as ts
from keelson.plans import markets

P = risk.P
DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(6)]


@pytest.fixture
def closes(spark):
    prices = {"A": [None, 10.0, 11.0, 12.1, 9.68, 9.68], "B": [5.0, 5.0, None, 10.0, 10.0, 5.0], "C": [1.0, 2.0, 4.0, 2.0, 4.0, 8.0]}
    rows = [(t, d, p) for t, own in prices.items() for d, p in zip(DAYS, own) if p is not None]
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


@pytest.fixture
def weights(spark):
    return spark.createDataFrame([(1, "A", 0.5), (1, "B", 0.5), (2, "C", 1.0), (3, "B", 0.9), (3, "Z", 0.1)], f"{P} long, ticker string, weight double")


def test_value_starts_on_the_first_common_date(closes, weights):
    nav = {(r[P], r.trade_date): r.nav for r in risk.portfolio_nav(weights, closes).collect()}
    first = {DAYS[1]: 1.0, DAYS[3]: 0.5 * 1.21 + 0.5 * 2, DAYS[4]: 0.5 * 0.968 + 0.5 * 2, DAYS[5]: 0.5 * 0.968 + 0.5}
    second = dict(zip(DAYS, [1.0, 2.0, 4.0, 2.0, 4.0, 8.0]))
    assert nav == pytest.approx({(1, d): v for d, v in first.items()} | {(2, d): v for d, v in second.items()})


def test_drawdown_and_recovery(closes, weights):
    worst = {r[P]: r for r in risk.max_drawdown(risk.drawdown(risk.portfolio_nav(weights, closes))).collect()}
    assert worst[2].max_drawdown == pytest.approx(-0.5)
    assert (worst[2].peak_date, worst[2].trough_date, worst[2].recovery_date) == (DAYS[2], DAYS[3], DAYS[4])


def test_first_common_dates_over_many_masks(spark):
    start, draw = dt.date(2024, 12, 1), np.random.default_rng(2)
    have = {t: set(draw.choice(400, 40 + 30 * i, replace=False).tolist()) for i, t in enumerate("ABCDEF")}
    closes = spark.createDataFrame([(t, start + dt.timedelta(days=d), 1.0) for t, own in have.items() for d in own], "ticker string, trade_date date, close double")
    held = {1: "AB", 2: "CDE", 3: "ABCDEF", 4: "F"}
    rows = spark.createDataFrame([(p, t, len(own)) for p, own in held.items() for t in own], f"{P} long, ticker string, _held long")
    found = {r[P]: r._t0 for r in risk.first_complete_date(rows, closes).collect()}
    common = {p: set.intersection(*(have[t] for t in own)) for p, own in held.items()}
    assert found == {p: start + dt.timedelta(days=min(days)) for p, days in common.items() if days}


def test_betas_against_the_covariance(spark):
    draw = np.random.default_rng(1).normal(0, 0.02, (40, 3))
    rows = [(t, dt.date(2025, 1, 1) + dt.timedelta(days=i), float(draw[i, k])) for k, t in enumerate("ABC") for i in range(40)]
    found = {r.ticker: r.beta for r in risk.betas(spark.createDataFrame(rows, "ticker string, trade_date date, ret double")).collect()}
    market = draw.mean(axis=1)
    assert found == pytest.approx({t: np.cov(draw[:, k], market)[0, 1] / market.var(ddof=1) for k, t in enumerate("ABC")})


def test_factor_stress_by_hand(spark, weights):
    loadings = spark.createDataFrame([("A", "market", 1.0), ("A", "fx", 0.5), ("B", "market", 2.0)], "ticker string, factor string, loading double")
    pnl = risk.factor_pnl(loadings, markets.scenario_table(spark))
    found = {(r[P], r.scenario): r for r in risk.stress(weights, pnl, ["market_crash", "rate_shock", "fx_shock"]).collect()}
    assert found[1, "market_crash"].port_pnl == pytest.approx(0.5 * (-0.2 - 0.025) + 0.5 * -0.4)
    assert (found[1, "market_crash"].worst_ticker, found[1, "market_crash"].worst_pnl) == ("B", -0.4)
    assert found[2, "fx_shock"].port_pnl == 0


def test_monte_carlo_draws_for_each_portfolio(spark):
    moments = spark.createDataFrame([(1, 50, 0.001, 0.02), (-2, 50, 0.001, 0.02), (3, 1, 0.0, None)], f"{P} long, n long, mean double, sd double")
    rows = {(r[P], r.level): r for r in risk.monte_carlo_var(moments).collect()}
    again = {(r[P], r.level): r for r in risk.monte_carlo_var(moments.repartition(3)).collect()}
    assert rows == again and set(rows) == {(p, level) for p in (1, -2) for level in (0.95, 0.99)}
    assert rows[1, 0.95].mc_var != rows[-2, 0.95].mc_var
    assert all(abs(r.mc_var - (0.001 - 0.02 * z)) < 0.25 * 0.02 for (_, level), r in rows.items() for z in [1.6449 if level == 0.95 else 2.3263])


def test_returns_skip_a_zero_close(spark):
    frame = spark.createDataFrame([("A", DAYS[0], 0.0), ("A", DAYS[1], 2.0), ("A", DAYS[2], 3.0)], "ticker string, trade_date date, close double")
    assert [r.ret for r in ts.returns(frame).orderBy("trade_date").collect()] == [None, None, 0.5]


@pytest.fixture
def market(spark):
    """Weights of 40 portfolios and the returns of 12 tickers with gaps; ticker Z has no prices."""
    draw = np.random.default_rng(8)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    prices = [(f"T{k}", d, float(p)) for k in range(12) for d, p in zip(days, 50 * np.exp(np.cumsum(draw.normal(0, 0.03, 120)))) if draw.random() > 0.02 * k]
    closes = spark.createDataFrame(prices, "ticker string, trade_date date, close double")
    held = [(p, f"T{k}", w) for p in range(40) for k, w in zip(draw.permutation(12)[:1 + p % 6], draw.dirichlet(np.ones(1 + p % 6)).tolist())]
    held += [(40, "Z", 0.5), (40, "T1", 0.5)]
    return spark.createDataFrame(held, f"{P} long, ticker string, weight double"), ts.returns(closes)


def by_key(df, *keys):
    return df.toPandas().sort_values(list(keys)).reset_index(drop=True)


def test_measures_equal_those_of_the_daily_rows(market, monkeypatch):
    weights, series = market
    monkeypatch.setattr(risk, "CELLS", 1000)
    rows = risk.portfolio_series(weights, series).cache()
    nav, rets = rows.filter("nav is not null").drop("ret"), rows.filter("ret is not null")
    found = risk.portfolio_measures(weights, series, risk.drawdown_measures, risk.DRAWDOWN)
    pd.testing.assert_frame_equal(by_key(found.drop("held"), P), by_key(risk.max_drawdown(risk.drawdown(nav)), P))
    found = risk.portfolio_measures(weights, series.drop("close"), risk.moment_measures, risk.MOMENTS)
    pd.testing.assert_frame_equal(by_key(found.drop("held"), P), by_key(risk.return_moments(rets), P))
    pd.testing.assert_frame_equal(by_key(risk.portfolio_var(weights, series), P, "level"), by_key(risk.var_table(rets), P, "level"))


def test_tails_of_equal_returns():
    """The mean below the quantile counts every return that equals it."""
    found = risk.tail_measures(np.array([[0.0] * 90 + [np.nan] * 10, [-1.0] + [0.5] * 99]), [0.95])
    assert found["q0"].tolist() == [0.0, 0.5] and found["c0"] == pytest.approx([0.0, 0.485])


def exchanged_columns(df):
    """Columns of every shuffle in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_no_daily_rows_of_portfolios_are_shuffled(market):
    weights, series = market
    found = risk.portfolio_measures(weights, series, risk.drawdown_measures, risk.DRAWDOWN)
    assert len(exchanged_columns(found)) == 1 and not any("trade_date" in line for line in exchanged_columns(found))


def test_position_partitions_grow_with_the_rows(spark, monkeypatch):
    lots = spark.createDataFrame([(p, "A", 1.0, 2.0) for p in range(100)], f"{P} long, ticker string, quantity double, current_price double")
    monkeypatch.setattr(risk, "LOTS", 5)
    assert risk.position_weights(lots).rdd.getNumPartitions() == 20


@pytest.mark.parametrize("job", ["portfolio_volatility", "portfolio_drawdowns", "monte_carlo_var", "portfolio_risk_summary", "portfolio_var"])
def test_portfolio_jobs_shuffle_by_portfolio_once(spark, data_dir, job):
    """Daily rows of portfolios would need a second shuffle, as large as holdings x dates."""
    found = getattr(markets, job)(spark, data_dir)
    assert sum(P in line for line in exchanged_columns(found)) == 1


@pytest.mark.parametrize("job", ["factor_stress", "one_factor_stress"])
def test_stress_tests_keep_the_partitions_of_positions(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(risk, "LOTS", 100)
    positions = spark.read.parquet(f"{data_dir}/positions.parquet").count()
    assert getattr(markets, job)(spark, data_dir).rdd.getNumPartitions() == -(-positions // 100) > 8
