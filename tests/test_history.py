"""Snapshots, profit, stress runs and track records on cases worked by hand; all holdings and reviews are made up for the test."""

import datetime as dt
import json

import pytest

from keelson.operators import risk, snapshots
from keelson.plans import history

D = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 9, 1)]


def positions(spark, *rows):
    """Rows of (portfolio, ticker, quantity, purchase price, price, sector, date)."""
    return spark.createDataFrame(rows, "portfolio_id long, ticker string, quantity long, avg_price double, current_price double, sector string, as_of date")


def test_drift_compares_with_the_latest_valued_snapshot(spark):
    held = positions(spark, (1, "a", 3, 1.0, 10.0, "tech", D[0]), (1, "a", 3, 1.0, 10.0, "tech", D[0]), (1, "b", 1, 1.0, 10.0, None, D[0]),
                     (1, "a", 5, 1.0, 0.0, "tech", D[1]), (1, "a", 1, 1.0, 10.0, "tech", D[2]), (1, "c", 1, 1.0, 10.0, "food", D[2]),
                     (1, "d", None, 1.0, 10.0, "food", D[2]), (2, "a", 1, 1.0, 1.0, "tech", D[0]))
    found = {r.sector: r for r in snapshots.sector_drift(held).collect()}
    assert {s: (r.prior_weight, r.weight, r.change) for s, r in found.items()} == {"tech": (0.75, 0.5, -0.25), "unknown": (0.25, 0.0, -0.25), "food": (0.0, 0.5, 0.5)}
    assert all((r.portfolio_id, r.as_of, r.prior_as_of, r.prior_hhi, r.hhi) == (1, D[2], D[0], 0.625, 0.5) for r in found.values())


def test_profit_and_the_weakest_holding(spark):
    held = positions(spark, (1, "b", 10, 800.0, 950.0, "x", D[0]), (1, "a", 5, 170.0, 190.0, "x", D[0]), (1, "a", 5, 170.0, 190.0, "x", D[0]),
                     (1, "c", 5, None, 1.0, "x", D[0]), (2, "z", 1, 0.0, 5.0, "x", D[0]), (2, "y", 1, 0.0, 5.0, "x", D[0]))
    found = {r.portfolio_id: r for r in snapshots.unrealised_profit(held).collect()}
    assert (found[1].cost, found[1].value, found[1].profit, found[1].worst_ticker) == (8850.0, 10450.0, 1600.0, "a")
    assert found[1].profit_rate == pytest.approx(10450 / 8850 - 1)
    assert (found[2].profit, found[2].profit_rate, found[2].worst_ticker) == (10.0, None, "y")


def test_stress_log_grows_and_keeps_its_runs(spark, tmp_path):
    instruments = spark.createDataFrame([("a", [("market", 1.0), ("fx", 2.0)]), ("b", [("rate", 1.0)]), ("c", None)],
                                        "ticker string, exposures array<struct<factor: string, loading: double>>")
    held = positions(spark, (1, "a", 1, 1.0, 30.0, "x", D[1]), (2, "b", 1, 1.0, 10.0, "x", D[1]), (1, "c", 1, 1.0, 5.0, "x", D[0]),
                     (1, "new", 1, 1.0, 5.0, "x", D[0]), (1, "a", 1, 1.0, 0.0, "x", D[2]))
    log = f"{tmp_path}/log"
    read = lambda: sorted(history.read_runs(spark, log, "batch").collect(), key=lambda r: r.run_id)
    history.append_stress_history(held, instruments, log)
    first = read()
    assert [(r.run_id, r.run_date, r.scenario) for r in first] == [
        (i + 1, D[i // 3], s) for i, s in enumerate(["market_crash", "rate_shock", "fx_shock"] * 2)]
    assert [(r.port_pnl, r.worst_ticker, r.worst_pnl) for r in first] == [
        (0.0, "c", 0.0)] * 3 + [(-0.225, "a", -0.3), (-0.0625, "b", -0.1), (-0.2475, "a", -0.33)]
    assert json.loads(first[3].params) == {"market": -0.2, "rate": 0.0, "fx": -0.05}
    history.append_stress_history(held.where("ticker = 'c'"), instruments, log)
    assert read()[:6] == first and [r.run_id for r in read()[6:]] == [7, 8, 9]


def test_track_record_needs_both_closes(spark):
    day = lambda n: D[0] + dt.timedelta(n)
    prices = spark.createDataFrame([("a", day(n), float(100 + n * n)) for n in (0, 1, 2, 7, 8, 9)] + [("a", day(3), 1.0)], "ticker string, trade_date date, close double")
    answers = [(0, "SCORE: 10"), (1, "SCORE: 20"), (2, "SCORE: 90"), (2, "SCORE: 751"), (2, "none"), (3, "SCORE: 50")]
    reviews = spark.createDataFrame([(i, "a", day(n), "m", " Bold " if i else "bold", text, dt.datetime(2024, 1, 1)) for i, (n, text) in enumerate(answers)],
                                    "review_id long, ticker string, review_date date, model string, persona string, response string, created_at timestamp")
    r, = history.track_record(reviews, prices).collect()
    returns = [149 / 100 - 1, 164 / 101 - 1, 181 / 104 - 1]
    assert (r.persona, r.n_reviews, r.mean_score) == ("bold", 3, 40.0) and r.mean_return == pytest.approx(sum(returns) / 3)
    assert 0.8 < r.r < 1


def test_crisis_replay_takes_prices_of_the_deepest_fall(spark):
    day = lambda n: D[0] + dt.timedelta(n)
    prices = {"a": [100.0, 200.0, 100.0, 50.0, 300.0], "b": [10.0, 10.0, 9.0, None, 12.0], "new": [None, None, None, 7.0, 8.0], "zero": [0.0, 0.0, 5.0, 5.0, 5.0]}
    closes = spark.createDataFrame([(t, day(i), p) for t, own in prices.items() for i, p in enumerate(own) if p is not None], "ticker string, trade_date date, close double")
    returns = [(1, 0.5), (2, -0.3), (2, -0.1), (3, -0.5), (4, 2.0), (4, None)]
    crisis = risk.market_crisis(spark.createDataFrame([(day(d), r) for d, r in returns], "trade_date date, ret double"))
    row = crisis.first()
    assert (row.crisis_start, row.crisis_end, row.market_change) == (day(1), day(3), pytest.approx(0.8 * 0.5 - 1))
    weights = spark.createDataFrame([(1, "a", 0.5), (1, "b", 0.5), (2, "new", 0.25), (2, "zero", 0.75), (3, "b", 1.0)], "portfolio_id long, ticker string, weight double")
    found = {r.portfolio_id: (r.port_change, r.worst_ticker, r.worst_change) for r in risk.crisis_replay(weights, closes, crisis).collect()}
    assert found == {1: (-0.425, "a", -0.75), 2: (-0.6, "new", -0.6), 3: (-0.1, "b", -0.1)}
