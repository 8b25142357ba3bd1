import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.operators import annotations as ann
from keelson.operators import relational as rel
from keelson.operators import risk
from keelson.operators import timeseries as ts
from keelson.plans import markets

D = dt.date


def test_weights_and_concentration(spark):
    rows = [(1, "A", "a", 10, 0.0, 950.0, "tech", D(2025, 1, 1)),
            (1, "B", "b", 15, 0.0, 140.0, "tech", D(2025, 1, 1)),
            (1, "C", "c", 20, 0.0, 110.0, "bank", D(2025, 1, 1)),
            (1, "D", "d", 5, 0.0, 190.0, "food", D(2025, 1, 1)),
            (1, "E", "e", 5, 0.0, 420.0, "auto", D(2025, 1, 1)),
            (1, "E", "e", 5, 0.0, 420.0, "auto", D(2025, 1, 1)),   # exact repeat counts once
            (1, "F", "f", 0, 0.0, 10.0, "auto", D(2025, 1, 1)),    # zero quantity left out
            (1, "G", "g", 3, 0.0, None, "auto", D(2025, 1, 1))]    # no price left out
    pos = spark.createDataFrame(rows, "portfolio_id long, ticker string, name string, quantity long, "
                                      "avg_price double, current_price double, sector string, as_of date")
    w = {r.ticker: r for r in risk.position_weights(pos).collect()}
    assert set(w) == {"A", "B", "C", "D", "E"}
    assert sum(r.value for r in w.values()) == pytest.approx(16850.0)
    assert sum(r.weight for r in w.values()) == pytest.approx(1.0)
    conc = risk.sector_concentration(pos).collect()
    assert len(conc) == 4
    assert conc[0].hhi == pytest.approx(0.5098, abs=1e-3)
    assert {r.band for r in conc} == {"high"}
    tech = [r for r in conc if r.sector == "tech"][0]
    assert tech.sector_weight == pytest.approx(11600 / 16850)


def test_moving_average_waits_for_full_window(spark):
    df = spark.createDataFrame([("X", D(2025, 1, i), float(10 * i)) for i in range(1, 8)],
                               "ticker string, trade_date date, close double")
    out = ts.moving_average(df, windows=(3,)).orderBy("trade_date").collect()
    assert [r.ma3 for r in out] == [None, None, 20.0, 30.0, 40.0, 50.0, 60.0]


def test_review_score_parsing(spark):
    texts = ["Good.\nSCORE: 72", "SCORE: 75/100", "**SCORE**: 64.5", "SCORE: n/a", "no marker 55",
             "SCORE: 10\nmore\nSCORE: 20", "score: 30", None]
    df = spark.createDataFrame([(t,) for t in texts], "response string")
    got = [r.s for r in df.select(ann.review_score("response").alias("s")).collect()]
    assert got == [72, 751, 645, None, None, 20, None, None]


def test_latest_per_key_takes_largest_on_ties(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    df = spark.createDataFrame([("A", 1, None, 5.0, t1), ("A", 1, 2.0, None, t2), ("A", 1, 3.0, None, t2)],
                               "k string, d int, a double, b double, ts timestamp")
    row = rel.latest_per_key(df, ["k", "d"], "ts").collect()[0]
    assert (row.a, row.b, row.ts) == (3.0, None, t2)


def test_drawdown_dates(spark):
    navs = [1.0, 1.2, 0.9, 1.1, 1.3, 1.0]
    df = spark.createDataFrame([(7, D(2025, 1, i + 1), v) for i, v in enumerate(navs)],
                               "portfolio_id long, trade_date date, nav double")
    r = risk.max_drawdown(risk.drawdown(df)).collect()[0]
    assert r.max_drawdown == pytest.approx(0.9 / 1.2 - 1)
    assert r.trough_date == D(2025, 1, 3) and r.peak_date == D(2025, 1, 2)
    assert r.recovery_date == D(2025, 1, 5)


def test_sequence_number_is_global(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(5)
    out = rel.sequence_number(df, ["k"], out="n").collect()
    assert sorted((r.k, r.n) for r in out) == [(k, k + 1) for k in range(500)]


def test_var_table_matches_numpy(spark):
    import numpy as np
    vals = [0.01, -0.02, 0.03, -0.05, 0.0, 0.02, -0.01, 0.04]
    df = spark.createDataFrame([(1, D(2025, 1, i + 1), v) for i, v in enumerate(vals)],
                               "portfolio_id long, trade_date date, ret double")
    r = {x.level: x for x in risk.var_table(df).collect()}
    q = np.percentile(vals, 5)
    assert r[0.95].hist_var == pytest.approx(q)
    assert r[0.95].cvar == pytest.approx(np.mean([v for v in vals if v <= q]))
    assert r[0.95].n == 8


def test_flagship_runs_on_small_tables(spark, data_dir):
    out = markets.portfolio_risk_summary(spark, data_dir)
    rows = out.collect()
    assert rows and all(r.max_drawdown <= 0 for r in rows)
    assert out.columns == ["portfolio_id", "holdings", "n_returns", "max_drawdown", "var95", "cvar95"]


def test_odd_tables_load(spark, odd_dir):
    report = {r.check: r.violations for r in markets.bar_load_check(spark, odd_dir).collect()}
    assert set(report) == {"unknown_ticker", "null_close", "high_below_low", "duplicate_key"}
    clean = markets.load_daily_bars(spark, odd_dir)
    assert clean.groupBy("ticker", "trade_date").count().filter("count > 1").count() == 0


def _duckdb_rows(root, tables, sql):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for table in tables:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con.execute(sql).fetchall()


def _same_rows(got, want, keys):
    """Row sets equal: key columns exactly, numbers to a relative 1e-9."""
    def key(r):
        return tuple("" if r[i] is None else str(r[i]) for i in keys)
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(b, float) or isinstance(a, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12)
            else:
                assert a == b


@pytest.mark.parametrize("which", ["sample", "odd"])
@pytest.mark.parametrize("job,sql,tables,keys", [
    ("position_weights", markets.POSITION_WEIGHTS_SQL, ["positions"], (0, 1)),
    ("sector_concentration", markets.SECTOR_CONCENTRATION_SQL, ["positions"], (0, 1)),
    ("holding_frequencies", markets.HOLDING_FREQUENCIES_SQL, ["positions"], (0, 1)),
    ("daily_returns", markets.DAILY_RETURNS_SQL, ["bars", "instruments"], (0, 1)),
    ("moving_averages", markets.MOVING_AVERAGES_SQL, ["bars", "instruments"], (0, 1)),
    ("rebased_prices", markets.REBASED_PRICES_SQL, ["bars", "instruments"], (0, 1)),
    ("weekly_return", markets.WEEKLY_RETURN_SQL, ["bars", "instruments"], (0, 1)),
    ("sector_price_summary", markets.SECTOR_PRICE_SUMMARY_SQL, ["bars", "instruments"], (0, 1, 2)),
    ("price_snapshot", markets.PRICE_SNAPSHOT_SQL, ["bars", "instruments"], (0,)),
    ("bollinger_bands", markets.BOLLINGER_BANDS_SQL, ["bars", "instruments"], (0, 1)),
    ("rsi_14", markets.RSI_14_SQL, ["bars", "instruments"], (0, 1)),
    ("ma_cross_signals", markets.MA_CROSS_SIGNALS_SQL, ["bars", "instruments"], (0, 1)),
    ("close_matrix", markets.CLOSE_MATRIX_SQL, ["bars", "instruments"], (0,)),
])
def test_jobs_match_sql(spark, data_dir, odd_dir, which, job, sql, tables, keys):
    root = data_dir if which == "sample" else odd_dir
    got = [tuple(r) for r in getattr(markets, job)(spark, root).collect()]
    want = _duckdb_rows(root, tables, sql)
    _same_rows(got, want, keys)
