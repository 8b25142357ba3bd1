import datetime as dt
from collections import defaultdict

import pytest

from keelson.plans import prices
from keelson.plans.markets import BAR_SCHEMA, clean_bars, load_daily_bars
from keelson.sources.runs import read_runs, runs
from keelson.sources.tables import read_table
from keelson.streaming.bars import quarantine

DAY, LOADED = dt.date(2025, 1, 2), dt.datetime(2025, 1, 3)


def bar(ticker, close=9.5, day=DAY, vendor="v", loaded=LOADED, high=10.0):
    return (ticker, day, 9.0, high, 8.0, close, 100, vendor, loaded)


def table(spark, *rows):
    return spark.createDataFrame(list(rows), BAR_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def instruments(spark):
    return spark.createDataFrame([("A",), ("B",)], "ticker string")


def test_a_bad_row_keeps_the_old_price_table(spark, instruments, tmp_path):
    folder = str(tmp_path)
    assert prices.checked_load(table(spark, bar("A"), bar("B")), instruments, folder)
    for bad in (bar("A", high=7.0), bar("C"), bar("B")):
        assert not prices.checked_load(table(spark, bar("B"), bad), instruments, folder)
    later = dt.date(2025, 1, 3)
    assert prices.checked_load(table(spark, bar("A", day=later)), instruments, folder)
    stored = prices.price_table(spark, folder).read()
    assert sorted((r.ticker, r.trade_date) for r in stored.collect()) == [("A", DAY), ("A", later), ("B", DAY)]
    assert runs(spark, f"{folder}/reports", "load") == [1, 2, 3, 4, 5]


def test_landing_writes_report_rejects_and_prices(spark, data_dir, tmp_path):
    assert [prices.land_bars(spark, data_dir, str(tmp_path)) for _ in range(2)] == [1, 2]
    stored = prices.price_table(spark, str(tmp_path)).read()
    clean = load_daily_bars(spark, data_dir)
    assert stored.exceptAll(clean).count() == clean.exceptAll(stored).count() == 0
    assert quarantine(spark, str(tmp_path)).filter("reason is null").count() == 0
    assert read_runs(spark, f"{tmp_path}/reports", "load").count() == 8


def test_batches_are_taken_in_whole_or_not_at_all(spark, instruments, tmp_path):
    second = dt.datetime(2025, 1, 4)
    good = [bar("A"), bar("A"), bar("B", vendor="w")]  # an exact repeat counts once
    bad = [bar("B", 1.0, loaded=second), bar("C", loaded=second), bar("A", None, loaded=second)]
    tie = [bar("B", 5.0, vendor="x", loaded=LOADED)]
    folder = str(tmp_path)
    for _ in range(2):
        report = prices.load_batches(table(spark, *good, *bad, *tie), instruments, folder)
    stored = prices.checked_price_table(spark, folder).read()
    assert sorted((r.ticker, r.close, r.vendor) for r in stored.collect()) == [("A", 9.5, "v"), ("B", 9.5, "w")]
    found = {(r.vendor, r.load_date.day): tuple(r)[2:] for r in prices.live_rows(report, stored).collect()}
    assert found == {("v", 3): (1, 0, 0, 0, 0, True, 1), ("w", 3): (1, 0, 0, 0, 0, True, 1), ("x", 3): (1, 0, 0, 0, 0, True, 0),
                     ("v", 4): (3, 1, 1, 0, 0, False, 0)}
    kept = read_runs(spark, f"{folder}/quarantine", "load").filter("load = 1").collect()
    assert sorted(r.ticker for r in kept) == ["A", "B", "C"] and {r.faults.unknown_tickers for r in kept} == {1}
    prices.load_batches(table(spark, bar("A", 7.0, loaded=dt.datetime(2025, 1, 9))), instruments, folder)
    assert sorted(r.close for r in prices.checked_price_table(spark, folder).read().collect()) == [7.0, 9.5]


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_batches_equal_a_plain_loop(spark, request, which):
    root = request.getfixturevalue(which)
    known = {r.ticker for r in read_table(spark, root, "instruments").collect()}
    batches = defaultdict(set)
    for r in read_table(spark, root, "bars", BAR_SCHEMA).collect():
        batches[r.vendor, r.loaded_at and r.loaded_at.date()].add(tuple(r))
    live, expected = {}, {}
    for batch, rows in batches.items():
        keys = [r[:2] for r in rows]
        faults = (sum(r[0] not in known for r in rows), sum(r[5] is None for r in rows), sum(None not in r[3:5] and r[3] < r[4] for r in rows),
                  sum(keys.count(k) > 1 for k in set(keys)))
        expected[batch] = (len(rows), *faults, not any(faults))
        for r in rows if not any(faults) else ():
            old = live.get(r[:2])
            if old is None or (-r[8].timestamp(), r[7]) < (-old[8].timestamp(), old[7]):
                live[r[:2]] = r
    counts = defaultdict(int)
    for r in live.values():
        counts[r[7], r[8].date()] += 1
    found = {tuple(r)[:2]: tuple(r)[2:] for r in prices.checked_bar_batches(spark, root).collect()}
    assert found == {b: (*x, counts[b]) for b, x in expected.items()}


def test_an_added_column_leaves_old_files_alone(spark, instruments, tmp_path):
    folder, later = str(tmp_path), dt.datetime(2025, 2, 1)
    stored = prices.price_table(spark, folder)
    stored.write(clean_bars(table(spark, bar("A"), bar("B")), instruments))
    before = {p: p.read_bytes() for p in tmp_path.rglob("*.parquet")}
    assert [prices.add_adjusted_close(spark, folder) for _ in range(2)] == [True, False]
    assert {r.adj_close for r in stored.read().collect()} == {None}
    bars = table(spark, bar("B", 4.0, loaded=later))
    adjusted = spark.createDataFrame([("B", DAY, 2.0)], "ticker string, trade_date date, adj_close double")
    prices.load_adjusted_bars(bars, instruments, adjusted, folder)
    assert not prices.add_adjusted_close(spark, folder)
    assert sorted((r.ticker, r.close, r.adj_close) for r in stored.read().collect()) == [("A", 9.5, None), ("B", 4.0, 2.0)]
    assert all(p.read_bytes() == data for p, data in before.items())
    state = rows_of(stored.read())
    assert stored.compact(most=1) and stored.changes() == [] and rows_of(stored.read()) == state
    assert not stored.compact(most=1)
    stored.write(table(spark, bar("A", 1.0, loaded=dt.datetime(2024, 1, 1))))  # an older delivery changes nothing
    assert rows_of(stored.read()) == state
