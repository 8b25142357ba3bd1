import datetime as dt

from keelson.plans import markets
from keelson.sources.runs import append_run, read_runs, runs


def test_runs_get_rising_numbers_and_leave_earlier_ones_alone(spark, tmp_path):
    log = f"{tmp_path}/log"
    assert runs(spark, log, "run_id") == []
    assert append_run(spark.createDataFrame([(1, "a")], "x int, y string"), log) == 1
    before = sorted(p.read_bytes() for p in (tmp_path / "log" / "run_id=1").glob("*.parquet"))
    (tmp_path / "log" / "run_id=5").mkdir()  # what a stopped job leaves
    assert append_run(spark.createDataFrame([(2, "b"), (3, None)], "x int, y string"), log) == 6
    assert runs(spark, log, "run_id") == [1, 6]
    assert sorted(map(tuple, read_runs(spark, log).collect())) == [(1, "a", 1), (2, "b", 6), (3, None, 6)]
    assert before == sorted(p.read_bytes() for p in (tmp_path / "log" / "run_id=1").glob("*.parquet"))


def test_backtests_and_stress_tests_are_logged(spark, data_dir, tmp_path):
    day = dt.date(2025, 12, 30)
    assert [markets.append_backtest_run(spark, data_dir, f"{tmp_path}/backtests", day, window) for window in (60, 30)] == [1, 2]
    log = read_runs(spark, f"{tmp_path}/backtests").orderBy("run_id").collect()
    assert ['"window":60' in log[0].params, '"window":30' in log[1].params] == [True, True] and log[0].run_date == day
    assert markets.append_stress_run(spark, data_dir, f"{tmp_path}/stress", day) == 1
    rows = read_runs(spark, f"{tmp_path}/stress")
    assert rows.count() == markets.factor_stress(spark, data_dir).count()
    assert '"market":-0.2' in rows.filter("scenario = 'market_crash'").first().params
