"""Jobs over position snapshots and past reviews: how portfolios moved, what
they earned, how vulnerable they were, and whether reviews foretold prices."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import guarded_corr
from ..operators import annotations as ann
from ..operators import risk, snapshots
from ..session import checkpoint_dir
from ..sources.runs import append_run, read_runs, runs
from ..sources.tables import Tables
from .markets import FACTOR_SCENARIOS, closes, exposures, ticker_returns, weights


def all_positions(t: Tables) -> DataFrame:
    return t.positions.unionByName(t.past_positions)


def portfolio_sector_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change of each portfolio's sector weights from one snapshot to the next."""
    return snapshots.sector_drift(all_positions(Tables(spark, root)))


def portfolio_profit(spark: SparkSession, root: str) -> DataFrame:
    """Unrealised profit of each portfolio, with the holding that gained least."""
    return snapshots.unrealised_profit(Tables(spark, root).positions)


def append_stress_history(positions: DataFrame, instruments: DataFrame, log_dir: str) -> int:
    """Append one stress run for each snapshot date and scenario to the log in
    ``log_dir``, numbered on from its last run. Returns the number of the batch."""
    spark = positions.sparkSession
    shocks: dict[str, dict[str, float]] = {}
    for scenario, factor, size in FACTOR_SCENARIOS:
        shocks.setdefault(scenario, {})[factor] = size
    found = snapshots.stress_runs(positions, exposures(instruments), list(shocks.items()))
    last = (read_runs(spark, log_dir, "batch").agg(F.max("run_id")).first()[0] or 0) if runs(spark, log_dir, "batch") else 0
    # One row for each run, so that numbering them in one task is cheap.
    number = F.row_number().over(Window.orderBy("run_date", "position")).cast("long") + last
    return append_run(found.withColumn("run_id", number).drop("position"), log_dir, "batch")


def stress_run_history(spark: SparkSession, root: str) -> DataFrame:
    """The same stress scenarios on the holdings of every snapshot date, read back from the log of runs."""
    t = Tables(spark, root)
    log_dir = f"{checkpoint_dir(spark)}/stress-runs-{uuid.uuid4().hex}"
    append_stress_history(all_positions(t), t.instruments, log_dir)
    return read_runs(spark, log_dir, "batch").select("run_id", "run_date", "scenario", "params", "port_pnl", "worst_ticker", "worst_pnl")


def track_record(reviews: DataFrame, prices: DataFrame, days: int = 7) -> DataFrame:
    """Scores of reviews against the return over the ``days`` after them, per
    model and persona. Reviews without a valid score, or without a close on
    both days, are left out, as are those with a close of 0 to start from."""
    scored = ann.review_scores(reviews).filter(F.col("score").isNotNull() & ~F.col("flagged"))
    start = prices.select("ticker", F.col("trade_date").alias("review_date"), F.col("close").alias("start"))
    end = prices.select("ticker", F.date_sub("trade_date", days).alias("review_date"), F.col("close").alias("end"))
    rows = scored.join(start.join(end, ["ticker", "review_date"]), ["ticker", "review_date"]).filter("start != 0")
    rows = rows.select("model", F.lower(F.trim("persona")).alias("persona"), F.col("score").cast("double").alias("score"),
                       (F.col("end") / F.col("start") - 1).alias("ret"))
    return rows.groupBy("model", "persona").agg(F.count("*").alias("n_reviews"), F.avg("score").alias("mean_score"), F.avg("ret").alias("mean_return"),
                                                F.when(F.count("*") >= 3, guarded_corr("score", "ret")).alias("r"))


def review_track_record(spark: SparkSession, root: str) -> DataFrame:
    """Whether the scores of reviews foretold the following week's return."""
    t = Tables(spark, root)
    return track_record(t.reviews, closes(t))


def crisis_replay(spark: SparkSession, root: str) -> DataFrame:
    """What the market's worst fall on record would do to every portfolio as it is held today."""
    checkpoint_dir(spark)
    t = Tables(spark, root)
    rets = ticker_returns(t).select("ticker", "trade_date", "close", "ret").checkpoint()
    return risk.crisis_replay(weights(t), rets, risk.market_crisis(rets).checkpoint())
