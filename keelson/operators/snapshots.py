"""Portfolios over several snapshots: shifts between sectors, unrealised
profit, and repeated stress runs.

Positions are (portfolio_id, ticker, quantity, avg_price, current_price,
sector, as_of). Exact repeated rows count once; rows without a positive
quantity or without a current price are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

P = "portfolio_id"


def usable_positions(positions: DataFrame) -> DataFrame:
    held = positions.filter((F.col("quantity") > 0) & F.col("current_price").isNotNull()).distinct()
    return held.withColumn("value", F.col("quantity") * F.col("current_price"))


def sector_drift(positions: DataFrame) -> DataFrame:
    """Sector weights of each snapshot beside those of the portfolio's latest
    earlier one, for every sector held in either, with both Herfindahl
    indices. Snapshots without a positive value are passed over, and a
    portfolio's first one has no rows. A null sector is 'unknown'."""
    sector = F.coalesce("sector", F.lit("unknown")).alias("sector")
    held = usable_positions(positions).groupBy(P, "as_of", sector).agg(F.sum("value").alias("value"))
    held = held.withColumn("total", F.sum("value").over(Window.partitionBy(P, "as_of"))).filter("total > 0")
    weight = F.col("value") / F.col("total")
    snapshots = held.groupBy(P, "as_of").agg(
        F.map_from_entries(F.collect_list(F.struct("sector", weight))).alias("weights"), F.sum(weight * weight).alias("hhi"))
    earlier = F.lag(F.struct("as_of", "weights", "hhi")).over(Window.partitionBy(P).orderBy("as_of"))
    pairs = snapshots.withColumn("prior", earlier).filter("prior is not null")
    rows = pairs.withColumn("sector", F.explode(F.array_union(F.map_keys("weights"), F.map_keys("prior.weights"))))
    now, then = (F.coalesce(F.try_element_at(F.col(c), F.col("sector")), F.lit(0.0)) for c in ("weights", "prior.weights"))
    return rows.select(P, "as_of", "sector", F.col("prior.as_of").alias("prior_as_of"), then.alias("prior_weight"), now.alias("weight"),
                       F.round(now - then, 6).alias("change"), F.col("prior.hhi").alias("prior_hhi"), "hhi")


def unrealised_profit(positions: DataFrame) -> DataFrame:
    """Cost, value and profit of each portfolio, and the holding that gained
    least (smallest ticker text on ties). Lots of a ticker add up; rows
    without a purchase price are left out."""
    lots = usable_positions(positions).filter("avg_price is not null")
    held = lots.groupBy(P, "ticker").agg(F.sum(F.col("quantity") * F.col("avg_price")).alias("cost"), F.sum("value").alias("value"))
    gain = F.round(F.col("value") - F.col("cost"), 2)
    found = held.groupBy(P).agg(F.sum("cost").alias("cost"), F.sum("value").alias("value"), F.min(F.struct(gain, "ticker"))["ticker"].alias("worst_ticker"))
    return found.select(P, "cost", "value", gain.alias("profit"), (F.try_divide("value", "cost") - 1).alias("profit_rate"), "worst_ticker")


def stress_runs(positions: DataFrame, exposures: DataFrame, scenarios: Sequence[tuple[str, dict[str, float]]]) -> DataFrame:
    """One run for each snapshot date and scenario, over all holdings of that
    date as one book.

    ``exposures`` is (ticker, factor, loading) and a scenario has a name and
    a shock for each factor; a ticker without exposures loses nothing.
    Returns run_date, position (the scenario's place), scenario, params (the
    shocks as JSON), port_pnl, worst_ticker and worst_pnl. Dates whose book
    has no positive value are skipped.
    """
    book = usable_positions(positions).groupBy("as_of", "ticker").agg(F.sum("value").alias("value"))
    book = book.withColumn("total", F.sum("value").over(Window.partitionBy("as_of"))).filter("total > 0")

    def loss(shocks: dict[str, float]):
        shock = F.lit(0.0)
        for factor, size in shocks.items():
            shock = F.when(F.col("factor") == factor, size).otherwise(shock)
        return F.coalesce(F.sum(F.col("loading") * shock), F.lit(0.0))

    losses = exposures.groupBy("ticker").agg(*[loss(shocks).alias(f"_{i}") for i, (_, shocks) in enumerate(scenarios)])
    runs = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("scenario"),
                              F.to_json(F.struct(*[F.lit(size).alias(factor) for factor, size in shocks.items()])).alias("params"),
                              F.coalesce(f"_{i}", F.lit(0.0)).alias("pnl")) for i, (name, shocks) in enumerate(scenarios)])
    rows = book.join(losses, "ticker", "left").select("as_of", "ticker", (F.col("value") / F.col("total")).alias("weight"), F.inline(runs))
    worst = F.min(F.struct("pnl", "ticker"))
    return rows.groupBy(F.col("as_of").alias("run_date"), "position", "scenario", "params").agg(
        F.round(F.sum(F.col("weight") * F.col("pnl")), 4).alias("port_pnl"), worst["ticker"].alias("worst_ticker"), F.round(worst["pnl"], 4).alias("worst_pnl"))
