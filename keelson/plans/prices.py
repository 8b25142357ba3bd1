"""The stored price table: loads that keep earlier days, batches that are
taken in whole or not at all, and columns added later.

Layout below ``table_dir``::

    prices/      the price table, see ``sources.keyed_table``
    reports/     the checks of each load
    quarantine/  rejected rows with their reason
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import relational as rel
from ..operators.corpus import first_by
from ..session import checkpoint_dir
from ..sources.keyed_table import KeyedTable
from ..sources.runs import append_run
from ..sources.tables import read_table
from .markets import BAR_COLUMNS, BAR_SCHEMA, bar_checks, clean_bars, tag_bar_load

BAR_KEYS = ("ticker", "trade_date")
#: Faults of a batch of bars; one of them rejects it.
BATCH_CHECKS = ("unknown_tickers", "null_closes", "high_below_low", "repeated_keys")


def price_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The table of clean bars: the latest delivery of each (ticker, trade_date) wins."""
    return KeyedTable(spark, f"{table_dir}/prices", BAR_SCHEMA, lambda rows: rel.latest_per_key(rows, BAR_KEYS, "loaded_at"))


def land_bars(spark: SparkSession, root: str, table_dir: str) -> int:
    """Load the landed bars into the price table.

    Writes the constraint report of the load, its rejected rows with their
    reason, and the clean rows as one change of the table. A stop leaves the
    table as it was, and a rerun gives the same table.
    """
    bars, instruments = read_table(spark, root, "bars", BAR_SCHEMA), read_table(spark, root, "instruments")
    append_run(bar_checks(bars, instruments), f"{table_dir}/reports", "load")
    append_run(tag_bar_load(bars, instruments).filter(F.col("reason").isNotNull()), f"{table_dir}/quarantine", "batch")
    return price_table(spark, table_dir).write(clean_bars(bars, instruments))


def checked_load(batch: DataFrame, instruments: DataFrame, table_dir: str) -> bool:
    """Take a whole batch of bars into the price table, or none of it: a
    batch that fails any check leaves the table as it is. The report is
    written either way. Returns whether it was accepted."""
    spark = batch.sparkSession
    number = append_run(bar_checks(batch, instruments), f"{table_dir}/reports", "load")
    accepted = all(r["ok"] for r in spark.read.parquet(f"{table_dir}/reports/load={number}").collect())
    if accepted:
        price_table(spark, table_dir).write(batch)
    return accepted


# ---------------------------------------------------------------- many batches at once

def batched(bars: DataFrame) -> DataFrame:
    """Distinct bars with the day on which their vendor delivered them."""
    return bars.select(*BAR_COLUMNS, F.to_date("loaded_at").alias("load_date")).distinct()


def judge_batches(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rows and faults of each batch of ``batched`` bars, and whether it is
    accepted. Rows are first counted for each key, so that a batch with a
    large share of all rows is spread over many tasks."""
    known = instruments.select("ticker").distinct().withColumn("_known", F.lit(True))
    per_key = bars.join(known, "ticker", "left").groupBy("vendor", "load_date", *BAR_KEYS).agg(
        F.count("*").alias("rows"), F.count_if(F.col("_known").isNull()).alias("unknown"),
        F.count_if(F.col("close").isNull()).alias("no_close"), F.count_if(F.col("high") < F.col("low")).alias("crossed"))
    report = per_key.groupBy("vendor", "load_date").agg(
        F.sum("rows").alias("n_rows"), F.sum("unknown").alias("unknown_tickers"), F.sum("no_close").alias("null_closes"),
        F.sum("crossed").alias("high_below_low"), F.count_if(F.col("rows") > 1).alias("repeated_keys"))
    return report.withColumn("accepted", sum((F.col(c) for c in BATCH_CHECKS), F.lit(0)) == 0)


def checked_price_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The price table of whole batches: the latest delivery wins, and of equally late ones the vendor first in text order."""
    newest = [-F.unix_micros("loaded_at"), F.col("vendor")]
    return KeyedTable(spark, f"{table_dir}/prices", BAR_SCHEMA, lambda rows: first_by(rows, BAR_KEYS, newest))


def load_batches(bars: DataFrame, instruments: DataFrame, table_dir: str) -> DataFrame:
    """Judge all batches of ``bars`` in one job, take the good ones into the
    price table as one change and keep the rows of the others apart, with the
    faults of their batch. Returns the report. Loading a batch again changes
    nothing in the table."""
    spark = bars.sparkSession
    rows = batched(bars)
    number = append_run(judge_batches(rows, instruments), f"{table_dir}/reports", "load")
    report = spark.read.parquet(f"{table_dir}/reports/load={number}")
    of_batch = lambda judged: [rows[c].eqNullSafe(judged[c]) for c in ("vendor", "load_date")]
    bad = report.filter(~F.col("accepted"))
    faults = bad.select("vendor", "load_date", F.struct(*BATCH_CHECKS).alias("faults"))
    append_run(rows.join(faults, of_batch(faults)).select(*[rows[c] for c in rows.columns], "faults"), f"{table_dir}/quarantine", "load")
    good = report.filter("accepted").select("vendor", "load_date")
    checked_price_table(spark, table_dir).write(rows.join(good, of_batch(good), "left_semi"))
    return report


def live_rows(report: DataFrame, prices: DataFrame) -> DataFrame:
    """``report`` with the rows of the price table that come from each batch."""
    live = prices.groupBy(F.col("vendor").alias("_vendor"), F.to_date("loaded_at").alias("_date")).agg(F.count("*").alias("live_rows"))
    same = report["vendor"].eqNullSafe(live["_vendor"]) & report["load_date"].eqNullSafe(live["_date"])
    found = report.join(live, same, "left").drop("_vendor", "_date")
    return found.withColumn("live_rows", F.when(F.col("accepted"), F.coalesce("live_rows", F.lit(0))).otherwise(0).cast("long"))


def checked_bar_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load all bars batch by batch, a batch being what a vendor delivered on
    one day, and report each batch's faults and the prices that it set."""
    table_dir = f"{checkpoint_dir(spark)}/checked-bars-{uuid.uuid4().hex}"
    report = load_batches(read_table(spark, root, "bars", BAR_SCHEMA), read_table(spark, root, "instruments"), table_dir)
    return live_rows(report, checked_price_table(spark, table_dir).read()).select(
        "vendor", "load_date", "n_rows", *BATCH_CHECKS, "accepted", "live_rows")


# ---------------------------------------------------------------- an added column

ADJUSTED = "adj_close"


def add_adjusted_close(spark: SparkSession, table_dir: str) -> bool:
    """Give the price table a column for adjusted closes, null on every
    stored row, without rewriting any. Returns False where it exists."""
    return price_table(spark, table_dir).add_column(ADJUSTED, "double")


def load_adjusted_bars(bars: DataFrame, instruments: DataFrame, adjusted: DataFrame, table_dir: str) -> int:
    """Load clean bars with their adjusted closes, given as (ticker, trade_date, adj_close)."""
    prices = clean_bars(bars, instruments).join(adjusted.select(*BAR_KEYS, ADJUSTED), list(BAR_KEYS), "left")
    return price_table(bars.sparkSession, table_dir).write(prices)
