"""What sets sources apart: their words, their tone in each language, and the event after which their tone changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bounded_broadcast, guarded_corr


def keyness(docs: DataFrame) -> DataFrame:
    """Log-likelihood of each word's use by one source against all others that write in the same language.

    ``docs`` has source, lang and text. Words are runs of letters in any
    case. Every source gets a row for every word of its language, negative
    where it uses the word less than the others do. A source that is alone in
    its language, or has no words in it, gets none.
    """
    words = docs.select("source", "lang", F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    counts = words.groupBy("source", "lang", F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    by_lang = Window.partitionBy("lang")
    sizes = (words.groupBy("source", "lang").agg(F.count("*").alias("size"))
             .withColumn("others", F.sum("size").over(by_lang) - F.col("size")).filter("others > 0"))
    # One row a word, with its count at each source that uses it: the list is no longer than that of the sources.
    used = counts.groupBy("lang", "word").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    grid = used.join(bounded_broadcast(sizes), "lang").withColumn("n", F.coalesce(F.try_element_at("by_source", "source"), F.lit(0)))
    grid = grid.withColumn("n_others", F.col("total") - F.col("n"))
    expected = F.col("total") / (F.col("size") + F.col("others"))
    part = lambda n, size: F.when(F.col(n) > 0, F.col(n) * F.ln(F.col(n) / (F.col(size) * expected))).otherwise(0.0)
    sign = F.when(F.col("n") / F.col("size") < F.col("n_others") / F.col("others"), -2.0).otherwise(2.0)
    score = F.round(sign * (part("n", "size") + part("n_others", "others")), 4)
    return grid.select("source", "lang", "word", "n", "n_others", F.when(score == 0, 0.0).otherwise(score).alias("keyness"))


def translation_gap(rates: DataFrame, translated: str = "en") -> DataFrame:
    """How the rates of a source's translated statements differ from those in its own language on the same events.

    ``rates`` has source, event_id, lang, measure and rate, one row for each
    document and measure. Only events that the source covers in both
    languages count, each once, however many documents it has.
    """
    events = (rates.filter(F.col("event_id") != "").groupBy("source", "event_id", "measure", "lang")
              .agg(F.round(F.avg("rate"), 6).alias("original")))
    other = events.filter(F.col("lang") == translated).drop("lang").withColumnRenamed("original", "translated")
    both = events.filter(F.col("lang") != translated).join(other, ["source", "event_id", "measure"])
    varies = (F.min("original") < F.max("original")) & (F.min("translated") < F.max("translated")) & (F.count("*") >= 3)
    return both.groupBy("source", "lang", "measure").agg(
        F.count("*").alias("n_events"), F.avg("translated").alias("mean_en"), F.avg("original").alias("mean_original"),
        F.round(F.avg(F.col("original") - F.col("translated")), 6).alias("gap"),
        F.when(varies, F.round(guarded_corr("original", "translated"), 6)).alias("r"))


def change_points(rates: DataFrame, calendar: DataFrame, side: int = 2) -> DataFrame:
    """The event from which on a source's rates differ most from those before, for each topic and measure.

    ``rates`` has source, event_id, measure and rate. A series holds the mean
    rate of each event in the order of the calendar. It is cut where the two
    sides' own means explain most of its variance, with at least ``side``
    events on each; of equal cuts the earliest counts. Shorter and constant
    series get no row.
    """
    events = calendar.dropDuplicates(["event_id"]).select("event_id", "topic", "event_date", "event_ord")
    points = (rates.groupBy("source", "event_id", "measure").agg(F.round(F.avg("rate"), 6).alias("point"))
              .filter(F.col("point").isNotNull()).join(bounded_broadcast(events), "event_id"))
    series = Window.partitionBy("source", "topic", "measure")
    ordered = series.orderBy("event_date", "event_ord", "event_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    points = points.withColumns({"n": F.count("*").over(series), "mean": F.avg("point").over(series), "k": F.row_number().over(ordered) - 1,
                                 "least": F.min("point").over(series), "most": F.max("point").over(series)})
    off = F.col("point") - F.col("mean")
    points = points.withColumns({"total": F.sum(off * off).over(series), "sum_before": F.sum(off).over(before)})
    cuts = points.filter((F.col("k") >= side) & (F.col("n") - F.col("k") >= side) & (F.col("least") < F.col("most")))
    # Deviations add up to 0, so those after the cut are the negative of those before it.
    apart = F.col("sum_before") * F.col("sum_before") * (1 / F.col("k") + 1 / (F.col("n") - F.col("k")))
    cuts = cuts.withColumn("explained", F.round(apart / F.col("total"), 6))
    best = cuts.groupBy("source", "topic", "measure").agg(F.max(F.struct(
        "explained", -F.col("k"), "n", "event_id", "event_date", (F.col("mean") + F.col("sum_before") / F.col("k")).alias("mean_before"),
        (F.col("mean") - F.col("sum_before") / (F.col("n") - F.col("k"))).alias("mean_after"))).alias("b"))
    return best.select("source", "topic", "measure", F.col("b.n").alias("n_events"), F.col("b.event_id").alias("change_event_id"),
                       F.col("b.event_date").alias("change_date"), "b.mean_before", "b.mean_after", "b.explained")
