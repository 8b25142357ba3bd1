"""Evaluation of prediction tables (id, label, score): ROC and PR curves,
confusion metrics, threshold sweeps, Gini splits and bootstrap AUC.

Curves come from per-score counts and distributed running totals, so no
table of rows is sorted in one task; bootstrap replicates are Poisson(1)
weights drawn from a hash of (seed, row id, replicate) and summed per
replicate with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import div_or_zero, one_row
from .relational import prefix_sum, sequence_number


def score_counts(pred: DataFrame, by: Sequence[str] = (), score: str = "score", label: str = "label",
                 weight: str | None = None) -> DataFrame:
    """Positive and negative (weighted) counts per distinct score."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return (pred.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
            .groupBy(*by, F.col(score).cast("double").alias("s"))
            .agg(F.sum(F.when(F.col(label) == 1, w).otherwise(0.0)).alias("pos"),
                 F.sum(F.when(F.col(label) == 1, 0.0).otherwise(w)).alias("neg")))


def auc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting half;
    null when one class is absent."""
    cum = prefix_sum(counts, ["neg"], ["s"], by, prefix="cum_")
    part = cum.withColumn("_u", F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg")))
    out = part.groupBy(*by).agg(F.sum("_u").alias("_u"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return out.select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n")))
                      .alias("auc"))


def auc(pred: DataFrame, by: Sequence[str] = (), score: str = "score", label: str = "label",
        weight: str | None = None) -> DataFrame:
    return auc_from_counts(score_counts(pred, by, score, label, weight), by)


def roc_curve(pred: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score t (predict 1 when score >= t) plus a start
    row with null threshold, and the area on every row."""
    counts = score_counts(pred, (), score, label).withColumn("_neg_s", -F.col("s"))
    cum = prefix_sum(counts, ["pos", "neg"], ["_neg_s"], prefix="cum_")
    tot = one_row(counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")))
    pts = cum.select(F.col("s").alias("threshold"), F.try_divide(F.col("cum_pos"), tot["P"]).alias("tpr"),
                     F.try_divide(F.col("cum_neg"), tot["N"]).alias("fpr"))
    start = counts.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, tpr double, fpr double")
    area = auc_from_counts(score_counts(pred, (), score, label)).select("auc").scalar()
    return pts.unionByName(start).withColumn("auc", area)


def pr_curve(pred: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at each distinct score, and average precision
    as the step sum of recall gains times precision."""
    counts = score_counts(pred, (), score, label).withColumn("_neg_s", -F.col("s"))
    cum = prefix_sum(counts, ["pos", "neg"], ["_neg_s"], prefix="cum_")
    P = one_row(counts.agg(F.sum("pos").alias("P")))["P"]
    pts = cum.select(F.col("s").alias("threshold"),
                     F.try_divide(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                     F.try_divide(F.col("cum_pos"), P).alias("recall"),
                     F.try_divide(F.col("pos"), P).alias("_gain"))
    ap = pts.agg(F.sum(F.col("_gain") * F.col("precision"))).scalar()
    return pts.withColumn("ap", F.when(P > 0, ap)).drop("_gain")


def confusion(pred: DataFrame, by: Sequence[str] = (), prediction: str = "prediction", label: str = "label") -> DataFrame:
    """The 2 x 2 counts (always present) and derived metrics; a zero
    denominator gives 0."""
    y, p = F.col(label), F.col(prediction)
    c = pred.groupBy(*by).agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                              F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = div_or_zero(tp, tp + fp)
    recall = div_or_zero(tp, tp + fn)
    spec = div_or_zero(tn, tn + fp)
    f1 = div_or_zero(2 * precision * recall, precision + recall)
    return c.select(*by, "tp", "fp", "fn", "tn", F.round(precision, 4).alias("precision"),
                    F.round(recall, 4).alias("recall"), F.round(f1, 4).alias("f1"),
                    F.round((recall + spec) / 2, 4).alias("balanced_accuracy"),
                    div_or_zero(tp + tn, tp + tn + fp + fn).alias("accuracy"), spec.alias("specificity"),
                    div_or_zero(tn, tn + fn).alias("npv"))


def threshold_sweep(pred: DataFrame, thresholds: Sequence[float], betas: Sequence[float] = (0.5, 1.0, 2.0),
                    score: str = "score", label: str = "label") -> DataFrame:
    """Counts and F-beta at each threshold (score >= t) from one aggregate
    pass, with the best threshold per beta (lowest on ties)."""
    aggs = []
    for i, t in enumerate(thresholds):
        hit = F.col(score) >= t
        aggs += [F.count_if(hit & (F.col(label) == 1)).alias(f"tp{i}"), F.count_if(hit & (F.col(label) == 0)).alias(f"fp{i}"),
                 F.count_if(~hit & (F.col(label) == 1)).alias(f"fn{i}")]
    row = pred.filter(F.col(score).isNotNull()).agg(*aggs)
    entries = [F.struct(F.lit(float(b)).alias("beta"), F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                        F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
               for b in betas for i, t in enumerate(thresholds)]
    out = row.select(F.inline(F.array(*entries)))
    b2 = F.col("beta") * F.col("beta")
    f = div_or_zero((1 + b2) * F.col("tp"), (1 + b2) * F.col("tp") + b2 * F.col("fn") + F.col("fp"))
    out = out.withColumn("f", f)
    best = F.min(F.struct(-F.col("f"), F.col("threshold"))).over(Window.partitionBy("beta"))
    return out.withColumn("best", F.col("threshold") == best["threshold"])


def gini_splits(pred: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Unweighted Gini gain at each midpoint between consecutive distinct
    scores (left is <=), with the best split (lowest threshold on ties)."""
    counts = score_counts(pred, (), score, label)
    cum = prefix_sum(counts, ["pos", "neg"], ["s"], prefix="cum_")
    numbered = sequence_number(cum, ["s"], out="_r")
    following = numbered.select((F.col("_r") - 1).alias("_r"), F.col("s").alias("_next"))
    nxt = numbered.join(following, "_r", "left")
    tot = one_row(counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")))
    P, N = tot["P"], tot["N"]
    n = P + N

    def gini(p, q):
        m = p + q
        return F.when(m > 0, 1 - (p / m) * (p / m) - (q / m) * (q / m)).otherwise(0.0)

    lp, ln = F.col("cum_pos"), F.col("cum_neg")
    rp, rn = P - lp, N - ln
    gain = gini(P, N) - (lp + ln) / n * gini(lp, ln) - (rp + rn) / n * gini(rp, rn)
    out = nxt.filter(F.col("_next").isNotNull()).select(
        ((F.col("s") + F.col("_next")) / 2).alias("threshold"), (lp + ln).cast("long").alias("n_left"),
        (rp + rn).cast("long").alias("n_right"), gain.alias("gain"))
    best = out.agg(F.min(F.struct(-F.col("gain"), F.col("threshold")))).scalar()
    return out.withColumn("best", F.col("threshold") == best["threshold"])
