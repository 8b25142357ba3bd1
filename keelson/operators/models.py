"""Leakage-safe modelling steps: stratified split and folds, train-only
labels and preprocessing, and MLlib classifiers.

Fitted statistics (medians, means, SDs, cutoffs) are computed on training
rows by Spark and returned as small dictionaries of numbers per feature;
rows never pass through the driver. Randomness comes from hashes of
(seed, id), so splits and folds do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .relational import sequence_number


def _hash_order(seed: int, key: str):
    return F.xxhash64(F.lit(seed), F.col(key))


def stratified_split(df: DataFrame, key: str, stratum: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """'train' or 'test' per row: ceil(share * n) test rows in total, each
    stratum within one row of its share, rows ranked by a hash of the key."""
    sizes = {r[stratum]: r["n"] for r in df.groupBy(stratum).agg(F.count("*").alias("n")).collect()}
    total = math.ceil(test_share * sum(sizes.values()) - 1e-9)
    quota = {s: math.floor(test_share * n) for s, n in sizes.items()}
    rest = total - sum(quota.values())
    for s in sorted(sizes, key=lambda s: (-(test_share * sizes[s] - quota[s]), str(s)))[:max(rest, 0)]:
        quota[s] += 1
    ranked = sequence_number(df.withColumn("_h", _hash_order(seed, key)), ["_h", key], out="_r", by=[stratum])
    q = F.create_map(*[x for s, k in quota.items() for x in (F.lit(s), F.lit(k))])
    return ranked.withColumn("split", F.when(F.col("_r") <= F.try_element_at(q, F.col(stratum)), "test")
                             .otherwise("train")).drop("_h", "_r")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 1..k per row: rows of each label ranked by a hash of the key and
    dealt round-robin, so fold sizes differ by at most one per label."""
    ranked = sequence_number(df.withColumn("_h", _hash_order(seed, key)), ["_h", key], out="_r", by=[label])
    return ranked.withColumn("fold", ((F.col("_r") - 1) % k + 1).cast("int")).drop("_h", "_r")


def quantile_cutoff(df: DataFrame, value: str, q: float) -> float | None:
    return df.agg(F.percentile(value, q)).first()[0]


@dataclass
class Preprocess:
    """Median imputation then standardisation (population SD), fitted on
    training rows."""
    features: tuple[str, ...]
    median: dict
    mean: dict
    sd: dict
    scale: bool = True

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], scale: bool = True) -> "Preprocess":
        feats = tuple(features)
        med = train.agg(*[F.percentile(F.col(f).cast("double"), 0.5).alias(f) for f in feats]).first().asDict()
        med = {f: (v if v is not None else 0.0) for f, v in med.items()}
        imputed = train.select(*[F.coalesce(F.col(f).cast("double"), F.lit(med[f])).alias(f) for f in feats])
        row = imputed.agg(*[F.avg(f).alias(f"m_{f}") for f in feats], *[F.stddev_pop(f).alias(f"s_{f}") for f in feats]).first()
        return cls(feats, med, {f: row[f"m_{f}"] for f in feats}, {f: row[f"s_{f}"] for f in feats}, scale)

    def imputed(self, f: str):
        return F.coalesce(F.col(f).cast("double"), F.lit(self.median[f]))

    def z(self, f: str):
        centred = self.imputed(f) - F.lit(self.mean[f])
        sd = self.sd[f]
        return centred / F.lit(sd) if (sd and sd > 0) else centred

    def transform(self, df: DataFrame) -> DataFrame:
        cols = {f: (self.z(f) if self.scale else self.imputed(f)) for f in self.features}
        return df.withColumns(cols)


def balanced_weights(train: DataFrame, label: str = "label") -> dict:
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    return {c: n / (len(counts) * k) for c, k in counts.items()}


def with_weights(df: DataFrame, weights: dict, label: str = "label") -> DataFrame:
    m = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(float(w)))])
    return df.withColumn("_w", F.coalesce(F.try_element_at(m, F.col(label)), F.lit(1.0)))


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep").transform(df)


def fit_logistic(train: DataFrame, features: Sequence[str], label: str = "label", C: float = 1.0):
    """L2 logistic regression minimising 0.5 |b|^2 + C sum w_i logloss_i with
    balanced class weights; MLlib's mean-loss objective matches it with
    regParam = 1 / (C * sum of weights)."""
    w = balanced_weights(train, label)
    data = with_weights(assemble(train, features), w, label)
    total = data.agg(F.sum("_w")).first()[0]
    lr = LogisticRegression(featuresCol="_x", labelCol=label, weightCol="_w", regParam=1.0 / (C * total),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)
    return lr.fit(data)


def fit_tree(train: DataFrame, features: Sequence[str], label: str = "label", depth: int = 3, min_leaf: int = 1,
             seed: int = 42):
    data = with_weights(assemble(train, features), balanced_weights(train, label), label)
    dt = DecisionTreeClassifier(featuresCol="_x", labelCol=label, weightCol="_w", impurity="gini",
                                maxDepth=min(depth, 30), minInstancesPerNode=min_leaf, maxBins=256, seed=seed)
    return dt.fit(data)


def fit_forest(train: DataFrame, features: Sequence[str], label: str = "label", trees: int = 300,
               depth: int | None = 5, seed: int = 42, subset: str = "sqrt", min_leaf: int = 1):
    data = with_weights(assemble(train, features), balanced_weights(train, label), label)
    rf = RandomForestClassifier(featuresCol="_x", labelCol=label, weightCol="_w", impurity="gini", numTrees=trees,
                                maxDepth=min(depth or 30, 30), featureSubsetStrategy=subset, maxBins=256,
                                minInstancesPerNode=min_leaf,
                                bootstrap=True, seed=seed, cacheNodeIds=True)
    return rf.fit(data)


def predict(model, df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """(keep..., score, prediction) with score = probability of class 1."""
    out = model.transform(assemble(df, features))
    return out.select(*keep, vector_to_array("probability")[1].alias("score"),
                      (vector_to_array("probability")[1] >= 0.5).cast("int").alias("prediction"))


def anova_f(df: DataFrame, features: Sequence[str], label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """One-way ANOVA F of each feature between the two label groups."""
    long = df.select(*by, label, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        [*by, label], list(features), "feature", "x")
    g = long.groupBy(*by, "feature", label).agg(F.count("x").alias("n"), F.avg("x").alias("m"),
                                                F.var_pop("x").alias("v"))
    tot = long.groupBy(*by, "feature").agg(F.count("x").alias("_tn"), F.avg("x").alias("_tm"))
    j = g.join(tot, [*by, "feature"])
    per = j.groupBy(*by, "feature").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("_tm")) * (F.col("m") - F.col("_tm"))).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"), F.first("_tn").alias("_tn"), F.count("*").alias("k"))
    msb = F.col("ssb") / (F.col("k") - 1)
    msw = F.col("ssw") / (F.col("_tn") - F.col("k"))
    return per.select(*by, "feature", F.when(msw > 0, msb / msw).alias("f_stat"))
