"""Survey modelling jobs: split, labels, features, preprocessing, models,
cross-validation and evaluation, all leakage-safe (everything fitted is
fitted on training rows only, and inside folds where folds are used).

Jobs read ``survey_w5`` and ``survey_w6`` through the modelling frame.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import reduce

from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import guarded_corr
from ..operators import evaluation as ev
from ..operators import importance as imp
from ..operators import models as ml
from ..operators.deep_forest import DeepForest, grow_deep_forest
from ..operators.forest import grow_trees, resample_counts
from ..operators.leaf_sets import LeafSets
from ..operators.resampling import bootstrap_logistic, resampled_auc
from ..plans import survey
from ..session import checkpoint_dir
from ..sources.runs import append_run
from ..sources.tables import written_at

ID = survey.ID
SEED = 42
TEST_SHARE = 0.20
FOLDS = 5
LABEL_Q = 0.75
MAX_MISSING = 0.30
PRIOR_CUT = 2.5
SET_A = ("selfest", "depress", "peer", "parsup", "school", "gender", "w5_income",
         "origin_1", "origin_2", "origin_3", "origin_4", "origin_5", "origin_6")
SET_B = SET_A + ("accul",)
FEATURE_SETS = {"A": SET_A, "B": SET_B}
# Hyper-parameter grids: logistic C; tree depth; forest depth (None is unlimited).
GRIDS = {"logistic": [0.1, 1.0, 10.0], "tree": [2, 3, 4, 5], "forest": [3, 5, 8, None]}
FOREST_TREES = 300
# Model fits submitted at once by cross-validation and grid search.
PARALLEL_FITS = 8


def frame(spark: SparkSession, root: str) -> DataFrame:
    return survey.frame(spark, root)


# ---------------------------------------------------------------- prior-score evaluation

def prior_predictions(spark: SparkSession, root: str, other: str | None = None) -> DataFrame:
    """Frame rows with the prior acculturation score and the high-stress
    label (target at or above its 75th percentile over these rows)."""
    f = frame(spark, root).filter(F.col("accul").isNotNull())
    if other:
        f = f.filter(F.col(other).isNotNull())
    cut = f.agg(F.percentile("target", LABEL_Q)).scalar()
    return f.withColumns({"score": F.col("accul"), "label": (F.col("target") >= cut).cast("int")})


def prior_score_roc(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_curve(prior_predictions(spark, root))


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    return ev.pr_curve(prior_predictions(spark, root))


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    p = prior_predictions(spark, root).withColumn("prediction", (F.col("score") >= PRIOR_CUT).cast("int"))
    return ev.confusion(p)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    thresholds = [round(1.0 + 0.1 * i, 1) for i in range(31)]
    return ev.threshold_sweep(prior_predictions(spark, root), thresholds)


def gini_splits(spark: SparkSession, root: str) -> DataFrame:
    return ev.gini_splits(prior_predictions(spark, root))


def bootstrap_auc_interval(spark: SparkSession, root: str, replicates: int = 2000) -> DataFrame:
    p = prior_predictions(spark, root)
    exact = ev.auc(p).select("auc").scalar()
    reps = resampled_auc(p, ["score"], replicates, SEED)
    return reps.agg(F.percentile("auc_score", 0.025).alias("lo"), F.percentile("auc_score", 0.975).alias("hi"),
                    F.count("*").alias("n_used")).select(exact.alias("auc"), "lo", "hi", "n_used")


def bootstrap_auc_difference(spark: SparkSession, root: str, replicates: int = 2000) -> DataFrame:
    p = prior_predictions(spark, root, other="depress").withColumn("score_b", F.col("depress"))
    a = ev.auc(p).select("auc").scalar()
    b = ev.auc(p, score="score_b").select("auc").scalar()
    reps = resampled_auc(p, ["score", "score_b"], replicates, SEED)
    d = reps.withColumn("diff", F.col("auc_score") - F.col("auc_score_b"))
    return d.agg(F.avg("diff").alias("mean_diff"), F.percentile("diff", 0.025).alias("lo"),
                 F.percentile("diff", 0.975).alias("hi"), F.avg((F.col("diff") > 0).cast("double")).alias("win_share")
                 ).select((a - b).alias("observed"), "mean_diff", "lo", "hi", "win_share")


def error_profile(spark: SparkSession, root: str) -> DataFrame:
    p = prior_predictions(spark, root).withColumn("prediction", (F.col("score") >= PRIOR_CUT).cast("int"))
    outcome = (F.when((F.col("label") == 1) & (F.col("prediction") == 1), "TP")
               .when((F.col("label") == 1) & (F.col("prediction") == 0), "FN")
               .when((F.col("label") == 0) & (F.col("prediction") == 1), "FP").otherwise("TN"))
    cols = ["selfest", "depress", "peer", "parsup", "school"]
    g = (p.withColumn("outcome", outcome).groupBy("outcome")
         .agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in cols],
              F.avg((F.abs(F.col("score") - PRIOR_CUT) <= 0.25).cast("double")).alias("near")))
    grid = spark.createDataFrame([(o,) for o in ("TP", "FN", "FP", "TN")], "outcome string")
    out = grid.join(g, "outcome", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    means = {r["outcome"]: r for r in g.collect()}

    def dist(a, b):
        if a is None or b is None or any(a[c] is None or b[c] is None for c in cols):
            return None
        return sum((a[c] - b[c]) ** 2 for c in cols) ** 0.5

    d_tn, d_tp = dist(means.get("FN"), means.get("TN")), dist(means.get("FN"), means.get("TP"))
    closer = None if d_tn is None or d_tp is None else bool(d_tn < d_tp)
    return out.select("outcome", "n", *cols, "near", F.lit(closer).cast("boolean").alias("fn_closer_to_tn"))


# ---------------------------------------------------------------- split, label, features

_SPLITS: dict = {}


def _key(spark: SparkSession, root: str) -> tuple:
    """Changes with the session and with the files of both waves."""
    return (spark.sparkContext.applicationId, *(written_at(spark, root, t) for t in ("survey_w5", "survey_w6")))


def split_frame(spark: SparkSession, root: str) -> DataFrame:
    """The written frame with its stratum and train/test split, made once for
    each state of the survey tables: every fit, fold and metric reads this
    one-row-per-person table."""
    key = _key(spark, root)
    if key not in _SPLITS:
        f = survey.written_frame(spark, root, f"{checkpoint_dir(spark)}/modelling-{uuid.uuid4().hex}")
        med = f.agg(F.percentile("target", 0.5)).scalar()
        f = f.withColumn("stratum", (F.col("target") >= med).cast("int"))
        _SPLITS[key] = ml.stratified_split(f, ID, "stratum", TEST_SHARE, SEED).checkpoint()
    return _SPLITS[key]


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return split_frame(spark, root).select(ID, "stratum", "split")


def labelled(spark: SparkSession, root: str, q: float = LABEL_Q, rule: str = ">=") -> DataFrame:
    s = split_frame(spark, root)
    cut = s.filter(F.col("split") == "train").agg(F.percentile("target", q)).scalar()
    lab = (F.col("target") >= cut) if rule == ">=" else (F.col("target") > cut)
    return s.withColumns({"cutoff": cut, "label": lab.cast("int")})


def train_quantile_label(spark: SparkSession, root: str) -> DataFrame:
    s = labelled(spark, root)
    train = s.filter(F.col("split") == "train")
    ties = s.filter(F.col("target") == F.col("cutoff")).agg(F.count("*")).scalar()
    pos = train.agg(F.avg("label").cast("double")).scalar()
    return s.select(ID, "split", "target", "cutoff", "label", ties.alias("ties"), pos.alias("pos_rate"))


def feature_screen_table(df: DataFrame, sets: dict = FEATURE_SETS) -> DataFrame:
    train = df.filter(F.col("split") == "train")
    for fs in sets.values():
        bad = [c for c in fs if c == "target" or c.startswith("w6_")]
        if bad:
            raise ValueError(f"target or later-wave columns cannot be features: {bad}")
    feats = sorted({c for fs in sets.values() for c in fs})
    rates = train.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in feats])
    entries = [F.struct(F.lit(name).alias("feature_set"), F.lit(c).alias("feature"), F.col(c).alias("null_rate"))
               for name, fs in sets.items() for c in fs]
    return rates.select(F.inline(F.array(*entries))).withColumn("kept", F.col("null_rate") <= MAX_MISSING)


def feature_screen(spark: SparkSession, root: str) -> DataFrame:
    return feature_screen_table(split_frame(spark, root))


def kept_features(df: DataFrame, feature_set: str = "B") -> list[str]:
    rows = feature_screen_table(df).filter((F.col("feature_set") == feature_set) & F.col("kept")).collect()
    order = FEATURE_SETS[feature_set]
    keep = {r["feature"] for r in rows}
    return [c for c in order if c in keep]


def train_preprocess(spark: SparkSession, root: str) -> DataFrame:
    s = split_frame(spark, root)
    feats = kept_features(s)
    pp = ml.Preprocess.fit(s.filter(F.col("split") == "train"), feats)
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("raw"), pp.imputed(f).alias("imputed"),
                        pp.z(f).alias("z")) for f in feats]
    return s.select(ID, F.inline(F.array(*entries)))


_FOLDS: dict = {}


def folds_table(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Training rows with their label and fold, written once for each state
    of the survey tables and seed, so every fold fit reads the same table."""
    key = (_key(spark, root), seed)
    if key not in _FOLDS:
        train = labelled(spark, root).filter(F.col("split") == "train")
        _FOLDS[key] = ml.stratified_folds(train, ID, "label", FOLDS, seed).checkpoint()
    return _FOLDS[key]


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return folds_table(spark, root).select(ID, "label", "fold")


def select_k_best(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    from pyspark.sql import Window
    folds = folds_table(spark, root)
    feats = kept_features(split_frame(spark, root))
    pp = ml.Preprocess.fit(folds, feats, scale=False)
    data = pp.transform(folds)
    per_fold = data.withColumn("_f", F.explode(F.sequence(F.lit(1), F.lit(FOLDS)))).filter(F.col("fold") != F.col("_f"))
    f = ml.anova_f(per_fold, feats, "label", by=["_f"]).withColumnRenamed("_f", "fold")
    rank = F.rank().over(Window.partitionBy("fold").orderBy(F.col("f_stat").desc_nulls_last()))
    return f.withColumn("rank", rank.cast("int")).withColumn("selected", F.col("rank") <= k).select(
        F.col("fold").cast("int"), "feature", "f_stat", "rank", "selected")


# ---------------------------------------------------------------- models

def _fit(model: str, train: DataFrame, feats, setting=None):
    if model == "logistic":
        return ml.fit_logistic(train, feats, C=setting if setting is not None else 1.0)
    if model == "tree":
        return ml.fit_tree(train, feats, depth=setting if setting is not None else 3)
    if model == "forest":
        return ml.fit_forest(train, feats, trees=FOREST_TREES, depth=setting)  # None is unlimited
    raise ValueError(model)


def _scores(model: str, train: DataFrame, test: DataFrame, feats, setting=None, keep=(ID, "label")) -> DataFrame:
    """Fit preprocessing and the model on ``train`` and score ``test``."""
    if model == "baseline":
        share = train.agg(F.avg(F.col("label").cast("double"))).scalar()
        return test.select(*keep, share.alias("score"), F.when(share > 0.5, 1).otherwise(0).alias("prediction"))
    pp, m = _fitted(model, train, feats, setting)
    return ml.predict(m, pp.transform(test), feats, keep)


def _fitted(model: str, train: DataFrame, feats, setting):
    pp = ml.Preprocess.fit(train, feats, scale=(model == "logistic"))
    return pp, _fit(model, pp.transform(train), feats, setting)


def baseline_classifier(spark: SparkSession, root: str) -> DataFrame:
    s = labelled(spark, root)
    train = s.filter(F.col("split") == "train")
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()}
    majority = 1 if counts.get(1, 0) > counts.get(0, 0) else 0
    share = train.agg(F.avg(F.col("label").cast("double"))).scalar()
    return s.filter(F.col("split") == "test").select(ID, "label", share.alias("score"),
                                                      F.lit(majority).alias("prediction"))


def _test_predictions(spark, root, model, setting=None):
    s = labelled(spark, root)
    feats = kept_features(s)
    return _scores(model, s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test"), feats, setting)


def logistic_model(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "logistic", 1.0)


def decision_tree_model(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "tree", 3)


def random_forest_model(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "forest", 5)


def decision_tree_rules(spark: SparkSession, root: str, depth: int = 3) -> DataFrame:
    """Leaf count and the printed rules of the tree fitted on train rows."""
    s = labelled(spark, root)
    feats = kept_features(s)
    train = s.filter(F.col("split") == "train")
    pp = ml.Preprocess.fit(train, feats, scale=False)
    m = ml.fit_tree(pp.transform(train), feats, depth=depth)
    rules = m.toDebugString
    for i, f in enumerate(feats):
        rules = rules.replace(f"feature {i} ", f"{f} ")
    leaves = rules.count("Predict:")
    return spark.createDataFrame([(depth, m.depth, leaves, rules)], "max_depth int, depth int, leaves int, rules string")


def _cv(spark, root, model, setting, seed=SEED, feature_set="B", extra=None):
    """Per fold: train and validation AUC with everything refitted inside
    the fold."""
    folds = folds_table(spark, root, seed)
    feats = list(extra or []) + kept_features(split_frame(spark, root), feature_set)

    def one_fold(k):
        # One fit per fold scores both its own rows and the held-out fold.
        scored = _scores(model, folds.filter(F.col("fold") != k), folds, feats, setting, keep=(ID, "label", "fold"))
        side = F.when(F.col("fold") == k, "val").otherwise("train")
        res = {r["_side"]: r["auc"] for r in ev.auc(scored.withColumn("_side", side), by=["_side"]).collect()}
        return (model, k, res.get("train"), res.get("val"))

    return _parallel(one_fold, range(1, FOLDS + 1))


def _parallel(fn, items, workers: int = PARALLEL_FITS):
    """``fn`` over ``items`` from concurrent driver threads, results in
    item order. Each call submits its own Spark jobs, so small fits share
    the cluster instead of queueing one after another."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def cross_validated_auc(spark: SparkSession, root: str) -> DataFrame:
    rows = []
    for model, setting in (("baseline", None), ("logistic", 1.0), ("tree", 3), ("forest", 5)):
        rows += _cv(spark, root, model, setting)
    return spark.createDataFrame(rows, "model string, fold int, train_auc double, val_auc double")


def grid_search(spark: SparkSession, root: str, models_dir: str | None = None) -> DataFrame:
    """Mean validation AUC of every setting. Each model's best setting is
    refitted on all training rows and kept below ``models_dir``, by default a
    new folder below the checkpoint folder; ``scored_by`` reads it back."""
    folds = folds_table(spark, root)
    tried = [x[1:] for x in _mean_fold_aucs(spark, root, [("B", m) for m in GRIDS])]
    chosen = {m: best_setting([(auc, s) for own, s, auc in tried if own == m]) for m in GRIDS}
    models_dir = models_dir or f"{checkpoint_dir(spark)}/models-{uuid.uuid4().hex}"
    feats = kept_features(split_frame(spark, root))
    for model, (_, setting) in chosen.items():
        keep_model(spark, *_chosen(model, folds, feats, setting), f"{models_dir}/{model}")
    rows = [(m, "none" if s is None else str(s), auc, s == chosen[m][1]) for m, s, auc in tried]
    return spark.createDataFrame(rows, "model string, setting string, mean_val_auc double, chosen boolean")


def _mean_fold_aucs(spark: SparkSession, root: str, models: list[tuple[str, str]]) -> list[tuple]:
    """(feature set, model, setting, mean validation AUC) of every setting of
    each (feature set, model). A forest grown without a depth limit holds the
    trees of every smaller depth, so each fold grows one."""
    items = [(fs, m, s) for fs, m in models for s in ([GRIDS[m]] if m == "forest" else GRIDS.get(m, [None]))]

    def one(item):
        fs, model, setting = item
        if model == "forest":
            return [(fs, model, s, _mean(aucs)) for s, aucs in zip(setting, zip(*_forest_cv(spark, root, fs, setting)))]
        return [(fs, model, setting, _mean(r[3] for r in _cv(spark, root, model, setting, feature_set=fs)))]

    return [x for found in _parallel(one, items, workers=2) for x in found]


def _mean(values) -> float | None:
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def _forest_cv(spark: SparkSession, root: str, feature_set: str, depths) -> list[list]:
    """Per fold: the validation AUC of the forest at each of ``depths``."""
    folds = folds_table(spark, root)
    feats = kept_features(split_frame(spark, root), feature_set)
    deepest = None if None in depths else max(depths)

    def one_fold(k):
        pp, forest = _deep_forest(folds.filter(F.col("fold") != k), feats, deepest)
        held = pp.transform(folds.filter(F.col("fold") == k))
        scored = forest.scores(held, ID, depths).join(held.select(ID, "label"), ID)
        each = scored.select("label", F.posexplode("scores").alias("setting", "score")).checkpoint()
        found = dict(ev.auc(each, by=["setting"]).collect())
        return [found.get(i) for i in range(len(depths))]

    return _parallel(one_fold, range(1, FOLDS + 1))


def _deep_forest(train: DataFrame, feats, depth: int | None) -> tuple[ml.Preprocess, DeepForest]:
    pp = ml.Preprocess.fit(train, feats, scale=False)
    weights = ml.balanced_weights(train)
    return pp, grow_deep_forest(pp.transform(train), ID, feats, FOREST_TREES, depth,
                                class_weights=(weights.get(0, 1.0), weights.get(1, 1.0)), seed=SEED)


def _chosen(model: str, train: DataFrame, feats, setting):
    """Preprocessing and model of a chosen setting, fitted as in its folds."""
    return _deep_forest(train, feats, setting) if model == "forest" else _fitted(model, train, feats, setting)


def _predict(model, rows: DataFrame, feats, keep=(ID, "label")) -> DataFrame:
    """``ml.predict`` for forests without a depth limit too."""
    if not isinstance(model, DeepForest):
        return ml.predict(model, rows, feats, keep)
    score = F.col("scores")[0]
    return rows.select(*keep).join(model.scores(rows, ID), ID).select(*keep, score.alias("score"), (score >= 0.5).cast("int").alias("prediction"))


def best_setting(tried: list[tuple]) -> tuple:
    """The (mean AUC, setting) with the highest mean; of equal ones the simplest."""
    return min(tried, key=lambda x: (-(x[0] if x[0] is not None else -1.0), _simplicity(x[1])))


def keep_model(spark: SparkSession, pp: ml.Preprocess, model, path: str) -> None:
    """Write a fitted model and its preprocessing to the new folder ``path``."""
    model.save(f"{path}/model")
    spark.createDataFrame([(json.dumps(asdict(pp)), type(model).__name__)], "preprocess string, kind string").write.json(f"{path}/preprocess")


def scored_by(spark: SparkSession, path: str, rows: DataFrame, keep=(ID, "label")) -> DataFrame:
    """Scores of ``rows`` by a model that ``keep_model`` wrote."""
    kept = spark.read.json(f"{path}/preprocess").first()
    pp = ml.Preprocess(**json.loads(kept["preprocess"]))
    if kept["kind"] == DeepForest.__name__:
        model = DeepForest.load(spark, f"{path}/model")
    else:
        model = getattr(classification, kept["kind"]).load(f"{path}/model")
    return _predict(model, pp.transform(rows), list(pp.features), keep)


def _simplicity(setting):
    return float("inf") if setting is None else float(setting)


def logistic_fit_table(spark, root, feature_set="B", scale=True):
    s = labelled(spark, root)
    feats = kept_features(s, feature_set)
    train = s.filter(F.col("split") == "train")
    pp = ml.Preprocess.fit(train, feats, scale=scale)
    m = ml.fit_logistic(pp.transform(train), feats, C=1.0)
    return feats, pp, m


def logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    import numpy as np
    rows = []
    ranks = {}
    for fit, scale in (("std", True), ("raw", False)):
        feats, _, m = logistic_fit_table(spark, root, scale=scale)
        coef = list(m.coefficients.toArray())
        mag = np.abs(np.array(coef))
        order = (-mag).argsort(kind="stable")
        rank = np.empty(len(coef))
        i = 0
        while i < len(order):
            j = i
            while j + 1 < len(order) and mag[order[j + 1]] == mag[order[i]]:
                j += 1
            rank[order[i:j + 1]] = (i + j) / 2 + 1
            i = j + 1
        ranks[fit] = {f: int(r) for f, r in zip(feats, rank)}
        rows += [(fit, f, float(c), float(np.exp(c)), int(r)) for f, c, r in zip(feats, coef, rank)]
    out = [(fit, f, c, o, r, (ranks["raw"][f] - r) if fit == "std" else None) for fit, f, c, o, r in rows]
    return spark.createDataFrame(out, "fit string, feature string, coef double, odds_ratio double, rank int, "
                                      "rank_change int")


def feature_contributions(spark: SparkSession, root: str) -> DataFrame:
    feats, pp, m = logistic_fit_table(spark, root, scale=True)
    coef = dict(zip(feats, m.coefficients.toArray()))
    b0 = float(m.intercept)
    s = split_frame(spark, root)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), (F.lit(float(coef[f])) * pp.z(f)).alias("contribution"),
                                 F.lit(float(coef[f])).alias("_c")) for f in feats])
    long = s.select(ID, F.inline(entries))
    from pyspark.sql import Window
    lo = F.lit(b0) + F.sum("contribution").over(Window.partitionBy(ID))

    def sig(x):
        return 1 / (1 + F.exp(-x))

    out = long.withColumn("log_odds", lo)
    return out.select(ID, "feature", "contribution", "log_odds", sig(F.col("log_odds")).alias("prob"),
                      sig(F.col("log_odds") + F.col("_c")).alias("prob_up"),
                      sig(F.col("log_odds") - F.col("_c")).alias("prob_down"))


def sign_flips(spark: SparkSession, root: str) -> DataFrame:
    feats, pp, m = logistic_fit_table(spark, root, "B")
    feats_a, _, m_a = logistic_fit_table(spark, root, "A")
    coef = dict(zip(feats, m.coefficients.toArray()))
    coef_a = dict(zip(feats_a, m_a.coefficients.toArray()))
    train = labelled(spark, root).filter(F.col("split") == "train")
    r = train.select("label", *[pp.imputed(f).alias(f) for f in feats]).agg(
        *[guarded_corr(f, F.col("label").cast("double")).alias(f) for f in feats]).first()
    rows = []
    for f in feats:
        rv, c = r[f], float(coef[f])
        flipped = rv is not None and rv != 0 and c != 0 and (rv > 0) != (c > 0)
        rows.append((f, rv, c, float(coef_a[f]) if f in coef_a else None, flipped))
    return spark.createDataFrame(rows, "feature string, r double, coef double, coef_a double, flipped boolean")


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated AUC of the clean procedure and of three leaking ones."""
    folds = folds_table(spark, root)
    feats = kept_features(split_frame(spark, root))
    rows = [("clean", _mean_val(spark, root, feats))]
    rows.append(("target_leak", _mean_val(spark, root, feats + ["target"])))
    pp_all = ml.Preprocess.fit(folds, feats)
    leaked = pp_all.transform(folds)
    rows.append(("preprocess_leak", _mean_val_on(leaked, feats, prefit=True)))
    f = ml.anova_f(leaked, feats, "label").collect()
    top = [r["feature"] for r in sorted(f, key=lambda r: -(r["f_stat"] or -1))[:5]]
    rows.append(("selection_leak", _mean_val_on(folds, [c for c in feats if c in top])))
    return spark.createDataFrame(rows, "variant string, mean_val_auc double")


def _mean_val(spark, root, feats):
    return _mean_val_on(folds_table(spark, root), feats)


def _mean_val_on(folds: DataFrame, feats, prefit: bool = False):
    vals = []
    for k in range(1, FOLDS + 1):
        fit_rows, val = folds.filter(F.col("fold") != k), folds.filter(F.col("fold") == k)
        if prefit:
            m = ml.fit_logistic(fit_rows, feats, C=1.0)
            p = ml.predict(m, val, feats, (ID, "label"))
        else:
            p = _scores("logistic", fit_rows, val, feats, 1.0)
        a = ev.auc(p).select("auc").first()[0]
        if a is not None:
            vals.append(a)
    return sum(vals) / len(vals) if vals else None


def label_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    rows = []
    for q in (0.70, 0.75, 0.80):
        for rule in (">=", ">"):
            s = labelled(spark, root, q, rule)
            feats = kept_features(s)
            train, test = s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test")
            st = s.groupBy("split").agg(F.avg("label").alias("p"), F.countDistinct("label").alias("k"),
                                        F.first("cutoff").alias("c")).collect()
            d = {r["split"]: r for r in st}
            auc = None
            if d["train"]["k"] == 2 and d.get("test") is not None and d["test"]["k"] == 2:
                auc = ev.auc(_scores("logistic", train, test, feats, 1.0)).select("auc").first()[0]
            rows.append((q, rule, d["train"]["c"], d["train"]["p"], d["test"]["p"] if "test" in d else None, auc))
    return spark.createDataFrame(rows, "q double, rule string, cutoff double, train_pos double, test_pos double, "
                                      "test_auc double")


def paired_fold_comparison(spark: SparkSession, root: str, seeds=range(10)) -> DataFrame:
    seeds = list(seeds)
    for seed in seeds:
        folds_table(spark, root, seed)

    def one_seed(seed):
        out = []
        for model_row, base_row in zip(_cv(spark, root, "logistic", 1.0, seed), _cv(spark, root, "baseline", None, seed)):
            a, b = model_row[3], base_row[3]
            diff = None if a is None or b is None else a - b
            out.append((seed, model_row[1], a, b, diff, diff is not None and diff > 0))
        return out

    rows = [r for rs in _parallel(one_seed, seeds, workers=2) for r in rs]
    return spark.createDataFrame(rows, "seed int, fold int, auc_a double, auc_b double, diff double, a_wins boolean")


def survey_model_comparison(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sets A and B by four models: tuned by mean fold AUC on train, scored
    once on test.

    Writes a numbered run of each output below ``out_dir``, by default below
    the checkpoint folder: every setting's cross-validation metrics, the test
    metrics, all test predictions and the chosen models' importances."""
    s = labelled(spark, root)
    train, test = s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test")
    folds_table(spark, root)
    out_dir = out_dir or f"{checkpoint_dir(spark)}/model-runs"
    models = [(fs, model) for fs in ("A", "B") for model in ("baseline", *GRIDS)]
    means = _mean_fold_aucs(spark, root, models)
    tried = [(fs, model, "none" if setting is None else str(setting), auc) for fs, model, setting, auc in means]
    append_run(spark.createDataFrame(tried, "feature_set string, model string, setting string, mean_val_auc double"), f"{out_dir}/cv_metrics")
    chosen = [(fs, model, best_setting([(auc, x) for a, b, x, auc in means if (a, b) == (fs, model)])) for fs, model in models]

    def test_scores(item):
        fs, model, (cv_auc, setting) = item
        feats = kept_features(s, fs)
        if model == "baseline":
            p, weights = _scores(model, train, test, feats), []
        else:
            pp, m = _chosen(model, train, feats, setting)
            if model == "forest":
                m.parts = m.parts.checkpoint()
            p = _predict(m, pp.transform(test), feats)
            weights = [abs(float(w)) for w in (m.coefficients if model == "logistic" else m.featureImportances).toArray()]
        p = p.select(F.lit(fs).alias("feature_set"), F.lit(model).alias("model"), ID, "label", "score", "prediction").checkpoint()
        ap = ev.pr_curve(p).select("ap").first()
        row = (fs, model, cv_auc, ev.auc(p).select("auc").first()[0], ap[0] if ap else None)
        return row, p, [(fs, model, f, w) for f, w in zip(feats, weights)]

    rows, predictions, importances = zip(*_parallel(test_scores, chosen))
    append_run(reduce(DataFrame.unionByName, predictions), f"{out_dir}/predictions")
    append_run(spark.createDataFrame([x for own in importances for x in own], "feature_set string, model string, feature string, importance double"),
               f"{out_dir}/importances")
    df = spark.createDataFrame(rows, "feature_set string, model string, cv_auc double, test_auc double, test_ap double")
    top = F.max("test_auc").over(Window.partitionBy("feature_set"))
    df = df.withColumn("gap", F.col("cv_auc") - F.col("test_auc")).withColumn("winner", F.col("test_auc") == top)
    append_run(df, f"{out_dir}/test_metrics")
    return df


# ---------------------------------------------------------------- diagnostics

# Shuffles of each feature on test rows, and in each validation fold.
TEST_REPEATS, FOLD_REPEATS = 20, 10
BOOTSTRAP_REFITS = 500
IMPORTANCE_FOREST_DEPTH = 5
# Swept settings: (model, parameter, values); the other parameters stay at
# tree depth 3 and forest depth 5 with 300 trees.
CURVES = (
    ("tree", "max_depth", (1, 2, 3, 4, 5, 6)),
    ("tree", "min_leaf", (1, 5, 10, 25)),
    ("forest", "features_per_split", ("sqrt", "log2", "all")),
    ("forest", "trees", (10, 50, 150, 300)),
)


def _fit_params(model: str, train: DataFrame, feats, params: dict):
    if model == "tree":
        return ml.fit_tree(train, feats, depth=params.get("max_depth", 3), min_leaf=params.get("min_leaf", 1))
    if model == "forest":
        return ml.fit_forest(train, feats, trees=params.get("trees", FOREST_TREES),
                             depth=params.get("max_depth", IMPORTANCE_FOREST_DEPTH),
                             subset=params.get("features_per_split", "sqrt"), min_leaf=params.get("min_leaf", 1))
    raise ValueError(model)


def _permutation_drop(train: DataFrame, held: DataFrame, feats, repeats: int, model: str = "forest", permuted=None):
    """Model fitted on ``train``; its AUC on ``held``, and for each feature of
    ``permuted`` (all by default) the mean and standard deviation of the AUC
    with it permuted."""
    if model == "forest":
        pp = ml.Preprocess.fit(train, feats, scale=False)
        m = _fit_params("forest", pp.transform(train), feats, {})
    else:
        pp, m = _fitted(model, train, feats, None)
    held_t = pp.transform(held).select(ID, "label", *feats).checkpoint()
    base = ev.auc(ml.predict(m, held_t, feats, (ID, "label"))).first()["auc"]
    if model == "forest":
        scored = imp.permuted_scores(LeafSets.of(train.sparkSession, m), held_t, ID, feats, permuted or feats, SEED, repeats)
    else:
        copies = imp.permuted_copies(held_t, ID, permuted or feats, SEED, repeats)
        scored = ml.predict(m, copies, feats, (ID, "label", "feature", "repeat"))
    per = ev.auc(scored, ["feature", "repeat"]).groupBy("feature").agg(F.avg("auc"), F.stddev_pop("auc"))
    return m, base, {f: (auc, sd) for f, auc, sd in per.collect()}


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    """AUC lost when each feature is permuted; rank 1 loses most.

    Scope ``test``: on test rows, by a model fitted on all training rows;
    ``drop_sd`` is the deviation over shuffles. Scope ``cv``: in each
    validation fold, by a model fitted on the others; ``drop_sd`` is the
    deviation over folds and ``folds_above_zero`` counts folds with a loss.
    Scope ``cv_unmasked``: as ``cv``, without the feature that correlates most
    with another; features that share information hide each other's losses."""
    s = labelled(spark, root)
    feats = kept_features(s)
    # Each fit reads its rows many times, but few of their columns.
    s = s.select(ID, "label", "split", *feats).persist()
    folds = folds_table(spark, root).select(ID, "label", "fold", *feats).persist()
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[:i]]
    related = folds.agg(*[F.abs(guarded_corr(a, b)) for a, b in pairs]).first()
    masking = max(zip((r or 0.0 for r in related), pairs))[1][0]
    fewer = [f for f in feats if f != masking]

    def one(item):
        scope, k, own = item
        if scope == "test":
            return _permutation_drop(s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test"), own, TEST_REPEATS)
        return _permutation_drop(folds.filter(F.col("fold") != k), folds.filter(F.col("fold") == k), own, FOLD_REPEATS)

    items = [("test", 0, feats)] + [(scope, k, own) for scope, own in (("cv", feats), ("cv_unmasked", fewer)) for k in range(1, FOLDS + 1)]
    found = _parallel(one, items, workers=4)
    s.unpersist()
    folds.unpersist()
    rows = [(scope, k, f, base, *permuted[f]) for (scope, k, own), (_, base, permuted) in zip(items, found)
            for f in own if base is not None and f in permuted]
    df = spark.createDataFrame(rows, "scope string, fold int, feature string, base double, permuted double, sd double")
    drop = F.col("base") - F.col("permuted")
    out = df.groupBy("scope", "feature").agg(
        F.avg("base").alias("base_auc"), F.avg("permuted").alias("permuted_auc"), F.avg(drop).alias("auc_drop"),
        F.when(F.col("scope") == "test", F.first("sd")).otherwise(F.stddev_samp(drop)).alias("drop_sd"),
        F.when(F.col("scope") != "test", F.count_if(drop > 0)).alias("folds_above_zero"), F.count("*").cast("int").alias("n_fits"))
    return imp.avg_rank(out, "auc_drop", "rank", ["scope"])


# Scale scores among which two features may hide each other's importance.
SCALES = ("selfest", "depress", "peer", "parsup", "school", "accul")


def importance_masking(spark: SparkSession, root: str) -> DataFrame:
    """The two scales that correlate most over the training rows, each with
    its importance to the logistic model beside its partner and without it.

    Importance is the AUC lost in a validation fold when the feature is
    shuffled there: mean, deviation and number of losses over the folds. There
    are no rows where fewer than two scales correlate."""
    feats = kept_features(labelled(spark, root))
    folds = folds_table(spark, root)
    scales = [f for f in SCALES if f in feats]
    pairs = [(a, b) for i, a in enumerate(scales) for b in scales[i + 1:]]
    related = folds.agg(*[guarded_corr(a, b) for a, b in pairs]).first() if pairs else ()
    schema = "feature string, partner string, r double, scope string, auc_lost double"
    r, pair = max(((r, pair) for r, pair in zip(related, pairs) if r is not None), key=lambda x: abs(x[0]), default=(None, ()))

    def one(item):
        k, missing = item
        own, measured = [f for f in feats if f != missing], [f for f in pair if f != missing]
        _, base, permuted = _permutation_drop(folds.filter(F.col("fold") != k), folds.filter(F.col("fold") == k), own, FOLD_REPEATS, "logistic", measured)
        return [(f, pair[pair.index(f) - 1], r, "alone" if missing else "both", base - permuted[f][0]) for f in measured if base is not None]

    items = [(k, missing) for k in range(1, FOLDS + 1) for missing in (None, *pair)] if pair else []
    lost = spark.createDataFrame([row for rows in _parallel(one, items) for row in rows] if items else [], schema)
    measures = [f(F.when(F.col("scope") == scope, F.col("auc_lost"))).alias(f"{name}_{scope}") for scope in ("both", "alone")
                for name, f in (("imp", F.avg), ("sd", F.stddev_samp), ("positive", lambda x: F.count_if(x > 0).cast("int")))]
    return lost.groupBy("feature", "partner", "r").agg(*measures)


def importance_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: the forest's impurity importance and its AUC loss under
    permutation on test rows, each ranked (1 = most important), with the
    Spearman correlation of the two rankings."""
    s = labelled(spark, root)
    feats = kept_features(s)
    m, base, permuted = _permutation_drop(s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test"), feats, TEST_REPEATS)
    impurity = m.featureImportances.toArray()
    rows = [(f, float(impurity[i]), None if base is None or f not in permuted else base - permuted[f][0])
            for i, f in enumerate(feats)]
    df = spark.createDataFrame(rows, "feature string, impurity_importance double, permutation_drop double")
    ranked = imp.avg_rank(imp.avg_rank(df, "impurity_importance", "impurity_rank"), "permutation_drop",
                          "permutation_rank")
    rho = imp.spearman(df, "impurity_importance", "permutation_drop")
    return ranked.crossJoin(F.broadcast(rho)).orderBy("impurity_rank", "feature")


def bootstrap_coefficients(spark: SparkSession, root: str, refits: int = BOOTSTRAP_REFITS) -> DataFrame:
    """Spread of the standardised logistic coefficients over bootstrap
    resamples of the training rows; every resample refits imputation,
    scaling, class weights and the model. Resample weights are Poisson(1)
    by a hash of (seed, row id, resample)."""
    s = labelled(spark, root)
    feats = kept_features(s)
    full_feats, _, full = logistic_fit_table(spark, root)
    full_coef = dict(zip(full_feats, full.coefficients.toArray()))
    found = bootstrap_logistic(s.filter(F.col("split") == "train"), ID, feats, refits=refits, seed=SEED)
    long = spark.createDataFrame([(r, f, float(c)) for r, own in enumerate(found) for f, c in zip(feats, own)],
                                 "resample int, feature string, coef double")
    full_df = spark.createDataFrame([(f, float(c)) for f, c in full_coef.items()], "feature string, full_coef double")
    out = long.groupBy("feature").agg(
        F.count("*").alias("resamples"), F.avg("coef").alias("mean_coef"), F.stddev_samp("coef").alias("sd_coef"),
        F.percentile("coef", 0.025).alias("ci_low"), F.percentile("coef", 0.975).alias("ci_high"),
        F.avg((F.col("coef") > 0).cast("double")).alias("share_positive"))
    stable = (F.col("ci_low") > 0) | (F.col("ci_high") < 0)
    return full_df.join(out, "feature", "left").withColumn("sign_stable", stable)


def validation_curve(spark: SparkSession, root: str, curves=CURVES) -> DataFrame:
    """Per swept setting: mean in-fold train AUC, mean validation AUC over
    the folds and their gap; each fold refits preprocessing and model."""
    folds = folds_table(spark, root)
    feats = kept_features(split_frame(spark, root))

    def one(item):
        model, param, value, k = item
        fit_rows = folds.filter(F.col("fold") != k)
        pp = ml.Preprocess.fit(fit_rows, feats, scale=False)
        m = _fit_params(model, pp.transform(fit_rows), feats, {param: value})
        scored = ml.predict(m, pp.transform(folds), feats, (ID, "label", "fold"))
        side = F.when(F.col("fold") == k, "val").otherwise("train")
        res = {r["_side"]: r["auc"] for r in ev.auc(scored.withColumn("_side", side), by=["_side"]).collect()}
        return (model, param, str(value), k, res.get("train"), res.get("val"))

    items = [(model, param, v, k) for model, param, values in curves for v in values for k in range(1, FOLDS + 1)]
    rows = _parallel(one, items)
    df = spark.createDataFrame(rows, "model string, param string, value string, fold int, train_auc double, "
                                     "val_auc double")
    out = df.groupBy("model", "param", "value").agg(F.avg("train_auc").alias("train_auc"),
                                                    F.avg("val_auc").alias("cv_auc"), F.count("val_auc").alias("folds"))
    out = out.withColumn("gap", F.col("train_auc") - F.col("cv_auc"))
    return out


DIAGNOSTIC_TREES = 300


def forest_diagnostics(spark: SparkSession, root: str, trees: int = DIAGNOSTIC_TREES) -> DataFrame:
    """A forest of ``trees`` depth-5 trees bagged with known Poisson(1)
    resample counts (hash of seed, row id and tree), so each tree's
    out-of-bag rows are known. Reports the out-of-bag AUC (each training row
    scored by the trees that left it out), the mean share of trees a row is
    out of bag, the share of rows with any out-of-bag score, the test AUC,
    and the mean pairwise correlation of tree predictions on test rows.

    The pairwise mean needs no pairs: with per-tree standardised scores z,
    sum over pairs of corr = (sum over rows of (sum_t z)^2) / n - T."""
    s = labelled(spark, root)
    feats = kept_features(s)
    train = s.filter(F.col("split") == "train")
    pp = ml.Preprocess.fit(train, feats, scale=False)
    weights = ml.balanced_weights(train)
    tr = pp.transform(train).select(ID, "label", *feats, resample_counts(ID, trees, SEED).alias("drawn")).checkpoint()
    forest = grow_trees(tr, feats, "drawn", trees, IMPORTANCE_FOREST_DEPTH, class_weights=(weights.get(0, 1.0), weights.get(1, 1.0)),
                        seed=SEED)

    left_out = F.filter(F.zip_with("scores", "drawn", lambda score, n: F.when(n == 0, score)), lambda x: x.isNotNull())
    oob = forest.scores(tr, (ID, "label", "drawn")).select("label", left_out.alias("_own")).select(
        "label", F.size("_own").alias("_k"), F.try_divide(F.aggregate("_own", F.lit(0.0), lambda a, x: a + x), F.size("_own")).alias("score"))
    oob = oob.checkpoint()
    oob_stats = oob.agg(F.count("*").alias("rows"), F.avg("_k").alias("trees_out"), F.avg((F.col("_k") > 0).cast("int")).alias("covered")).first()
    oob_auc = ev.auc(oob.filter("_k > 0")).first()["auc"]

    te = forest.scores(pp.transform(s.filter(F.col("split") == "test")), (ID, "label")).checkpoint()
    test_auc = ev.auc(te.select("label", (F.aggregate("scores", F.lit(0.0), lambda a, x: a + x) / trees).alias("score"))).first()["auc"]
    each = te.select(ID, F.posexplode("scores").alias("tree", "score"))
    moments = each.groupBy("tree").agg(F.avg("score").alias("_m"), F.stddev_pop("score").alias("_sd")).filter("_sd > 1e-12").checkpoint()
    used, n_test = moments.count(), te.count()
    sums = each.join(moments, "tree").groupBy(ID).agg(F.sum((F.col("score") - F.col("_m")) / F.col("_sd")).alias("_s"))
    mean_corr = None
    if used > 1 and n_test:
        mean_corr = (sums.agg(F.sum(F.col("_s") * F.col("_s"))).first()[0] / n_test - used) / (used * (used - 1))
    row = (trees, oob_stats["rows"], oob_auc, oob_stats["trees_out"] / trees if oob_stats["rows"] else None,
           oob_stats["covered"], test_auc, used, mean_corr)
    return spark.createDataFrame([row], "trees int, train_rows long, oob_auc double, oob_share double, "
                                        "oob_coverage double, test_auc double, varying_trees int, "
                                        "mean_tree_correlation double")


STABILITY_REFITS = 40
_ROOT_SPLIT = re.compile(r"If \(feature (\d+) ")


def _root_feature(tree_model, feats) -> str | None:
    """Feature tested at the root of a fitted tree, read from its printed
    rules; None for a single-leaf tree."""
    m = _ROOT_SPLIT.search(tree_model.toDebugString)
    return feats[int(m.group(1))] if m else None


def model_stability(spark: SparkSession, root: str, refits: int = STABILITY_REFITS) -> DataFrame:
    """How much the depth-3 tree and the forest move under bootstrap
    resamples of the training rows. Each refit redoes imputation and class
    weights on the resample. Per model and root-split feature: how many
    fitted trees split on it first (for the forest, every tree of every
    refit counts) and that share; per model: mean and largest standard
    deviation, over test rows, of a row's predicted probability across
    refits."""
    from ..functions.columns import hashed_uniform, poisson1
    s = labelled(spark, root)
    feats = kept_features(s)
    train = s.filter(F.col("split") == "train").select(ID, "label", *feats).checkpoint()
    test = s.filter(F.col("split") == "test").select(ID, "label", *feats).checkpoint()

    def one(job):
        model, r = job
        w = poisson1(hashed_uniform(SEED + 1, ID, F.lit(r))).cast("int")
        res = train.withColumn("_n", w).filter(F.col("_n") > 0).withColumn("_n", F.explode(F.sequence(F.lit(1), "_n")))
        if res.select("label").distinct().count() < 2:
            return model, [], None
        pp = ml.Preprocess.fit(res, feats, scale=False)
        m = _fit(model, pp.transform(res), feats, 3 if model == "tree" else 5)
        trees = [m] if model == "tree" else m.trees
        roots = [_root_feature(t, feats) for t in trees]
        scored = ml.predict(m, pp.transform(test), feats, (ID,)).select(
            F.lit(model).alias("model"), F.lit(r).alias("refit"), ID, "score")
        return model, roots, scored.checkpoint()

    jobs = [(m, r) for m in ("tree", "forest") for r in range(1, refits + 1)]
    parts = _parallel(one, jobs)
    roots = [(m, f) for m, fs, _ in parts for f in fs]
    fitted = {}
    for m, _, sc in parts:
        fitted[m] = fitted.get(m, 0) + (sc is not None)
    scored = [sc for _, _, sc in parts if sc is not None]
    root_df = spark.createDataFrame(roots, "model string, feature string")
    counts = root_df.groupBy("model", "feature").agg(F.count("*").alias("root_count"))
    counts = counts.withColumn("root_share", F.col("root_count") / F.sum("root_count").over(Window.partitionBy("model")))
    refit_df = spark.createDataFrame(list(fitted.items()), "model string, refits int")
    if scored:
        per_row = reduce(DataFrame.unionByName, scored).groupBy("model", ID).agg(F.stddev_samp("score").alias("_sd"))
        spread = per_row.groupBy("model").agg(F.avg("_sd").alias("mean_row_sd"), F.max("_sd").alias("max_row_sd"),
                                              F.count("*").alias("test_rows"))
    else:
        spread = spark.createDataFrame([], "model string, mean_row_sd double, max_row_sd double, test_rows long")
    return (counts.join(refit_df, "model", "left").join(spread, "model", "left")
            .select("model", "feature", "refits", "root_count", "root_share", "mean_row_sd", "max_row_sd", "test_rows"))
