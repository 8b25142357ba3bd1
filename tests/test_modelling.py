import itertools
import random

import pytest
from pyspark.sql import functions as F

from keelson.operators import evaluation as ev
from keelson.operators import models as ml
from keelson.operators.resampling import resampled_auc


def _pairs_auc(rows):
    """AUC by comparing every positive with every negative, ties half."""
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def preds(spark):
    rnd = random.Random(7)
    rows = [(i, round(rnd.random(), 1), int(rnd.random() < 0.4)) for i in range(200)]   # many tied scores
    rows.append((200, None, 1))                                                       # no score: left out
    return rows, spark.createDataFrame(rows, "pid long, score double, label int")


def test_auc_matches_all_pairs(preds):
    rows, df = preds
    scored = [(s, y) for _, s, y in rows if s is not None]
    assert ev.auc(df).first()["auc"] == pytest.approx(_pairs_auc(scored))
    roc = ev.roc_curve(df).collect()
    assert all(r["auc"] == pytest.approx(_pairs_auc(scored)) for r in roc)
    top = max(roc, key=lambda r: (r["tpr"], r["fpr"]))
    assert (top["tpr"], top["fpr"]) == (1.0, 1.0)


def test_auc_by_group_and_single_class(spark):
    df = spark.createDataFrame([("a", 0.9, 1), ("a", 0.1, 0), ("a", 0.5, 1), ("b", 0.3, 1), ("b", 0.7, 1)],
                               "g string, score double, label int")
    got = {r["g"]: r["auc"] for r in ev.auc(df, by=["g"]).collect()}
    assert got == {"a": 1.0, "b": None}


def test_average_precision_brute_force(preds):
    rows, df = preds
    scored = [(s, y) for _, s, y in rows if s is not None]
    P = sum(y for _, y in scored)
    ap = 0.0
    for t in sorted({s for s, _ in scored}, reverse=True):
        at = [y for s, y in scored if s >= t]
        gain = sum(y for s, y in scored if s == t) / P
        ap += gain * sum(at) / len(at)
    assert ev.pr_curve(df).first()["ap"] == pytest.approx(ap)


def test_confusion_counts(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (1, 1)], "label int, prediction int")
    r = ev.confusion(df).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 0, 1, 2)
    assert r["recall"] == pytest.approx(2 / 3, abs=1e-4)


def test_bootstrap_is_reproducible(preds):
    _, df = preds
    a = sorted(tuple(r) for r in resampled_auc(df, ["score"], 30, seed=3).collect())
    b = sorted(tuple(r) for r in resampled_auc(df.repartition(5), ["score"], 30, seed=3).collect())
    assert a == b and len(a) == 30


def test_stratified_split_quota(spark):
    rows = [(i, i % 3 == 0) for i in range(101)]
    df = spark.createDataFrame(rows, "pid long, s boolean")
    out = ml.stratified_split(df, "pid", "s", 0.2, seed=1).collect()
    test = [r for r in out if r["split"] == "test"]
    assert len(out) == 101 and len(test) == 21
    n_true = sum(1 for r in rows if r[1])
    assert abs(sum(1 for r in test if r["s"]) - 0.2 * n_true) <= 1
    again = ml.stratified_split(df.repartition(7), "pid", "s", 0.2, seed=1).collect()
    assert sorted((r["pid"], r["split"]) for r in again) == sorted((r["pid"], r["split"]) for r in out)


def test_folds_balanced_per_label(spark):
    df = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(53)], "pid long, label int")
    out = ml.stratified_folds(df, "pid", "label", k=5, seed=2)
    sizes = out.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert max(counts) - min(counts) <= 1
    assert out.count() == 53


def test_preprocess_fits_train_only(spark):
    train = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    test = spark.createDataFrame([(100.0,), (None,)], "x double")
    pp = ml.Preprocess.fit(train, ["x"])
    assert pp.median["x"] == 2.0
    z = [r["x"] for r in pp.transform(test).collect()]
    sd = (((1 - 2) ** 2 + (3 - 2) ** 2 + 0) / 3) ** 0.5
    assert z == [pytest.approx((100 - 2) / sd), pytest.approx(0.0)]


def test_logistic_separates_and_scores_in_range(spark):
    rows = [(i, float(i), int(i >= 20)) for i in range(40)] + [(40, 25.0, 0), (41, 10.0, 1)]
    df = spark.createDataFrame(rows, "pid long, x double, label int")
    m = ml.fit_logistic(df, ["x"], C=1.0)
    p = ml.predict(m, df, ["x"], ("pid", "label"))
    assert m.coefficients[0] > 0
    assert all(0.0 <= r["score"] <= 1.0 for r in p.collect())
    assert ev.auc(p).first()["auc"] > 0.9


def test_anova_f_two_groups(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 0), (5.0, 1), (6.0, 1), (7.0, 1)], "x double, label int")
    f = ml.anova_f(df, ["x"]).first()["f_stat"]
    # group means 2 and 6, grand mean 4: between 3*4 + 3*4 = 24 on 1 df; within 2 + 2 = 4 on 4 df
    assert f == pytest.approx(24.0)


def test_root_feature_reads_first_split(spark):
    from keelson.plans.modelling import _root_feature
    # x is noise and y alone separates the labels, so the root must split on y
    rows = [(i, float(i % 3), float(i), int(i >= 20)) for i in range(40)]
    df = spark.createDataFrame(rows, "pid long, x double, y double, label int")
    m = ml.fit_tree(df, ["x", "y"], depth=2)
    assert _root_feature(m, ["x", "y"]) == "y"
    one_class = spark.createDataFrame([(1, 1.0, 1.0, 0), (2, 2.0, 2.0, 0)], "pid long, x double, y double, label int")
    assert _root_feature(ml.fit_tree(one_class, ["x", "y"]), ["x", "y"]) is None


def test_model_stability_counts_every_tree(spark, data_dir):
    from keelson.plans import modelling
    out = modelling.model_stability(spark, data_dir, refits=2).collect()
    by_model = {}
    for r in out:
        by_model.setdefault(r["model"], []).append(r)
    assert set(by_model) == {"tree", "forest"}
    for model, rows in by_model.items():
        refits = rows[0]["refits"]
        per_fit = 1 if model == "tree" else modelling.FOREST_TREES
        assert sum(r["root_count"] for r in rows) == refits * per_fit
        assert sum(r["root_share"] for r in rows) == pytest.approx(1.0)
        assert all(r["mean_row_sd"] is None or 0 <= r["mean_row_sd"] <= r["max_row_sd"] for r in rows)


def test_unlimited_depth_reaches_the_forest(monkeypatch):
    from keelson.plans import modelling

    seen = []
    monkeypatch.setattr(modelling.ml, "fit_forest", lambda *args, **settings: seen.append(settings["depth"]))
    for depth in modelling.GRIDS["forest"]:
        modelling._fit("forest", None, [], depth)
    assert seen == [3, 5, 8, None]


def test_model_run_writes_its_tables_and_keeps_its_models(spark, data_dir, tmp_path, monkeypatch):
    from keelson.plans import modelling
    from keelson.sources.runs import read_runs

    monkeypatch.setattr(modelling, "GRIDS", {"logistic": [1.0], "tree": [2, 3]})
    result = modelling.survey_model_comparison(spark, data_dir, str(tmp_path))
    assert result.count() == 6 and result.filter("winner").count() >= 2
    metrics = read_runs(spark, f"{tmp_path}/test_metrics").drop("run_id")
    assert metrics.exceptAll(result).count() == 0
    assert read_runs(spark, f"{tmp_path}/cv_metrics").count() == 8
    predictions = read_runs(spark, f"{tmp_path}/predictions")
    test = modelling.labelled(spark, data_dir).filter("split = 'test'")
    assert predictions.count() == 6 * test.count()
    assert read_runs(spark, f"{tmp_path}/importances").filter("model = 'tree'").count() == sum(
        len(modelling.kept_features(modelling.split_frame(spark, data_dir), features)) for features in "AB")

    grid = modelling.grid_search(spark, data_dir, f"{tmp_path}/models")
    assert grid.filter("chosen").count() == 2
    again = modelling.scored_by(spark, f"{tmp_path}/models/logistic", test).collect()
    expected = {r.pid: r.score for r in predictions.filter("feature_set = 'B' and model = 'logistic'").collect()}
    assert {r.pid: r.score for r in again} == pytest.approx(expected)


def test_grid_search_grows_one_forest_for_all_depths(spark, data_dir, tmp_path, monkeypatch):
    from keelson.plans import modelling

    grown, grow = [], modelling.grow_deep_forest
    monkeypatch.setattr(modelling, "GRIDS", {"forest": [2, None]})
    monkeypatch.setattr(modelling, "FOREST_TREES", 10)
    monkeypatch.setattr(modelling, "grow_deep_forest", lambda *args, **more: grown.append(args[4]) or grow(*args, **more))
    grid = modelling.grid_search(spark, data_dir, str(tmp_path)).collect()
    assert {r.setting for r in grid} == {"2", "none"} and all(0 <= r.mean_val_auc <= 1 for r in grid)
    assert grown[:-1] == [None] * modelling.FOLDS and str(grown[-1]).lower() == next(r.setting for r in grid if r.chosen)
    test = modelling.labelled(spark, data_dir).filter("split = 'test'")
    scored = modelling.scored_by(spark, f"{tmp_path}/forest", test).collect()
    assert len(scored) == test.count() and all(0 <= r.score <= 1 for r in scored)
