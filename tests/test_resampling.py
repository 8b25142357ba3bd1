import numpy as np

from keelson.operators import models as ml
from keelson.operators.resampling import bootstrap_logistic, resampled_auc, resampled_means


def test_coefficients_equal_a_fit_on_the_copied_rows(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(160, 3)).round(2)
    y = (x[:, 0] - x[:, 1] + draw.normal(size=160) > 0).astype(int)
    rows = [(i - 50, int(y[i]), *(None if (i + k) % 17 == 0 else float(v) for k, v in enumerate(x[i]))) for i in range(160)]
    names = ["a", "b", "c"]
    frame = lambda own: spark.createDataFrame(own, "id long, label int, a double, b double, c double")
    found = bootstrap_logistic(frame(rows), "id", names, refits=4, seed=5)
    for r in range(2):
        copies = [row for row in rows for _ in range(np.random.default_rng([5, row[0] % (1 << 64)]).poisson(1, 4)[r])]
        ready = ml.Preprocess.fit(frame(copies), names)
        fitted = ml.fit_logistic(ready.transform(frame(copies)), names)
        assert np.abs(fitted.coefficients.toArray() - found[r]).max() < 0.02
    again = bootstrap_logistic(frame(rows).repartition(3), "id", names, refits=4, seed=5)
    assert np.allclose(found, again)


def test_auc_equals_all_pairs_on_the_copied_rows(spark):
    draw = np.random.default_rng(2)
    rows = [(round(float(a), 1), round(float(b), 1), int(y)) for a, b, y in zip(draw.random(150), draw.random(150), draw.integers(0, 2, 150))]
    frame = spark.createDataFrame([*rows, (None, 0.5, 1)], "a double, b double, label int")
    distinct = frame.where("a is not null").groupBy("a", "b", "label").count().selectExpr("*", "xxhash64(a, b, label) unit").collect()
    found = {r.rep: r for r in resampled_auc(frame, ["a", "b"], 5, seed=9).collect()}
    for rep in range(5):
        copies = [r for r in distinct for _ in range(np.random.default_rng([9, r.unit % (1 << 64)]).poisson(r["count"], 5)[rep])]
        for name in "ab":
            wins = [(p[name] > n[name]) + (p[name] == n[name]) / 2 for p in copies if p.label for n in copies if not n.label]
            assert abs(found[rep][f"auc_{name}"] - np.mean(wins)) < 1e-9


def test_means_spread_like_the_standard_error(spark):
    draw = np.random.default_rng(4).normal(10, 2, 400).round(1)
    values = spark.createDataFrame([(float(v),) for v in draw], "x double")
    means = np.array([r["mean"] for r in resampled_means(values, 600, seed=1).collect()])
    assert abs(means.mean() - draw.mean()) < 0.02
    assert abs(means.std() / (draw.std() / 20) - 1) < 0.12
