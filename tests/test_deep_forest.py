"""Trees without a depth limit, against the rows they were grown on and against plain trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_forest import plain_score

from keelson.operators import deep_forest
from keelson.operators.deep_forest import DeepForest, grow_deep_forest, grow_part
from keelson.operators.forest import resample_counts

FEATURES = ("a", "b", "c", "d")


@pytest.fixture(scope="module")
def sample(spark):
    draw = np.random.default_rng(5)
    x = np.stack([draw.permutation(250) for _ in FEATURES], axis=1)
    label = (x[:, 0] + 60 * draw.random(250) > 150).astype(int)
    rows = [(i, *map(float, v), int(y)) for i, (v, y) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, d double, label int").checkpoint()


def scores(forest, rows, depths=(None,)):
    return {r.id: r.scores for r in forest.scores(rows, "id", depths).collect()}


def test_part_equals_plain_tree_at_each_depth():
    draw = np.random.default_rng(3)
    x, y, n = draw.integers(0, 6, (80, 3)), draw.integers(0, 2, 80), draw.integers(1, 4, 80)
    counts = np.zeros((80, 2), dtype=np.int64)
    counts[np.arange(80), y] = n
    rows = [(tuple(v), label, times) for v, label, times in zip(x.tolist(), y.tolist(), n.tolist())]
    for depth in (0, 1, 3, None):
        feature, place, share, _ = grow_part(x.astype(np.uint8), counts, np.array([1.0, 1.5]), 3, np.random.default_rng(0), depth)
        child = 2 * np.cumsum(feature >= 0) - 1
        for v in x[:20]:
            node = 0
            while feature[node] >= 0:
                node = child[node] + (v[feature[node]] > place[node])
            assert share[node] == pytest.approx(plain_score(rows, (1.0, 1.5), 99 if depth is None else depth, tuple(v.tolist())))


@pytest.mark.parametrize("part_rows", [100_000, 100])
def test_whole_trees_know_their_rows(sample, monkeypatch, part_rows):
    """No two rows share a value, so each tree is right on all rows that it drew."""
    monkeypatch.setattr(deep_forest, "PART_ROWS", part_rows)
    found = scores(grow_deep_forest(sample, "id", FEATURES, 8), sample)
    for r in sample.select("id", "label", resample_counts("id", 8).alias("n")).collect():
        drawn = sum(k > 0 for k in r.n) / 8
        assert abs(found[r.id][0] - r.label) <= 1 - drawn + 1e-9


@pytest.mark.parametrize("part_rows", [100_000, 100])
def test_one_forest_scores_every_depth(sample, monkeypatch, part_rows):
    monkeypatch.setattr(deep_forest, "PART_ROWS", part_rows)
    whole = scores(grow_deep_forest(sample, "id", FEATURES, 6), sample, (1, 4, 6, None))
    for i, depth in enumerate((4, 6), 1):
        own = scores(grow_deep_forest(sample.repartition(3), "id", FEATURES, 6, depth), sample)
        assert {k: v[i] for k, v in whole.items()} == {k: v[0] for k, v in own.items()}
    assert len({v[3] for v in whole.values()}) == 7  # leaves of whole trees are pure


def test_kept_forest_scores_alike(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(deep_forest, "PART_ROWS", 90)
    forest = grow_deep_forest(sample, "id", FEATURES, 5, class_weights=(1.0, 2.0))
    forest.save(f"{tmp_path}/forest")
    assert scores(DeepForest.load(spark, f"{tmp_path}/forest"), sample) == scores(forest, sample)
    weight = forest.featureImportances
    assert sum(weight) == pytest.approx(1) and max(weight) == weight[0] > 0.4


def test_no_rows_and_one_class(sample):
    assert set(map(tuple, scores(grow_deep_forest(sample.limit(0), "id", FEATURES, 3), sample, (2, None)).values())) == {(0.5, 0.5)}
    ones = grow_deep_forest(sample.withColumn("label", F.lit(1)), "id", FEATURES, 3)
    assert set(map(tuple, scores(ones, sample).values())) == {(1.0,)}
