"""Trees grown together against a plain tree grown row by row."""

import random

import numpy as np
import pytest

from keelson.operators.forest import grow_trees, resample_counts

FEATURES = ("a", "b", "c")


def impurity(rows, weights):
    """Weighted Gini impurity times the weight of the rows."""
    mass = [sum(n for *_, y, n in rows if y == c) * weights[c] for c in (0, 1)]
    return sum(mass) - sum(m * m for m in mass) / sum(mass) if rows else 0.0


def plain_score(rows, weights, depth, x):
    """Share of class 1 where ``x`` ends up, in a tree grown on ``rows`` of (features, label, count)."""
    whole = impurity(rows, weights)
    mass = sum(weights[y] * n for *_, y, n in rows)
    splits = []
    for f in range(len(x)):
        for value in sorted({r[0][f] for r in rows})[:-1]:
            sides = [[r for r in rows if (r[0][f] > value) == above] for above in (False, True)]
            splits.append((round(sum(impurity(s, weights) for s in sides) / mass, 11), f, value, sides))
    best = min(splits, key=lambda s: s[:3], default=None)
    if depth == 0 or best is None or best[0] >= round(whole / mass, 11):
        return sum(weights[1] * n for *_, y, n in rows if y == 1) / mass
    _, f, value, sides = best
    return plain_score(sides[x[f] > value], weights, depth - 1, x)


@pytest.fixture(scope="module")
def sample(spark):
    draw = random.Random(11)
    rows = []
    for i in range(120):
        x = [draw.randrange(6), draw.randrange(3), draw.randrange(9)]
        rows.append((i, *map(float, x), int(x[0] + x[1] * (x[2] > 4) + draw.random() * 3 > 5)))
    frame = spark.createDataFrame(rows, "id long, a double, b double, c double, label int")
    return frame.withColumn("drawn", resample_counts("id", 4)).checkpoint()


def test_scores_equal_plain_trees(sample):
    weights = (1.0, 1.5)
    forest = grow_trees(sample, FEATURES, "drawn", 4, depth=3, class_weights=weights, per_node=3)
    rows = sample.collect()
    found = {r.id: r.scores for r in forest.scores(sample, ["id"]).collect()}
    for t in range(4):
        bag = [((r.a, r.b, r.c), r.label, r.drawn[t]) for r in rows if r.drawn[t]]
        assert [found[r.id][t] for r in rows] == pytest.approx([plain_score(bag, weights, 3, (r.a, r.b, r.c)) for r in rows])


def test_trees_do_not_depend_on_partitions(sample):
    one, many = (grow_trees(sample.repartition(n), FEATURES, "drawn", 4) for n in (1, 9))
    assert np.array_equal(one.feature, many.feature) and np.array_equal(one.threshold, many.threshold)
    assert np.array_equal(one.share, many.share)


def test_resamples_leave_out_a_third(spark):
    drawn = np.array([r[0] for r in spark.range(2000).select(resample_counts("id", 5)).collect()])
    assert drawn.mean() == pytest.approx(1, abs=0.05) and (drawn == 0).mean() == pytest.approx(0.368, abs=0.02)


def test_no_rows_and_one_class(sample):
    empty = grow_trees(sample.limit(0), FEATURES, "drawn", 4)
    assert (empty.feature == -1).all() and {tuple(r.scores) for r in empty.scores(sample, ["id"]).collect()} == {(0.5,) * 4}
    same = grow_trees(sample.filter("label = 1"), FEATURES, "drawn", 4)
    assert {tuple(r.scores) for r in same.scores(sample, ["id"]).collect()} == {(1.0,) * 4}
