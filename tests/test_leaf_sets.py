import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelson.operators import importance, models
from keelson.operators.importance import permuted_copies, permuted_scores
from keelson.operators.leaf_sets import LeafSets


@pytest.fixture(scope="module")
def forest(spark):
    rows = [(i, float(i % 7), float(i * i % 11), float(i % 2), int(i * 37 % 10 + i % 7 > 8)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, label int")
    return df, models.fit_forest(df, ["a", "b", "c"], trees=20)


def test_scores_equal_those_of_the_permuted_copies(forest):
    df, model = forest
    copies = permuted_copies(df, "id", ["c", "a"], seed=7, repeats=3)
    want = models.predict(model, copies, ["a", "b", "c"], ("feature", "repeat", "label")).drop("prediction").toPandas()
    found = permuted_scores(LeafSets.of(df.sparkSession, model), df, "id", ["a", "b", "c"], ["c", "a"], seed=7, repeats=3).toPandas()
    order = ["feature", "repeat", "label", "score"]
    assert len(found) == 1800 and found["score"].nunique() > 20
    pd.testing.assert_frame_equal(*(x.round(12).sort_values(order).reset_index(drop=True)[order] for x in (found, want)), check_dtype=False)


def test_rows_are_not_copied_for_each_feature(forest, monkeypatch):
    """A row goes to its task once for each repeat, however many features are permuted."""
    df, model = forest
    seen = df.sparkSession.sparkContext.accumulator(0)
    paired = importance._with_donors

    def counted(*args):
        return paired(*args).filter(F.udf(lambda _: seen.add(1) or True, "boolean")("repeat"))

    monkeypatch.setattr(importance, "_with_donors", counted)
    assert permuted_scores(LeafSets.of(df.sparkSession, model), df, "id", ["a", "b", "c"], ["a", "b", "c"], repeats=2).count() == 1800
    assert seen.value == 600


def test_deeper_trees_are_refused():
    leaves = [{"tree": 0, "id": i, "left": -1, "right": -1, "feature": -1, "threshold": None, "share": 0.5} for i in range(33)]
    with pytest.raises(ValueError, match="more than 32 leaves"):
        LeafSets.from_nodes(pd.DataFrame(leaves), features=1, trees=1)
