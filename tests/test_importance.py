from collections import Counter

from pyspark.sql import functions as F

from keelson.operators.importance import avg_rank, permuted_copies, shuffled_number, spearman


def test_permutation_keeps_values_and_moves_them(spark):
    rows = [(i, float(i % 7), float(i), i % 2) for i in range(300)] + [(300, None, 5.0, 1)]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    out = permuted_copies(df, "id", ["a", "b"], seed=7, repeats=2).collect()
    assert len(out) == len(rows) * 4
    orig = {r[0]: r for r in rows}
    for feat, other in (("a", "b"), ("b", "a")):
        for rep in (0, 1):
            copy = [r for r in out if r["feature"] == feat and r["repeat"] == rep]
            assert sorted(r["id"] for r in copy) == list(range(301))
            # the permuted column holds the same multiset of values
            assert Counter(r[feat] for r in copy) == Counter(x[1 if feat == "a" else 2] for x in rows)
            # the other column and the label stay with their row
            for r in copy:
                assert r[other] == orig[r["id"]][2 if other == "b" else 1]
                assert r["label"] == orig[r["id"]][3]
            moved = sum(r[feat] != orig[r["id"]][1 if feat == "a" else 2] for r in copy)
            assert moved > 200
    first = [r["b"] for r in sorted(out, key=lambda r: (r["feature"], r["repeat"], r["id"])) if r["feature"] == "b"]
    again = permuted_copies(df, "id", ["a", "b"], seed=7, repeats=2).filter(F.col("feature") == "b")
    assert first == [r["b"] for r in sorted(again.collect(), key=lambda r: (r["repeat"], r["id"]))]


def test_numbers_are_shuffled_one_to_one_and_evenly(spark):
    for n in (1, 2, 7, 64, 1000):
        seeds = 400 if n == 7 else 2
        rows = spark.range(n).withColumn("s", F.explode(F.sequence(F.lit(1), F.lit(seeds))))
        moved = rows.select("id", "s", shuffled_number(F.col("id"), n, F.col("s")).alias("to")).collect()
        for s in range(1, seeds + 1):
            assert sorted(r.to for r in moved if r.s == s) == list(range(n))
        if n == 7:  # each of the 49 moves is expected 57 times
            assert all(25 < times < 95 for times in Counter((r.id, r.to) for r in moved).values())


def test_ranks_and_spearman(spark):
    df = spark.createDataFrame([("a", 3.0, 30.0), ("b", 1.0, 10.0), ("c", 2.0, 2.0), ("d", 2.0, 40.0)],
                               "f string, x double, y double")
    ranks = {r["f"]: r["rx"] for r in avg_rank(df, "x", "rx").collect()}
    assert ranks == {"a": 1.0, "c": 2.5, "d": 2.5, "b": 4.0}
    rho = spearman(df, "x", "y").first()["spearman"]
    rx, ry = [1.0, 4.0, 2.5, 2.5], [2.0, 3.0, 4.0, 1.0]
    mx, my = sum(rx) / 4, sum(ry) / 4
    cov = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    want = cov / (sum((a - mx) ** 2 for a in rx) * sum((b - my) ** 2 for b in ry)) ** 0.5
    assert abs(rho - want) < 1e-12
