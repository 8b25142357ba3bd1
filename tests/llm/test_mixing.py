from collections import defaultdict

import pytest
from cases import PROSE, odd_texts
from pyspark.sql import functions as F

from keelson.llm import mixing

LEVELS = ("domain", "lang", "source")


def plain_budgets(leaves, weights, total, epochs):
    """leaves: {path: tokens}; fills children up one by one until nothing is left over."""
    budgets = {}

    def capacity(prefix):
        return sum(t * epochs for path, t in leaves.items() if path[: len(prefix)] == prefix)

    def share(prefix, given):
        if len(prefix) == len(LEVELS):
            budgets[prefix] = given
            return
        level = LEVELS[len(prefix)]
        children = {path[: len(prefix) + 1] for path in leaves if path[: len(prefix)] == prefix}
        weight = {c: weights.get(level, {}).get(c[-1], 1.0) for c in children}
        done = {}
        while True:
            loose = [c for c in children if c not in done]
            left, weight_left = given - sum(done.values()), sum(weight[c] for c in loose)
            full = [c for c in loose if capacity(c) <= left * weight[c] / weight_left + 1e-9]
            if not full:
                break
            done |= {c: capacity(c) for c in full}
        for c in children:
            share(c, done[c] if c in done else left * weight[c] / weight_left)

    share((), min(total, capacity(())))
    return budgets


@pytest.mark.parametrize("total", [100.0, 900.0, 2000.0, 9000.0])
def test_budgets_equal_plain_sharing(spark, total):
    leaves = {("web", "en", "a"): 500, ("web", "en", "b"): 20, ("web", "fr", "a"): 10, ("web", None, "c"): 50, ("books", "en", "a"): 30, ("books", "de", None): 200}
    weights = {"domain": {"web": 1.0, "books": 3.0}, "lang": {"en": 2.0}}
    table = spark.createDataFrame([(*path, n) for path, n in leaves.items()], "domain string, lang string, source string, tokens long")
    found = {(r.domain, r.lang, r.source): r.budget for r in mixing.leaf_budgets(table, LEVELS, weights, total, 2.0).collect()}
    assert found == pytest.approx(plain_budgets(leaves, weights, total, 2.0))


def test_leaves_take_their_budgets(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("epoch", F.lit("other"))
    levels, weights = ("lang", "source"), {"lang": {"en": 1.0, "fr": 1.0, "de": 0.0, "es": 2.0}}
    words = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")).alias("n")
    leaves = docs.groupBy(*levels).agg(F.sum(words).alias("tokens"), F.max(words).alias("longest"))
    budgets = {(r.lang, r.source): r for r in mixing.leaf_budgets(leaves, levels, weights, epochs=3.0).collect()}
    rows = mixing.mix(docs, levels, weights, epochs=3.0).select("doc_id", *levels, "epoch", words).collect()
    taken, seen = defaultdict(int), set()
    for r in rows:
        taken[r.lang, r.source] += r.n
        assert (r.doc_id, r.epoch) not in seen
        seen.add((r.doc_id, r.epoch))
    assert all(epoch == 1 or (key, epoch - 1) in seen for key, epoch in seen)
    assert {lang for lang, _ in taken} == {"en", "fr", "es"}
    for leaf, row in budgets.items():
        assert row.budget - 1e-6 <= taken[leaf] <= row.budget + row.longest, leaf
    again = mixing.mix(docs.repartition(7), levels, weights, epochs=3.0).select("doc_id", "epoch").collect()
    assert {tuple(r) for r in again} == seen


def test_odd_rows(spark):
    rows = [(i, t, None if i % 3 else "en", "s") for i, t in enumerate(odd_texts())] + [(1, PROSE, "en", "s"), (1, PROSE, "en", "s"), (None, PROSE, None, None)]
    docs = spark.createDataFrame(rows, "leaf long, text string, lang string, source string")
    mixed = mixing.mix(docs, ("lang", "source"), {}, epochs=1.0)
    assert mixed.columns == [*docs.columns, "epoch"]
    assert mixed.count() == len(rows)
    assert mixing.mix(docs.limit(0), ("lang", "source"), {}).count() == 0
