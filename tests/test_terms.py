"""The term finder against plain string searches, on texts made up for the test."""

import random
import re

from pyspark.sql import functions as F

from keelson.operators import terms as tm


def starts(text, term, overlapping):
    found, at = [], text.find(term)
    while at >= 0:
        found.append(at)
        at = text.find(term, at + (1 if overlapping else len(term)))
    return found


def expected(text, terms, overlapping=False):
    return {t: (starts(text, t, overlapping), bool(re.search(rf"(?<!\w)(?={re.escape(t)}(?!\w))", text)))
            for t in terms if t in (text or "")}


def found(row):
    return {p.term: (p.starts, p.whole) for p in row}


def test_places_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(tm, "TERMS_AT_ONCE", 3)  # several parts
    rng = random.Random(5)
    terms = ["a", "aa", "ab a", "b", "a b", "aba", "é", "_a", "😀a"]
    texts = ["".join(rng.choice("aab é_😀") for _ in range(rng.randrange(40))) for _ in range(60)] + ["", "aaaa", "ab ab ab a"]
    finder = tm.TermFinder(spark.createDataFrame([(t,) for t in [*terms, "a", "", None]], "term string"))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "id int, text string")
    rows = docs.select("id", finder.places("text").alias("own"), finder.places("text", overlapping=True).alias("every"), finder.count("text").alias("n"))
    for r in rows.collect():
        text = texts[r.id] if r.id >= 0 else ""
        assert found(r.own) == expected(text, terms) and found(r.every) == expected(text, terms, True), text
        assert r.n == sum(len(s) for s, _ in expected(text, terms).values())


def test_groups_and_an_empty_lexicon(spark):
    terms = spark.createDataFrame([("en", "peace"), ("fr", "paix"), (None, "x")], "lang string, term string")
    docs = spark.createDataFrame([("en", "peace paix x"), ("fr", "peace paix x"), ("de", "peace"), (None, "peace")], "lang string, text string")
    own = docs.select("lang", tm.TermFinder(terms, "lang").terms("text", "lang").alias("t"))
    assert {r.lang: r.t for r in own.collect()} == {"en": ["peace"], "fr": ["paix"], "de": [], None: []}
    assert docs.select(tm.TermFinder(terms.limit(0)).terms("text").alias("t")).where(F.size("t") > 0).count() == 0
