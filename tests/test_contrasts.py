"""Words, translation gaps and change points against plain versions; all statements and rates are made up for the test."""

import datetime as dt
import math
import random
import re
from collections import Counter
from statistics import fmean

import pytest

from keelson.operators import contrasts


def test_keyness_equals_a_plain_count(spark):
    docs = [("A", "en", "Peace, peace and TRADE"), ("A", "en", "trade2trade été"), ("B", "en", "war and peace"), ("C", "en", ""), ("C", "en", "War"),
            ("A", "fr", "la paix"), ("D", "zh", "12 !"), ("B", "zh", "和平"), ("A", "EN", "peace")]
    counts = {}
    for source, lang, text in docs:
        counts.setdefault((source, lang), Counter()).update(w.lower() for w in re.findall(r"[^\W\d_]+", text))
    expected = {}
    for (source, lang), own in counts.items():
        others = sum((c for (s, l), c in counts.items() if l == lang and s != source), Counter())
        size, rest = own.total(), others.total()
        for word in own | others if size and rest else ():
            n, m = own[word], others[word]
            share = (n + m) / (size + rest)
            score = 2 * sum(x * math.log(x / (y * share)) for x, y in ((n, size), (m, rest)) if x)
            expected[source, lang, word] = n, m, score if n / size >= m / rest else -score
    found = {(r.source, r.lang, r.word): (r.n, r.n_others, r.keyness) for r in contrasts.keyness(spark.createDataFrame(docs, "source string, lang string, text string")).collect()}
    assert found.keys() == expected.keys() and {lang for _, lang, _ in found} == {"en"}
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, abs=6e-5), key


RATES = "source string, event_id string, lang string, measure string, rate double"


def test_translation_gap_takes_events_in_both_languages(spark):
    rows = [("A", f"e{i}", "en", "hedging", r) for i, r in enumerate((1.0, 2.0, 3.0))] + [("A", f"e{i}", "ko", "hedging", r) for i, r in enumerate((3.0, 5.0, 7.0))]
    rows += [("A", "e0", "en", "hedging", 3.0), ("A", "e9", "en", "hedging", 90.0), ("A", "e8", "ko", "hedging", 90.0), ("A", "", "en", "hedging", 50.0),
             ("A", "", "ko", "hedging", 50.0), ("B", "e0", "ko", "hedging", 50.0), ("A", "e1", "fr", "hedging", 4.0)]
    found = {r.lang: r for r in contrasts.translation_gap(spark.createDataFrame(rows, RATES)).collect()}
    assert found.keys() == {"ko", "fr"}
    ko = found["ko"]  # English rates 2, 2, 3 and Korean ones 3, 5, 7
    assert (ko.n_events, ko.mean_original, ko.gap, ko.r) == (3, 5.0, pytest.approx(8 / 3, abs=1e-6), pytest.approx(math.sqrt(3) / 2, abs=1e-6))
    assert (found["fr"].n_events, found["fr"].gap, found["fr"].r) == (1, 2.0, None)


def best_cut(points):
    spread = lambda x: sum((v - fmean(x)) ** 2 for v in x)
    cuts = [(round(1 - (spread(points[:k]) + spread(points[k:])) / spread(points), 6), -k) for k in range(2, len(points) - 1)]
    return max(cuts)


def test_change_points_equal_a_search_of_all_cuts(spark):
    draw = random.Random(3)
    series = {"step": [1.0, 1.0, 1.0, 5.0, 5.0], "tie": [1.0, 1.0, 3.0, 3.0, 1.0, 1.0], "short": [1.0, 2.0, 3.0], "flat": [2.0] * 6,
              **{f"r{i}": [draw.randrange(400) / 4 for _ in range(draw.randrange(4, 12))] for i in range(20)}}
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i // 2)  # two events share a date
    calendar = spark.createDataFrame([(f"e{i}", "t", day(i), i) for i in reversed(range(12))], "event_id string, topic string, event_date date, event_ord int")
    rows = [(s, f"e{i}", "en", "hedging", p + d) for s, points in series.items() for i, p in enumerate(points) for d in (-0.5, 0.5)] + [("step", "unknown", "en", "hedging", 99.0)]
    found = {r.source: r for r in contrasts.change_points(spark.createDataFrame(rows, RATES), calendar).collect()}
    assert found.keys() == series.keys() - {"short", "flat"}
    for source, r in found.items():
        points = series[source]
        explained, k = best_cut(points)
        assert (r.n_events, r.change_event_id, r.change_date) == (len(points), f"e{-k}", day(-k)), source
        assert (r.explained, r.mean_before, r.mean_after) == pytest.approx((explained, fmean(points[:-k]), fmean(points[-k:])), abs=2e-6)
