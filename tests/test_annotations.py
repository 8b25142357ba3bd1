import json

import pytest

from keelson.operators.annotations import ANNOTATION_SCHEMA, parse_annotations
from keelson.plans.text import annotation_agreement, annotation_parse, docs, mutuality
from keelson.sources.tables import Tables

FIELDS = [f.name for f in ANNOTATION_SCHEMA.fields]
NUMBERS = ("stance_strength", "mutuality_tone")


def _parse(response):
    start, end = response.find("{"), response.rfind("}")
    if start < 0 or end < start:
        return None, False
    try:
        obj = json.loads(response[start:end + 1])
    except ValueError:
        return {}, False
    for k in NUMBERS:
        obj |= {k: int(obj[k])} if isinstance(obj.get(k), str) else {}
    ok = all(k in obj for k in FIELDS) and isinstance(obj["stance_strength"], int) and 1 <= obj["stance_strength"] <= 5
    return obj, ok


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_parse_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    rows = annotation_parse(spark, root).collect()
    assert len(rows) == Tables(spark, root).annotations.count()
    for r in rows:
        obj, ok = _parse(r["response"] or "")
        assert r["valid"] == ok
        assert r["raw"] == (r["response"] if obj is None else None)
        assert [r[k] for k in FIELDS] == [(obj or {}).get(k) for k in FIELDS]


def test_most_stored_answers_are_valid(spark, data_dir):
    rows = annotation_parse(spark, data_dir).collect()
    assert sum(r["valid"] for r in rows) > len(rows) / 2


def test_forms_of_answers(spark):
    # Answers made up for this test.
    good = {"framing": "a {shared} \"matter\"", "blame_target": None, "stance_strength": 2, "mutuality_tone": "5", "subtle_hedging": ""}
    text = json.dumps(good)
    cases = [(text, True), (f"```json\n{text}\n```", True), (f"{text}\n{text}", False), (f"{text},{text}", False), (text[:-20], False),
             (text.replace(": 2", ": 6"), False), ("{}", False), ("no answer", False), ("", False), (None, False)]
    rows = parse_annotations(spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, response string")).orderBy("i").collect()
    assert [r["valid"] for r in rows] == [c[1] for c in cases]
    assert [rows[1][k] for k in FIELDS] == [good["framing"], None, 2, 5, ""]
    assert rows[7]["raw"] == "no answer" and rows[2]["raw"] is None


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_agreement_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    rates = {(r["source"], r["url"]): r["rate"] for r in mutuality(t, docs(t)).collect()}
    tones = {}
    for r in t.annotations.collect():
        obj, ok = _parse(r["response"] or "")
        if ok and obj["mutuality_tone"] is not None:
            tones.setdefault((r["source"], r["url"]), set()).add(obj["mutuality_tone"])
    out = annotation_agreement(spark, root).collect()
    assert len(out) == len(rates)
    per_source = {}
    for r in out:
        key = (r["source"], r["url"])
        rate, tone = rates[key], tones.get(key, ())
        want = None if rate is None or len(tone) != 1 else (rate >= 5) == (min(tone) >= 4)
        assert r["agrees"] == want
        assert r["review"] == (want is False)
        if want is not None:
            per_source.setdefault(r["source"], []).append(want)
    assert which == "odd_dir" or per_source
    for r in out:
        votes = per_source.get(r["source"])
        assert r["source_agreement"] == (round(sum(votes) / len(votes), 2) if votes else None)
