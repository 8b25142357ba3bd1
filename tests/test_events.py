"""Documents and listed statements of calendar events, on cases made up for the test."""

import datetime as dt

import pytest

from keelson.operators import events, relational

DAY = dt.date(2024, 5, 10)


@pytest.fixture(scope="module")
def calendar(spark):
    rows = [("e1", 1, "strait", DAY, 3, ["Harbour blockade talks", "ship of state"]), ("e2", 2, "ai_rules", DAY, 3, ["Safety charter"]),
            ("e3", 3, "strait", DAY, 3, []), ("e4", 4, "other", DAY, 3, ["harbour"])]
    return spark.createDataFrame(rows, "event_id string, event_ord int, topic string, event_date date, window_days int, keywords array<string>")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([("topic_term", "strait", "Strait"), ("topic_term", "ai_rules", "ai"), ("topic_term", "ai_rules", "model")],
                                 "lexicon string, topic string, term string")


def test_candidates_are_ranked_official_first_then_near(spark, calendar, lexicon):
    at = lambda n: DAY + dt.timedelta(n)
    rows = [("S", 1, "On the HARBOUR", at(0)), ("S", 2, "Statement on the harbour", at(8)), ("S", 2, "Statement on the harbour", at(-2)),
            ("S", 3, "Spokesperson on the harbour", at(2)), ("S", 4, "The harbour", at(9)), ("S", 5, "The harbour", None),
            ("S", 6, "They said it again", at(0)), ("S", 7, "AI, now", at(-8)), ("T", 1, "Strait news", at(1)), ("S", 1, "A harbour", at(0))]
    listed = spark.createDataFrame(rows, "source string, seq long, title string, listed_on date")
    found = {(r.source, r.event_id, r.seq): (r.rank_in_event, r.days_off, r.title) for r in events.page_candidates(listed, calendar, lexicon).collect()}
    # Statement 6 has "ai" only inside a word; e4 is another topic's event with the same keyword.
    harbour = {2: (1, -2, "Statement on the harbour"), 3: (2, 2, "Spokesperson on the harbour"), 1: (3, 0, "A harbour")}
    assert found == {**{("S", e, seq): place for e in ("e1", "e4") for seq, place in harbour.items()}, ("S", "e2", 7): (1, -8, "AI, now"),
                     ("T", "e1", 1): (1, 1, "Strait news"), ("T", "e3", 1): (1, 1, "Strait news")}


def test_ranks_of_one_large_group_span_ranges(spark):
    rows = [("g", f"t{i * 37 % 1000:03d}", i % 3) for i in range(1000)] + [(None, "x", 0)]
    frame = spark.createDataFrame(rows, "g string, title string, k int")
    order = [frame.k.desc(), "title"]
    ranged = relational.in_ranges(frame, ["g", *order], 6).groupBy("_range").count().count()
    found = relational.sequence_number(frame, order, "n", ["g"], ranges=6).collect()
    assert ranged > 3 and len(found) == 1001
    wanted = sorted((r for r in rows if r[0]), key=lambda r: (-r[2], r[1]))
    assert [(r.g, r.title, r.k) for r in sorted(found, key=lambda r: r.n) if r.g] == wanted


TEXTS = {
    "both": ("strait", "Strait", "The blockade holds."), "no topic term": ("strait", "News", "The blockade of the harbour."),
    "no phrase": ("strait", "Strait", "Fish prices."), "two phrases": ("strait", "x", "strait ship blockade"),
    "once in text": ("ai_rules", "Safety", "A model."), "twice in text": ("ai_rules", "Safety", "A model of a model."),
    "in title": ("ai_rules", "Model safety", ""), "inside a word": ("ai_rules", "Safety", "They said it again: models"),
}


def documents(spark):
    rows = [("S", name, topic, title, text, DAY) for name, (topic, title, text) in TEXTS.items()]
    return spark.createDataFrame(rows, "source string, url string, topic string, title string, text string, date date")


def test_relevance_needs_topic_and_phrase(spark, calendar, lexicon):
    found = {(r.url, r.event_id): r.phrases_passed for r in events.relevant_documents(documents(spark), calendar, lexicon).collect()}
    assert found == {("both", "e1"): 1, ("two phrases", "e1"): 2, ("twice in text", "e2"): 1, ("in title", "e2"): 1, ("inside a word", "e2"): 1}


def test_each_selection_rule(spark, calendar, lexicon):
    rows = events.selection_rules(documents(spark), calendar, lexicon).where("event_id in ('e1', 'e2')").collect()
    found = {r.url: (r.title_rule, r.text_rule, r.anchor_rule, r.phrase_rule) for r in rows}
    assert found == {
        "both": (True, True, False, True), "no topic term": (False, True, False, False), "no phrase": (True, False, False, False),
        "two phrases": (False, True, True, True), "once in text": (True, True, True, False), "twice in text": (True, True, True, True),
        "in title": (True, False, False, True), "inside a word": (True, False, True, True)}
    assert all(r.n_accepting == sum(r[3:7]) for r in rows)
