import random

import pytest
from pyspark.sql import functions as F

from keelson.functions.text import url_date, written_date
from keelson.operators import corpus as cp
from keelson.operators import relational as rel


def test_content_dedup_ignores_case_and_space(spark):
    rows = [(1, "a", "u1", "live_scrape", "Hello   World\n again"),
            (2, "b", "u2", "archive", "hello world again"),
            (3, "a", "u0", "backup", " HELLO WORLD AGAIN "),
            (4, "c", "u4", "live_scrape", "   "),                  # empty key: dropped
            (5, "c", "u5", None, "something else")]
    df = spark.createDataFrame(rows, "id long, source string, url string, collected_via string, text string")
    out = {r["content_key"]: r for r in cp.content_dedup(df).collect()}
    assert set(out) == {"hello world again", "something else"}
    best = out["hello world again"]
    assert (best["id"], best["n_copies"]) == (1, 3)


def test_content_key_uses_opening_text(spark):
    long_a = "x" * 400 + " tail one"
    long_b = "X" * 400 + " tail two"
    df = spark.createDataFrame([(1, "s", "u", "backup", long_a), (2, "s", "v", "backup", long_b)],
                               "id long, source string, url string, collected_via string, text string")
    assert cp.content_dedup(df).count() == 1


def test_canonical_dedup(spark):
    rows = [(1, "https://Example.org/statements/a/?x=1#top", "2024-01-02"),
            (2, "http://example.org/statements/a", "2024-01-01"),
            (3, "https://archive.example.org/web/20240101000000/https://example.org/statements/a/", "2024-01-03"),
            (4, "https://www.example.org/statements/a", "2024-01-01")]
    df = spark.createDataFrame(rows, "page_id long, url string, fetched_at string")
    out = {r["url_key"]: r for r in cp.canonical_dedup(df).collect()}
    assert set(out) == {"example.org/statements/a", "www.example.org/statements/a"}
    assert (out["example.org/statements/a"]["page_id"], out["example.org/statements/a"]["n_pages"]) == (2, 3)


def test_clean_paragraphs(spark):
    text = "Title Here\n\nShare this page\nFirst  para text\nSecond\nFirst  para text again"
    corpus = spark.createDataFrame([("s", "u", "Title  Here", text)], "source string, url string, title string, text string")
    lexicon = spark.createDataFrame([("boilerplate", "Share this")], "lexicon string, term string")
    r = cp.clean_paragraphs(corpus, lexicon, prefix=10).first()
    assert r["clean_text"].split("\n") == ["First para text", "Second"]
    assert r["n_paragraphs"] == 2


def test_latest_per_key_order_free(spark):
    rows = [("A", 1, 10.0, 1), ("A", 1, 11.0, 3), ("A", 1, 9.0, 2), ("B", 1, None, 1), ("B", 1, 5.0, 1)]
    df = spark.createDataFrame(rows, "k string, d int, v double, t int")
    out = {(r["k"], r["d"]): (r["v"], r["t"]) for r in rel.latest_per_key(df, ["k", "d"], "t").collect()}
    assert out == {("A", 1): (11.0, 3), ("B", 1): (5.0, 1)}
    rev = rel.latest_per_key(df.orderBy(F.desc("t")).repartition(3), ["k", "d"], "t")
    assert {(r["k"], r["d"]): (r["v"], r["t"]) for r in rev.collect()} == out


def test_every_event_gets_its_documents_beyond_fifty_events(spark):
    """Each of 60 events wants all documents and takes one; the last ones wait through many rounds."""
    pairs = [("s", f"u{d:02d}", f"e{e:02d}", e, d) for e in range(60) for d in range(60)]
    cand = spark.createDataFrame(pairs, "source string, url string, event_id string, event_ord int, _key int")
    found = {r.event_id: r.url for r in cp.capped_assignment(cand, cap=1).collect()}
    assert found == {f"e{i:02d}": f"u{i:02d}" for i in range(60)}


def claimed_in_turn(pairs, cap):
    """The rule itself: events in calendar order, each taking its best documents that are still free."""
    taken, found = set(), {}
    for source, order, event in sorted({(s, o, e) for s, _, e, o, _ in pairs if o is not None}):
        free = sorted({(k, u) for s, u, e, _, k in pairs if (s, e) == (source, event) and (s, u) not in taken})[:cap]
        for rank, (_, url) in enumerate(free, 1):
            taken.add((source, url))
            found[source, url] = (event, rank)
    return found


@pytest.mark.parametrize("cap", [1, 3])
def test_claims_equal_the_rule_applied_in_turn(spark, cap):
    """Overlapping events of two sources, one with most documents, with ties, repeated pairs and an event without a place."""
    draw = random.Random(cap)
    pairs = [("big" if d % 5 else "small", f"u{d:03d}", f"e{e}", e // 2, abs(d // 12 - e) + draw.randrange(2))
             for d in range(150) for e in range(12) if abs(d // 12 - e) < 3]
    pairs += pairs[:40] + [("big", "u001", "later", None, 0)]
    cand = spark.createDataFrame(pairs, "source string, url string, event_id string, event_ord int, _key int").repartition(5)
    found = {(r.source, r.url): (r.event_id, r.rank_in_event) for r in cp.capped_assignment(cand, cap=cap).collect()}
    assert found == claimed_in_turn(pairs, cap)
    assert cp.capped_assignment(cand.limit(0)).count() == 0


def test_written_and_address_dates(spark):
    texts = {"Issued on March 31st 2025.": "2025-03-31", "31 March 2025": "2025-03-31", "the 3rd of Sept. 2024": "2024-09-03",
             "Dec 5, 2023 and 6 May 2024": "2023-12-05", "31 June 2024, then 1 July 2024": "2024-07-01", "In May 2024": None,
             "marches 12 2024": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", written_date("t").cast("string").alias("d")).collect()
    assert {r.t: r.d for r in rows} == texts
    urls = {"https://a.example/talks-31-03-25": "2025-03-31", "https://a.example/talks-5-october-2023/": "2023-10-05",
            "https://a.example/2024/02/29/talks": "2024-02-29", "https://a.example/2023/02/29/talks": None,
            "https://a.example/statements/2023/talks-98": None, None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", url_date("u").cast("string").alias("d")).collect()
    assert {r.u: r.d for r in rows} == urls


def test_statement_dates_name_their_place(spark):
    pages = spark.createDataFrame([
        (1, "https://a.example/x-1-1-2020", page("<time datetime='2024-05-06'>x</time>", "Talks of 7 May 2024")),
        (2, "https://a.example/x-1-1-2020", page("<p>8 May 2024</p>", "Talks (May 7th, 2024)")),
        (3, "https://a.example/x-1-1-2020", page("<p>8 May 2024</p>")),
        (4, "https://a.example/x", page("<p>May 8th <b>2024</b></p>")),
        (5, None, page("<p>No date.</p>")), (6, None, None)], "page_id long, url string, html string")
    found = {r.page_id: (str(r.pub_date), r.rule) for r in cp.statement_dates(pages).collect()}
    assert found == {1: ("2024-05-06", "time"), 2: ("2024-05-07", "title"), 3: ("2020-01-01", "url"),
                     4: ("2024-05-08", "text"), 5: ("None", None), 6: ("None", None)}


def page(body, title="Statement on the strait"):
    return f"<html><head><title>{title}</title></head><body>{body}</body></html>"


def test_nested_containers_keep_their_text(spark):
    inner = "<p>First.</p><div class='box'><p>Second.</p><div><p>Third.</p></div></div><p>Fourth.</p>"
    pages = spark.createDataFrame([
        (1, "s", "a", page(f"<div class='content'>{inner}</div><p>After.</p>")),
        (2, "s", "b", page(f"<article>{inner}")),
        (3, "s", "c", page("<p>No container.</p>")),
    ], "page_id long, source string, url string, html string")
    found = {r.page_id: r.body for r in cp.page_bodies(pages).collect()}
    assert found[1] == found[2] == "First.\nSecond.\nThird.\nFourth." and not found[3]


def test_pages_survive_a_failed_first_fetch_and_must_name_the_event(spark, tmp_path):
    import datetime as dt

    from keelson.plans.corpus import pages_to_documents

    day, words = dt.date(2024, 5, 1), "The strait stays open to all ships. " * 10
    make = lambda text: page(f"<time datetime='2024-05-02'></time><article><p>{text}</p></article>", "Statement")
    pages = [(1, "S", "https://x.org/statements/a", dt.datetime(2024, 5, 2), 500, make("Error. " * 50)),
             (2, "S", "https://x.org/statements/a", dt.datetime(2024, 5, 3), 200, make(words + "Blockade of the harbour.")),
             (3, "S", "https://x.org/statements/b", dt.datetime(2024, 5, 3), 200, make(words + "Fish prices.")),
             (4, "S", "https://x.org/statements/c", dt.datetime(2024, 5, 3), 200, make("Blockade of the harbour. " * 20).replace("the strait", "it"))]
    spark.createDataFrame(pages, "page_id long, source string, url string, fetched_at timestamp, http_status int, html string").write.parquet(f"{tmp_path}/raw_pages.parquet")
    spark.createDataFrame([("e1", "strait", "Blockade", day, 7, ["Blockade harbour talks"], 1)],
                          "event_id string, topic string, name string, event_date date, window_days int, keywords array<string>, event_ord int").write.parquet(f"{tmp_path}/calendar.parquet")
    spark.createDataFrame([("topic_term", "strait", "en", "strait", None, 1)],
                          "lexicon string, topic string, lang string, term string, weight int, ord int").write.parquet(f"{tmp_path}/lexicon.parquet")
    found = pages_to_documents(spark, str(tmp_path)).collect()
    assert [(r.id, r.url) for r in found] == [("S-e1-1", "x.org/statements/a")] and "Blockade" in found[0].text
