"""Corpus construction: fetched pages to dated, de-duplicated statement
documents tied to calendar events.

Per-site rules are expressions over the page columns. Every "first per
key" step is a grouped minimum of a struct (partial aggregation before
the shuffle), so a key shared by a third of all rows does not make one
hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import bounded_broadcast
from ..functions.text import (MONTHS, collapse_ws, first_inner, iso_date, remove_elements, strip_tags,
                              url_date, url_origin, written_date)

ARTICLE_FIELDS = ("id", "source", "topic", "event_id", "event_name", "date", "title", "url", "lang", "text",
                  "collected_via")
ARTICLE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ARTICLE_FIELDS])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], count_as: str | None = None) -> DataFrame:
    """The first row of each key in ``order`` (ascending), as a grouped
    minimum of (order, row); optionally with the key's row count."""
    others = [x for x in df.columns if x not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(x) for x in others]).alias("_row"))
    aggs = [F.min(packed).alias("_m")]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_m._row")[x].alias(x) for x in others], *([count_as] if count_as else []))


# ---------------------------------------------------------------- records to corpus

def conform_records(records: DataFrame) -> DataFrame:
    """The fixed record fields as strings; absent fields become ''."""
    cols = [F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) if f in records.columns else F.lit("").alias(f)
            for f in ARTICLE_FIELDS]
    return records.select(*cols)


def build_corpus(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """One record per (source, url): the smallest id, then smallest text;
    dates typed (null unless a real YYYY-MM-DD); calendar order attached."""
    recs = first_by(conform_records(records), ["source", "url"], [F.col("id"), F.col("text")])
    cal = bounded_broadcast(calendar.select("event_id", "event_ord"))
    out = recs.join(cal, "event_id", "left").withColumn("date", iso_date("date"))
    return out.select("id", "source", "topic", "event_id", "event_ord", "event_name", "date", "title", "url",
                      "lang", "text", "collected_via")


def read_records(spark, paths: Sequence[str]) -> DataFrame:
    """Records from JSON files, one to a line, with the fixed fields."""
    return conform_records(spark.read.schema(ARTICLE_SCHEMA).json(list(paths)))


def corpus_manifest(corpus: DataFrame) -> DataFrame:
    """Counts in total, by source and by topic: documents, distinct events,
    floored mean length and empty texts, from one grouping-sets pass."""
    n_chars = F.coalesce(F.length("text"), F.lit(0))
    g = corpus.withColumn("_len", n_chars).groupingSets([[], ["source"], ["topic"]], "source", "topic").agg(
        F.count("*").alias("docs"),
        F.count_distinct(F.when(F.col("event_id") != "", F.col("event_id"))).alias("events"),
        F.floor(F.avg("_len")).cast("long").alias("mean_chars"),
        F.count_if(n_chars == 0).alias("empty_texts"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 3, "total").when(F.col("_g") == 1, "source").otherwise("topic")
    value = F.when(F.col("_g") == 3, "all").when(F.col("_g") == 1, F.col("source")).otherwise(F.col("topic"))
    return g.select(level.alias("level"), value.alias("value"), "docs", "events", "mean_chars", "empty_texts")


def topic_terms(lexicon: DataFrame, trim: bool = False) -> DataFrame:
    """(topic, terms) from 'topic_term' rows, lower-cased."""
    term = F.lower(F.col("term"))
    if trim:
        term = F.trim(term)
    return (lexicon.filter((F.col("lexicon") == "topic_term") & F.col("term").isNotNull())
            .groupBy("topic").agg(F.array_distinct(F.collect_list(term)).alias("terms")))


def _hits(text: Column, terms: Column) -> Column:
    return F.exists(terms, lambda t: F.contains(text, t))


def clean_corpus(corpus: DataFrame, lexicon: DataFrame, long_chars: int = 6000, min_chars: int = 200) -> DataFrame:
    """Keep on-topic documents; trim texts over ``long_chars`` to matching
    paragraphs with the paragraph before each, when the trimmed text stays
    on topic and has at least ``min_chars`` characters."""
    j = corpus.join(F.broadcast(topic_terms(lexicon)), "topic", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast("array<string>")))
    on_topic = _hits(F.lower("text"), F.col("terms"))
    kept = j.filter(on_topic)
    paras = F.split(F.col("text"), "\n")
    hit = F.transform(paras, lambda p: _hits(F.lower(p), F.col("terms")))
    keep = F.filter(paras, lambda p, i: F.try_element_at(F.col("_hit"), i + 1)
                    | F.coalesce(F.try_element_at(F.col("_hit"), i + 2), F.lit(False)))
    t = kept.withColumn("_hit", F.when(F.length("text") > long_chars, hit))
    t = t.withColumn("_trim", F.when(F.col("_hit").isNotNull(), F.array_join(keep, "\n")))
    use = (F.col("_trim").isNotNull() & _hits(F.lower("_trim"), F.col("terms"))
           & (F.length("_trim") >= min_chars))
    out = t.withColumn("text_out", F.when(use, F.col("_trim")).otherwise(F.col("text")))
    return out.select("source", "url", "id", F.col("text_out").alias("text"),
                      F.length("text_out").alias("n_chars"),
                      (use & (F.col("_trim") != F.col("text"))).alias("trimmed"))


def content_key(text: Column, prefix: int = 400) -> Column:
    return F.substring(F.lower(collapse_ws(text)), 1, prefix)


COLLECTED_RANK = {"live_scrape": 1, "backup": 2, "archive": 3}


def content_dedup(corpus: DataFrame, prefix: int = 400) -> DataFrame:
    """One document per normalised opening text: best collection rank, then
    smallest id and url; empty keys dropped."""
    rank = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in COLLECTED_RANK.items()
                                                   for x in (F.lit(k), F.lit(v))]), F.col("collected_via")),
                      F.lit(4))
    keyed = corpus.withColumn("content_key", content_key(F.col("text"), prefix)).filter(F.col("content_key") != "")
    keyed = keyed.withColumn("_rank", rank)
    best = first_by(keyed.select("content_key", "_rank", "id", "source", "url"), ["content_key"],
                    [F.col("_rank"), F.col("id"), F.col("url")], count_as="n_copies")
    return best.select("content_key", "id", "source", "url", "n_copies")


def clean_paragraphs(corpus: DataFrame, lexicon: DataFrame, prefix: int = 120) -> DataFrame:
    """Normalised paragraphs: white space collapsed, empty and boilerplate
    lines dropped, a leading copy of the title dropped, and only the first
    of lines sharing their first ``prefix`` characters kept."""
    terms = lexicon.filter((F.col("lexicon") == "boilerplate") & F.col("term").isNotNull()).agg(F.collect_set("term")).scalar()
    j = corpus.withColumn("bp", terms)
    lines = F.transform(F.split(F.col("text"), "\n"), lambda ln: collapse_ws(ln))
    lines = F.filter(lines, lambda ln: (ln != "") & ~F.exists(F.col("bp"), lambda b: (ln == b) | ln.startswith(b)))
    t = j.withColumn("_l", lines)
    title = collapse_ws(F.col("title"))
    t = t.withColumn("_l", F.when(F.try_element_at("_l", F.lit(1)) == title, F.slice("_l", 2, 1 << 30)).otherwise(F.col("_l")))
    heads = F.transform(F.col("_l"), lambda ln: F.substring(ln, 1, prefix))
    t = t.withColumn("_h", heads)
    kept = F.filter(F.col("_l"), lambda ln, i: F.array_position(F.col("_h"), F.substring(ln, 1, prefix)) == i + 1)
    t = t.withColumn("_k", kept)
    return t.select("source", "url", F.array_join("_k", "\n").alias("clean_text"),
                    F.size("_k").cast("int").alias("n_paragraphs"))


def relevant_passages(paragraphs: DataFrame, corpus: DataFrame, lexicon: DataFrame, min_hits: int = 3,
                      whole_share: float = 0.4) -> DataFrame:
    """Documents that mention their topic: whole when hits are many,
    otherwise the hit paragraphs with both neighbours."""
    j = (paragraphs.join(corpus.select("source", "url", "topic"), ["source", "url"])
         .join(F.broadcast(topic_terms(lexicon)), "topic", "left")
         .withColumn("terms", F.coalesce("terms", F.array().cast("array<string>"))))
    paras = F.filter(F.split(F.col("clean_text"), "\n"), lambda p: p != "")
    t = j.withColumn("_p", F.when(F.col("clean_text") == "", F.array().cast("array<string>")).otherwise(paras))
    t = t.withColumn("_hit", F.transform("_p", lambda p: _hits(F.lower(p), F.col("terms"))))
    t = t.withColumn("hits", F.size(F.filter("_hit", lambda h: h)).cast("int")).filter(F.col("hits") > 0)
    n = F.size("_p")
    whole = F.col("hits") >= F.greatest(F.lit(float(min_hits)), whole_share * n)
    near = F.filter("_p", lambda p, i: F.try_element_at(F.col("_hit"), i + 1)
                    | F.coalesce(F.try_element_at(F.col("_hit"), F.greatest(i, F.lit(1))) & (i > 0), F.lit(False))
                    | F.coalesce(F.try_element_at(F.col("_hit"), i + 2), F.lit(False)))
    return t.select("source", "url", "hits", whole.alias("kept_whole"),
                    F.when(whole, F.array_join("_p", "\n")).otherwise(F.array_join(near, "\n")).alias("passage_text"))


# ---------------------------------------------------------------- events

def event_window_match(corpus: DataFrame, calendar: DataFrame, margins: Sequence[int] = (0, 5, 10)) -> DataFrame:
    """(margin, document, event) pairs with |date - event date| within the
    widened window, same topic. The range join becomes an equi-join: each
    event is expanded to its (small) set of days and broadcast."""
    days = (calendar.select("event_id", "event_ord", "topic", "event_date", "window_days")
            .withColumn("margin", F.explode(F.array(*[F.lit(int(x)) for x in margins])))
            .withColumn("_off", F.explode(F.sequence(-(F.col("window_days") + F.col("margin")),
                                                      F.col("window_days") + F.col("margin"))))
            .select("margin", "event_id", "event_ord", "topic", F.date_add("event_date", F.col("_off")).alias("date"),
                    F.col("_off").alias("days_off")))
    docs = corpus.filter(F.col("date").isNotNull()).select("source", "url", "topic", "date")
    return (docs.join(bounded_broadcast(days, 5_000_000), ["topic", "date"])
            .select("margin", "source", "url", "event_id", "event_ord", F.col("days_off").cast("int")))


def capped_assignment(candidates: DataFrame, cap: int = 6, by: Sequence[str] = ("source",)) -> DataFrame:
    """Events, in ``event_ord`` order, claim their best unclaimed candidates
    (smallest ``_key``, then url) up to ``cap`` per ``by`` group.

    An event can lose candidates only to earlier events that share some with
    it, and each of those claims at most ``cap``. With m such events, its
    claims lie among its best ``cap * (m + 1)`` candidates. Spark keeps only
    these, on both sides of the shuffle, so what the sequential rule then
    reads grows with the calendar and not with the documents.

    Repeated pairs count once. Events without an ``event_ord`` claim nothing;
    among equal ones the smaller ``event_id`` goes first.
    """
    event = F.struct("event_ord", "event_id")
    pairs = (candidates.filter("event_ord is not null and event_id is not null")
             .groupBy(*by, "url", "event_id", "event_ord").agg(F.min("_key").alias("_key")))
    # Few different sets of events occur, however many documents share them.
    wanted = pairs.groupBy(*by, "url").agg(F.array_sort(F.collect_set(event)).alias("_events")).select(*by, "_events").distinct()
    rivals = (wanted.select(*by, "_events", F.explode("_events").alias("_event"))
              .select(*by, "_event", F.explode(F.filter("_events", lambda e: e < F.col("_event"))).alias("_earlier"))
              .distinct().groupBy(*by, "_event").count())
    most = rivals.agg(F.max("count")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy(*by, "event_ord", "event_id").orderBy("_key", "url"))
    best = pairs.withColumn("_place", place).filter(F.col("_place") <= cap * (most + 1)).drop("_key")

    def claim(rows: pd.DataFrame) -> pd.DataFrame:
        taken, kept, ranks = set(), [], []
        for _, wanted_rows in rows.sort_values(["event_ord", "event_id", "_place"]).groupby(["event_ord", "event_id"]):
            free = wanted_rows[~wanted_rows["url"].isin(taken)].head(cap)
            taken.update(free["url"])
            kept.append(free)
            ranks.extend(range(1, len(free) + 1))
        return pd.concat(kept).assign(rank_in_event=ranks)[[*by, "url", "event_id", "rank_in_event"]]

    fields = [best.schema[c] for c in (*by, "url", "event_id")]
    return best.groupBy(*by).applyInPandas(claim, T.StructType([*fields, T.StructField("rank_in_event", T.IntegerType())]))


# ---------------------------------------------------------------- pages

def page_titles(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Title from the first <title>, else the first <h1>; the last ' | '
    suffix and a leading bracketed prefix removed, white space collapsed."""
    raw = F.coalesce(first_inner("html", "title"), first_inner("html", "h1"))
    raw = F.regexp_replace(strip_tags(raw), r"(?s) \| (?!.* \| ).*$", "")
    raw = F.regexp_replace(raw, r"^\s*\[[^\]]*\]\s*", "")
    t = collapse_ws(raw)
    return pages.select(*keep, F.when(t != "", t).alias("title"))


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(name))


def page_dates(pages: DataFrame, head_chars: int = 4000, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """First valid of: the first <time>'s datetime, a date meta tag, the
    first 'D Month YYYY' in the first ``head_chars`` characters."""
    time_tag = F.regexp_extract("html", r"(?is)(<time\b[^>]*>)", 1)
    t_val = iso_date(F.regexp_extract(time_tag, r"""(?i)\bdatetime\s*=\s*["']?(\d{4}-\d{2}-\d{2})""", 1))
    meta_tag = F.regexp_extract("html", r"""(?is)(<meta\b[^>]*\bname\s*=\s*["']date["'][^>]*>)""", 1)
    m_val = iso_date(F.regexp_extract(meta_tag, r"""(?i)\bcontent\s*=\s*["']?\s*(\d{4}-\d{2}-\d{2})""", 1))
    head = F.substring("html", 1, head_chars)
    pat = r"(?i)\b(\d{1,2}) (" + "|".join(MONTHS) + r") (\d{4})\b"
    d, mo, y = (F.regexp_extract(head, pat, i) for i in (1, 2, 3))
    txt = F.when(d != "", F.try_to_date(F.concat_ws("-", y, F.lpad(_month_number(mo).cast("string"), 2, "0"),
                                                    F.lpad(d, 2, "0")), "yyyy-MM-dd"))
    out = pages.select(*keep, t_val.alias("_t"), m_val.alias("_m"), txt.alias("_x"))
    rule = (F.when(F.col("_t").isNotNull(), "time").when(F.col("_m").isNotNull(), "meta")
            .when(F.col("_x").isNotNull(), "text"))
    return out.select(*keep, F.coalesce("_t", "_m", "_x").alias("pub_date"), rule.alias("rule"))


def statement_dates(pages: DataFrame, head_chars: int = 4000) -> DataFrame:
    """Publication date of every page, from more places than ``page_dates`` looks at.

    First valid of: the page's own markup (``time``, ``meta``), a date written
    in the title, the address, and a date written near the top. ``rule`` names
    the place. Months may be shortened, days may be ordinal and stand before
    or after the month. Pages without any date keep null.
    """
    marked = F.col("rule").isin("time", "meta")
    head = strip_tags(F.substring("html", 1, head_chars))
    dated = page_dates(pages, head_chars, ("page_id", "url", "html")).withColumn(
        "_places", F.array(*[F.struct(date.alias("pub_date"), F.lit(rule).alias("rule")) for date, rule in (
            (written_date(strip_tags(first_inner("html", "title"))), "title"), (url_date("url"), "url"),
            (written_date(head), "text"))]))
    found = F.try_element_at(F.filter("_places", lambda p: p["pub_date"].isNotNull()), F.lit(1))
    return dated.select("page_id", F.when(marked, F.struct("pub_date", "rule")).otherwise(found).alias("_found")).select(
        "page_id", "_found.pub_date", "_found.rule")


def page_links(pages: DataFrame, include: str = "/statements/", exclude: str = "/list") -> DataFrame:
    """Statement links of index pages, absolute and without query or
    fragment, once per url: the first by page_id, then position."""
    anchor = r"""(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"[^>]*>(.*?)</a\s*>"""
    hrefs = F.regexp_extract_all("html", F.lit(anchor), 1)
    texts = F.regexp_extract_all("html", F.lit(anchor), 2)
    links = (pages.select("page_id", "source", "url", F.posexplode(F.arrays_zip(hrefs.alias("h"), texts.alias("t"))))
             .select("page_id", "source", F.col("url").alias("_page"), "pos", F.col("col.h").alias("h"),
                     F.col("col.t").alias("t")))
    links = links.filter(F.col("h").contains(include) & ~F.col("h").contains(exclude))
    absolute = F.when(F.col("h").startswith("/"), F.concat(url_origin("_page"), F.col("h"))).otherwise(F.col("h"))
    links = links.withColumns({"url": F.regexp_replace(absolute, r"[?#].*$", ""),
                               "anchor_text": collapse_ws(strip_tags("t"))})
    best = first_by(links.select("url", "page_id", "pos", "source", "anchor_text"), ["url"],
                    [F.col("page_id"), F.col("pos")])
    return best.select("url", "page_id", "source", "anchor_text")


def listing_rows(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Rows of listing tables with a goView('N') click handler: sequence
    number, anchor title and the last ISO-dated cell."""
    rows = F.filter(F.regexp_extract_all("html", F.lit(r"(?is)<tr\b[^>]*>.*?</tr\s*>"), 0),
                    lambda r: r.rlike(r"onclick\s*=\s*\"goView\('\d+'\)\""))
    ex = pages.select(*keep, F.posexplode(rows).alias("pos", "row"))
    seq = F.regexp_extract("row", r"goView\('(\d+)'\)", 1).cast("long")
    title = collapse_ws(strip_tags(F.regexp_extract(
        "row", r"""(?is)<a\b[^>]*onclick\s*=\s*"goView\('\d+'\)"[^>]*>(.*?)</a\s*>""", 1)))
    cells = F.regexp_extract_all("row", F.lit(r"(?is)<td\b[^>]*>(.*?)</td\s*>"), 1)
    dates = F.filter(F.transform(cells, lambda x: iso_date(F.trim(strip_tags(x)))), lambda d: d.isNotNull())
    return ex.select(*keep, (F.col("pos") + 1).cast("int").alias("row_pos"), seq.alias("seq"),
                     title.alias("title"), F.try_element_at(dates, F.lit(-1)).alias("listed_on"))


def page_body(html: Column) -> Column:
    """Visible text: script, style and nav elements removed, then all tags,
    white space collapsed."""
    return collapse_ws(strip_tags(remove_elements(html, ("script", "style", "nav"))))


def quality_filter(pages: DataFrame, min_body: int = 200, challenge: str = "verify your visit",
                   keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Kept or dropped with the first reason: bad status, challenge stub,
    short body."""
    body = page_body(F.col("html"))
    title = F.lower(F.coalesce(first_inner("html", "title"), F.lit("")))
    t = pages.withColumn("_body", body)
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "bad_status")
              .when(title.contains(challenge), "challenge")
              .when(F.length("_body") < min_body, "short_body"))
    return t.select(*keep, reason.isNull().alias("kept"), reason.alias("reason"),
                    F.length("_body").cast("int").alias("body_chars"))


def canonical_url(url: Column) -> Column:
    """Archive wrapper, fragment, query, trailing slashes and scheme removed;
    lower-cased. 'www.' stays."""
    u = F.regexp_replace(url, r"^.*?/web/\d+/", "")
    u = F.regexp_replace(u, r"#.*$", "")
    u = F.regexp_replace(u, r"\?.*$", "")
    u = F.regexp_replace(u, r"/+$", "")
    u = F.regexp_replace(u, r"(?i)^https?://", "")
    return F.lower(u)


def canonical_dedup(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The earliest fetch of each canonical URL, with the columns of ``carry``."""
    keyed = pages.withColumn("url_key", canonical_url(F.col("url"))).filter(F.col("url_key") != "")
    best = first_by(keyed.select("url_key", "fetched_at", "page_id", "url", *carry), ["url_key"],
                    [F.col("fetched_at"), F.col("page_id")], count_as="n_pages")
    return best.select("url_key", "page_id", "url", "n_pages", *carry)


ARCHIVE_PATTERN = r"^https://archive\.example\.org/web/(\d{14})/(.+)$"


def earliest_capture(pages: DataFrame, pattern: str = ARCHIVE_PATTERN, include: str = "/statements/") -> DataFrame:
    caps = pages.filter(F.col("url").rlike(pattern)).select(
        "page_id", F.regexp_extract("url", pattern, 1).alias("stamp"),
        F.regexp_extract("url", pattern, 2).alias("original_url"))
    caps = caps.filter(F.col("original_url").contains(include))
    path = F.regexp_replace("original_url", r"[?#].*$", "")
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    caps = caps.withColumn("slug", F.lower(F.try_element_at(segs, F.lit(-1))))
    best = first_by(caps.select("slug", "stamp", "page_id", "original_url"), ["slug"],
                    [F.col("stamp"), F.col("page_id")])
    return best.select("slug", "stamp", "page_id", "original_url")


# Content containers tried in order for the article body: element and opening tag.
BODY_CONTAINERS = (
    ("article", r"<article\b[^>]*>"),
    ("div", r"""<div\b[^>]*\b(?:id|class)\s*=\s*["'][^"']*\b(?:content|field-body|article-body|body-text)\b[^"']*["'][^>]*>"""),
)


def container(html: Column, element: str, opening: str) -> Column:
    """What stands between the first ``opening`` tag and the end tag that
    closes it, inner elements of the same name included; an unclosed one runs
    to the end. Null if there is no such tag."""
    rest = F.regexp_extract(html, f"(?is){opening}(.*)$", 1)
    tag = rf"(?is)(<{element}\b[^>]*>|</{element}\s*>)"
    parts = F.arrays_zip(F.split(rest, tag).alias("text"), F.regexp_extract_all(rest, F.lit(tag), F.lit(1)).alias("tag"))

    def add(so_far: Column, part: Column) -> Column:
        more = F.concat(so_far["inner"], part["text"], F.coalesce(part["tag"], F.lit("")))
        step = F.when(part["tag"].isNull(), 0).when(part["tag"].startswith("</"), -1).otherwise(1)
        open_ = so_far["depth"] > 0
        return F.struct(F.when(open_, so_far["depth"] + step).otherwise(0).alias("depth"),
                        F.when(open_, more).otherwise(so_far["inner"]).alias("inner"))

    start = F.struct(F.lit(1).alias("depth"), F.lit("").alias("inner"))
    return F.when(html.rlike(f"(?is){opening}"), F.aggregate(parts, start, add)["inner"])


def page_bodies(pages: DataFrame, keep: Sequence[str] = ("page_id", "source", "url")) -> DataFrame:
    """Body text of article pages: scripts, styles, navigation and comments
    removed, the first matching content container, its block elements' text
    in order, one per line."""
    html = F.regexp_replace(remove_elements(F.col("html"), ("script", "style", "nav", "header", "footer")),
                            r"(?s)<!--.*?-->", " ")
    found = F.coalesce(*(container(html, element, opening) for element, opening in BODY_CONTAINERS))
    blocks = F.regexp_extract_all(found, F.lit(r"(?is)<(?:p|h[1-6]|li|blockquote)\b[^>]*>(.*?)(?=</?(?:p|h[1-6]|li|blockquote|div|ul|ol)\b|$)"), 1)
    lines = F.filter(F.transform(blocks, lambda b: collapse_ws(strip_tags(b))), lambda b: b != "")
    return pages.select(*keep, F.array_join(lines, "\n").alias("body"), F.size(lines).alias("n_blocks"))


def names_event(text: Column, keywords: Column) -> Column:
    """Whether a lower-cased text has at least half the words (one at least)
    of one keyword phrase; words of one or two letters do not count. An event
    without phrases is named by any text."""
    def half(phrase: Column) -> Column:
        words = F.filter(F.split(F.lower(F.trim(phrase)), r"\s+"), lambda w: F.length(w) > 2)
        there = F.size(F.filter(words, lambda w: F.contains(text, w)))
        return (F.size(words) > 0) & (there >= F.greatest(F.lit(1), F.floor(F.size(words) / 2)))

    return F.coalesce(F.size(keywords) < 1, F.lit(True)) | F.exists(keywords, half)


STOP_WORDS = ("with", "from", "that", "this", "into", "over", "near", "after")


def event_terms(calendar: DataFrame, lexicon: DataFrame, stop_words: Sequence[str] = STOP_WORDS,
                min_len: int = 4) -> DataFrame:
    """Search terms per event: keyword words of ``min_len``+ characters minus
    stop words, plus the topic's terms; sorted and distinct."""
    words = F.filter(F.transform(F.flatten(F.transform("keywords", lambda k: F.split(F.trim(k), r"(?U)\s+"))),
                                 lambda w: F.lower(w)),
                     lambda w: (F.length(w) >= min_len) & ~w.isin(*stop_words))
    tt = topic_terms(lexicon, trim=True)
    j = calendar.join(F.broadcast(tt), "topic", "left")
    terms = F.array_sort(F.array_distinct(F.concat(words, F.coalesce("terms", F.array().cast("array<string>")))))
    return j.select("event_id", terms.alias("terms")).withColumn("n_terms", F.size("terms").cast("int"))


def silence_map(corpus: DataFrame, calendar: DataFrame) -> DataFrame:
    """Event by source counts including zeros, event totals and the silent
    sources of each event (sources are those of the corpus, a short list)."""
    sources = sorted(r["source"] for r in corpus.select("source").distinct().collect())
    grid = calendar.select("event_id", F.explode(F.array(*[F.lit(s) for s in sources]).cast("array<string>"))
                           .alias("source"))
    counts = corpus.groupBy("event_id", "source").agg(F.count("*").alias("docs"))
    j = grid.join(counts, ["event_id", "source"], "left").withColumn("docs", F.coalesce("docs", F.lit(0)).cast("long"))
    w = Window.partitionBy("event_id")
    silent = F.array_sort(F.collect_list(F.when(F.col("docs") == 0, F.col("source"))).over(w))
    return j.select("event_id", "source", "docs", F.sum("docs").over(w).alias("total"), silent.alias("silent_sources"))


def coverage_table(silence: DataFrame, calendar: DataFrame) -> DataFrame:
    """The wide event-by-source table: one count column per source."""
    sources = sorted(r["source"] for r in silence.select("source").distinct().collect())
    wide = silence.groupBy("event_id").pivot("source", sources).agg(F.first("docs"))
    cal = calendar.select("topic", "event_id", F.col("name").alias("event_name"), F.col("event_date").alias("date"),
                          "event_ord")
    total = sum((F.coalesce(F.col(s), F.lit(0)) for s in sources), F.lit(0))
    return cal.join(wide, "event_id", "left").withColumn("total", total.cast("long"))
