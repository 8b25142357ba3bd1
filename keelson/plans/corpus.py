"""Corpus jobs: statement records and fetched pages to a clean, dated,
event-assigned corpus, with coverage and manifest tables.

Jobs read ``articles`` (per-site scraped records), ``raw_pages``,
``calendar`` and ``lexicon`` from a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import corpus as cp
from ..operators import events
from ..session import checkpoint_dir
from ..sources.runs import append_run
from ..sources.tables import Tables

CAP_PER_EVENT = 6
ASSIGN_MARGIN = 5


def corpus(t: Tables) -> DataFrame:
    return cp.build_corpus(t.articles, t.calendar)


def build_corpus(spark: SparkSession, root: str) -> DataFrame:
    return corpus(Tables(spark, root))


def write_corpus(spark: SparkSession, root: str, out_dir: str) -> int:
    """Write the merged corpus, the wide coverage table and the manifest as
    the next run of each below ``out_dir``, and the corpus as JSON records
    too. Returns the corpus run's number."""
    t = Tables(spark, root)
    number = append_run(corpus(t), f"{out_dir}/corpus")
    c = spark.read.parquet(f"{out_dir}/corpus/run_id={number}")
    c.withColumn("date", F.date_format("date", "yyyy-MM-dd")).write.json(f"{out_dir}/corpus_json/run_id={number}")
    append_run(cp.coverage_table(cp.silence_map(c, t.calendar), t.calendar), f"{out_dir}/coverage")
    append_run(cp.corpus_manifest(c), f"{out_dir}/manifest")
    return number


def clean_corpus(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cp.clean_corpus(corpus(t), t.lexicon)


def write_clean_corpus(spark: SparkSession, root: str, out_dir: str) -> int:
    """Write the clean corpus and its counts as the next run of each below ``out_dir``; returns the corpus run's number."""
    append_run(clean_corpus_counts(spark, root), f"{out_dir}/clean_corpus_counts")
    return append_run(clean_corpus(spark, root), f"{out_dir}/clean_corpus")


def clean_corpus_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents in, kept, dropped as off topic, and trimmed."""
    t = Tables(spark, root)
    c = corpus(t)
    kept = cp.clean_corpus(c, t.lexicon)
    n_in = c.agg(F.count("*")).scalar()
    return kept.agg(F.lit(n_in).alias("docs_in"), F.count("*").alias("kept"), F.count_if("trimmed").alias("trimmed")) \
        .withColumn("dropped", F.col("docs_in") - F.col("kept"))


def content_dedup(spark: SparkSession, root: str) -> DataFrame:
    return cp.content_dedup(corpus(Tables(spark, root)))


def clean_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cp.clean_paragraphs(corpus(t), t.lexicon)


def relevant_passages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    c = corpus(t)
    return cp.relevant_passages(cp.clean_paragraphs(c, t.lexicon), c, t.lexicon)


def event_window_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cp.event_window_match(corpus(t), t.calendar)


def _assignment(t: Tables, cap: int = CAP_PER_EVENT, margin: int = ASSIGN_MARGIN) -> DataFrame:
    c = corpus(t)
    m = cp.event_window_match(c, t.calendar, margins=(margin,))
    cand = (m.join(c.select("source", "url", "date"), ["source", "url"])
            .withColumn("_key", F.struct(F.abs("days_off"), F.col("date"), F.col("url"))))
    return cp.capped_assignment(cand, cap=cap)


def capped_event_assignment(spark: SparkSession, root: str) -> DataFrame:
    return _assignment(Tables(spark, root)).select("source", "url", "event_id", F.col("rank_in_event").cast("int"))


def number_documents(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window
    t = Tables(spark, root)
    a = _assignment(t).join(corpus(t).select("source", "url", "date"), ["source", "url"])
    w = Window.partitionBy("source", "event_id").orderBy(F.col("date").asc_nulls_last(), "url")
    n = a.withColumn("n", F.row_number().over(w).cast("int"))
    return n.select("source", "url", "event_id", "n",
                    F.concat_ws("-", "source", "event_id", F.col("n").cast("string")).alias("doc_id"))


def corpus_manifest(spark: SparkSession, root: str) -> DataFrame:
    return cp.corpus_manifest(corpus(Tables(spark, root)))


def event_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cp.event_terms(t.calendar, t.lexicon)


def event_page_candidates(spark: SparkSession, root: str) -> DataFrame:
    """From the listing pages, the statements worth fetching for each event, official and near ones first."""
    t = Tables(spark, root)
    rows = cp.listing_rows(t.raw_pages, keep=("source",))
    found = events.page_candidates(rows, t.calendar, t.lexicon, margin=ASSIGN_MARGIN)
    return found.select("source", "event_id", "seq", "title", "listed_on", "days_off", "cue", F.col("rank_in_event").cast("int"))


def event_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Documents dated near an event that are about it, and how many of its keyword phrases they have."""
    t = Tables(spark, root)
    return events.relevant_documents(corpus(t), t.calendar, t.lexicon, margin=ASSIGN_MARGIN)


def selection_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every site's rule for choosing statements, applied to all documents near an event."""
    t = Tables(spark, root)
    return events.selection_rules(corpus(t), t.calendar, t.lexicon)


def silence_map(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cp.silence_map(corpus(t), t.calendar)


def silence_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sm = cp.silence_map(corpus(t), t.calendar).join(t.calendar.select("event_id", "topic"), "event_id")
    return (sm.groupBy("source", "topic").agg(F.count("*").alias("events"), F.count_if(F.col("docs") == 0).alias("silent"))
            .withColumn("rate", F.round(F.col("silent") / F.col("events"), 2)))


# ---------------------------------------------------------------- pages

def extract_page_titles(spark: SparkSession, root: str) -> DataFrame:
    return cp.page_titles(Tables(spark, root).raw_pages)


def extract_page_dates(spark: SparkSession, root: str) -> DataFrame:
    return cp.page_dates(Tables(spark, root).raw_pages)


def statement_dates(spark: SparkSession, root: str) -> DataFrame:
    """Publication date of each page, also from its title and address, and where it was found."""
    return cp.statement_dates(Tables(spark, root).raw_pages)


def extract_page_bodies(spark: SparkSession, root: str) -> DataFrame:
    return cp.page_bodies(Tables(spark, root).raw_pages)


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return cp.page_links(Tables(spark, root).raw_pages)


def extract_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    return cp.listing_rows(Tables(spark, root).raw_pages)


def quality_filter_pages(spark: SparkSession, root: str) -> DataFrame:
    return cp.quality_filter(Tables(spark, root).raw_pages)


def canonical_url_dedup(spark: SparkSession, root: str) -> DataFrame:
    return cp.canonical_dedup(Tables(spark, root).raw_pages)


def earliest_archive_capture(spark: SparkSession, root: str) -> DataFrame:
    return cp.earliest_capture(Tables(spark, root).raw_pages)


def pages_to_documents(spark: SparkSession, root: str, margin: int = ASSIGN_MARGIN,
                       cap: int = CAP_PER_EVENT) -> DataFrame:
    """Fetched pages to numbered statement documents: bad pages dropped, then
    one fetch of each canonical URL, matched to the topics it mentions and to
    events near its date that it names, assigned and numbered."""
    from pyspark.sql import Window
    t = Tables(spark, root)
    checkpoint_dir(spark)
    own = ["page_id", "source", "url", "fetched_at"]
    pages = cp.quality_filter(t.raw_pages, keep=[*own, "html"]).filter("kept")
    pages = cp.page_dates(cp.page_titles(pages, [*own, "html"]), keep=[*own, "html", "title"])
    pages = cp.page_bodies(pages, [*own, "title", "pub_date"]).filter(F.col("body") != "")
    docs = cp.canonical_dedup(pages, ["source", "title", "pub_date", "body"]).checkpoint()
    terms = cp.topic_terms(t.lexicon, trim=True)
    topics = terms.agg(F.collect_list(F.struct("topic", "terms"))).scalar()  # a handful of topics
    text = F.lower(F.concat_ws(" ", "title", "body"))
    on_topic = F.filter("_topics", lambda x: F.exists(x["terms"], lambda term: F.contains(text, term)))
    dated = docs.withColumn("_topics", topics).select(
        "source", F.col("url_key").alias("url"), F.explode(F.transform(on_topic, lambda x: x["topic"])).alias("topic"),
        F.col("pub_date").alias("date"), "title", "body")
    m = cp.event_window_match(dated, t.calendar, margins=(margin,))
    keywords = t.calendar.select("event_id", "topic", "keywords")
    named = cp.names_event(F.lower(F.concat_ws(" ", "title", "body")), F.col("keywords"))
    cand = (m.join(keywords, "event_id").join(dated, ["source", "url", "topic"]).filter(named)
            .withColumn("_key", F.struct(F.abs("days_off"), F.col("date"), F.col("url"))))
    assigned = cp.capped_assignment(cand, cap=cap).join(dated, ["source", "url"])
    assigned = assigned.join(t.calendar.select("event_id", F.col("topic").alias("_et")), "event_id").filter(
        F.col("_et") == F.col("topic"))
    w = Window.partitionBy("source", "event_id").orderBy(F.col("date").asc_nulls_last(), "url")
    n = assigned.withColumn("n", F.row_number().over(w))
    return n.select(F.concat_ws("-", "source", "event_id", F.col("n").cast("string")).alias("id"), "source", "topic",
                    "event_id", "date", "title", "url", F.col("body").alias("text"))
