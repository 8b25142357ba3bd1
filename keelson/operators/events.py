"""Which documents and listed statements belong to a calendar event, by date and by words.

A text is searched once for the terms of all events. The events near its date
are then compared with the terms that were found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS
from .corpus import event_terms, event_window_match, first_by, topic_terms
from .relational import sequence_number
from .terms import TermFinder, total_places

#: Terms so short that they count in titles as whole words only.
WHOLE_WORDS = ("ai",)
#: Words in the title of an official statement.
OFFICIAL = ("spokesperson", "statement")
#: Topics whose terms are so common that one of them in a text is not enough.
STRICT_TOPICS = ("ai_rules",)


def accepted_terms(places: Column, whole: Callable[[Column], Column]) -> Column:
    """The terms of ``places``, without those that ``whole`` wants as whole words and that never stand so."""
    return F.transform(F.filter(places, lambda p: p["whole"] | ~whole(p["term"])), lambda p: p["term"])


def page_candidates(rows: DataFrame, calendar: DataFrame, lexicon: DataFrame, margin: int = 5) -> DataFrame:
    """Listed statements (source, seq, title, listed_on) worth fetching for each event, best first.

    A title has one of the event's terms, and its date lies at most
    ``margin`` days outside the event's window. Official statements come
    first, then those nearest to the event. A statement listed several times
    counts once, at its best place; rows without a date are left out.
    """
    terms = event_terms(calendar, lexicon).select("event_id", "terms")
    title = F.lower("title")
    places = TermFinder(terms.select(F.explode("terms").alias("term"))).places(title)
    official = F.lit(False)
    for word in OFFICIAL:
        official = official | F.contains(title, F.lit(word))
    found = rows.where("listed_on is not null").select("source", "seq", "title", "listed_on", official.alias("cue"),
                                                       accepted_terms(places, lambda t: t.isin(*WHOLE_WORDS)).alias("found"))
    reach = F.col("window_days") + margin
    days = calendar.select("event_id", "event_date", F.explode(F.sequence(-reach, reach)).alias("days_off")).select(
        "event_id", F.date_add("event_date", F.col("days_off")).alias("listed_on"), "days_off")
    near = found.where(F.size("found") > 0).join(days.join(terms, "event_id"), "listed_on").where(F.arrays_overlap("found", "terms"))
    order = [~F.col("cue"), F.abs("days_off"), F.col("listed_on"), F.col("seq"), F.col("title")]
    best = first_by(near.select("source", "event_id", "seq", "title", "listed_on", "days_off", "cue"), ["source", "event_id", "seq"], order)
    return sequence_number(best, order, "rank_in_event", by=["source", "event_id"])


def relevant_documents(corpus: DataFrame, calendar: DataFrame, lexicon: DataFrame, margin: int = 5) -> DataFrame:
    """(source, url, event_id, phrases_passed): documents near an event that are really about it.

    Title and text have a term of the event's topic, and at least half the
    words of one of its keyword phrases; words of one or two letters do not
    count. For a strict topic the term must be in the title, or terms occur
    twice in the text. An event without keywords has no relevant documents.
    """
    words = F.transform("keywords", lambda k: F.filter(F.split(F.lower(k), WS), lambda w: F.length(w) > 2))
    events = calendar.select("event_id", "topic", words.alias("phrases")).join(topic_terms(lexicon), "topic")
    finder = TermFinder(events.select(F.explode(F.concat("terms", F.flatten("phrases"))).alias("term")))
    title, text = F.lower("title"), F.lower("text")
    read = corpus.select("source", "url", finder.terms(F.concat_ws(" ", title, text)).alias("found"), finder.terms(title).alias("in_title"),
                         finder.places(F.when(F.col("topic").isin(*STRICT_TOPICS), text)).alias("in_text"))
    pairs = event_window_match(corpus, calendar, (margin,)).select("source", "url", "event_id").join(read, ["source", "url"]).join(events, "event_id")
    often = total_places(F.filter("in_text", lambda p: F.array_contains(F.col("terms"), p["term"]))) >= 2
    on_topic = F.arrays_overlap("found", "terms") & (~F.col("topic").isin(*STRICT_TOPICS) | F.arrays_overlap("in_title", "terms") | often)

    def passes(phrase: Column) -> Column:
        there = F.size(F.filter(phrase, lambda w: F.array_contains(F.col("found"), w)))
        return (F.size(phrase) > 0) & (there >= F.greatest(F.lit(1), F.floor(F.size(phrase) / 2)))

    passed = pairs.where(on_topic).withColumn("phrases_passed", F.size(F.filter("phrases", passes)))
    return passed.where("phrases_passed > 0").select("source", "url", "event_id", "phrases_passed")


def selection_rules(corpus: DataFrame, calendar: DataFrame, lexicon: DataFrame, margin: int = 0) -> DataFrame:
    """Whether each of four rules takes a document for an event near its date.

    ``title_rule``: the title has a term of the event. ``text_rule``: the text
    has one, single words as whole words. ``anchor_rule``: the text has a term
    of the event's topic. ``phrase_rule``: see ``relevant_documents``.
    """
    none = F.array().cast("array<string>")
    events = (event_terms(calendar, lexicon).select("event_id", "terms").join(calendar.select("event_id", "topic"), "event_id")
              .join(topic_terms(lexicon).withColumnRenamed("terms", "anchors"), "topic", "left").withColumn("anchors", F.coalesce("anchors", none)))
    finder = TermFinder(events.select(F.explode(F.concat("terms", "anchors")).alias("term")))
    read = corpus.select("source", "url", finder.places(F.lower("title")).alias("in_title"), finder.places(F.lower("text")).alias("in_text"))
    read = read.select("source", "url", accepted_terms(F.col("in_title"), lambda t: t.isin(*WHOLE_WORDS)).alias("in_title"),
                       accepted_terms(F.col("in_text"), lambda t: ~F.contains(t, F.lit(" "))).alias("words"),
                       F.transform("in_text", lambda p: p["term"]).alias("in_text"))
    about = relevant_documents(corpus, calendar, lexicon).select("source", "url", "event_id", F.lit(True).alias("about"))
    pairs = event_window_match(corpus, calendar, (margin,)).select("source", "url", "event_id")
    pairs = pairs.join(read, ["source", "url"]).join(events, "event_id").join(about, ["source", "url", "event_id"], "left")
    rules: dict[str, Column] = {
        "title_rule": F.arrays_overlap("in_title", "terms"), "text_rule": F.arrays_overlap("words", "terms"),
        "anchor_rule": F.arrays_overlap("in_text", "anchors"), "phrase_rule": F.coalesce("about", F.lit(False)),
    }
    found = pairs.select("source", "url", "event_id", *(rule.alias(name) for name, rule in rules.items()))
    return found.withColumn("n_accepting", sum((F.col(name).cast("int") for name in rules), F.lit(0)))
