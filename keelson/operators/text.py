"""Lexicon measures of diplomatic language over corpus documents.

Terms are matched as literal lower-case substrings; a term never overlaps
itself but terms are counted independently. Mutuality, hedging and sentiment
terms are found in one reading of a text; naming terms are joined by topic and
language. Only counts are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import count_occurrences, lowered, padded, word_count
from .terms import TermFinder

DOC = ("source", "url")
CASELESS = ("zh",)
SHORT_WINDOW_LANGS = ("ko", "zh")


def lexicon_terms(lexicon: DataFrame, name: str, trim: bool = False) -> DataFrame:
    """(lang, term) rows of one lexicon, lower-cased and distinct."""
    term = F.lower("term")
    if trim:
        term = F.trim(term)
    return (lexicon.filter((F.col("lexicon") == name) & F.col("term").isNotNull() & F.col("lang").isNotNull())
            .select("lang", term.alias("term")).distinct())


def with_language(docs: DataFrame, terms: DataFrame, fallback: str = "en") -> DataFrame:
    """Adds ``_lang``: the document language when the lexicon has terms for
    it, else the fallback language."""
    langs = terms.select(F.col("lang").alias("_l")).distinct()
    return (docs.join(F.broadcast(langs), docs["lang"] == langs["_l"], "left")
            .withColumn("_lang", F.coalesce(F.col("_l"), F.lit(fallback))).drop("_l"))


def term_hits(docs: DataFrame, lexicon: DataFrame, name: str = "mutual", negation: bool = True,
              window: int = 32, short_window: int = 8) -> DataFrame:
    """Per document and term that it has: ``raw`` occurrences and ``hits`` not
    preceded by a negator within the window (8 characters for ko and zh)."""
    terms = lexicon_terms(lexicon, name)
    d = with_language(docs.select(*DOC, "lang", "text"), terms)
    text = padded(F.col("text"), F.col("_lang"))
    found = d.withColumn("_found", TermFinder(terms, "lang").places(text, "_lang"))
    starts = F.col("_place")["starts"]
    raw = hits = F.size(starts)
    if negation:
        negators = TermFinder(lexicon_terms(lexicon, "negator"), "lang").places(text, "_lang", overlapping=True)
        spans = F.flatten(F.transform(negators, lambda n: F.transform(
            n["starts"], lambda s: F.struct(s.alias("start"), (s + F.length(n["term"])).alias("end")))))
        found = found.withColumn("_negators", spans)
        before = F.when(F.col("_lang").isin(*SHORT_WINDOW_LANGS), short_window).otherwise(window)
        hits = F.size(F.filter(starts, lambda s: ~F.exists(
            "_negators", lambda n: (n["start"] >= s - before) & (n["end"] <= s))))
    rows = found.withColumn("_place", F.explode("_found"))
    return rows.select(*DOC, F.col("_place")["term"].alias("term"), hits.alias("hits"), raw.alias("raw"))


def rate_table(docs: DataFrame, hits: DataFrame, key_trim: bool = False) -> DataFrame:
    """Hits per 1,000 words (2 dp), total and term map for every document.
    Words are white-space tokens of the padded text, or half its length for
    zh; at least 1."""
    h = hits.filter(F.col("hits") > 0)
    if key_trim:
        h = h.withColumn("term", F.trim("term")).groupBy(*DOC, "term").agg(F.sum("hits").cast("int").alias("hits"))
    per = h.groupBy(*DOC).agg(F.sum("hits").cast("int").alias("n_hits"),
                              F.map_from_entries(F.array_sort(F.collect_list(F.struct("term", "hits")))).alias("hit_map"))
    p = padded(F.col("text"), F.col("lang"))
    words = F.greatest(F.when(F.col("lang") == "zh", F.floor(F.length(p) / 2)).otherwise(word_count(p)), F.lit(1))
    base = docs.select(*DOC, words.cast("int").alias("words"))
    out = base.join(per, list(DOC), "left")
    n = F.coalesce("n_hits", F.lit(0))
    return out.select(*DOC, "words", n.alias("n_hits"),
                      F.round(n / F.col("words") * 1000, 2).alias("rate"),
                      F.coalesce("hit_map", F.create_map().cast("map<string,int>")).alias("hit_map"))


def naming_counts(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per (document, naming term of its topic and exact language): count,
    weight and list order; repeated (term, weight) rows count once."""
    terms = (lexicon.filter((F.col("lexicon") == "naming") & F.col("term").isNotNull())
             .select("topic", "lang", F.lower("term").alias("term"), "weight", "ord")
             .groupBy("topic", "lang", "term", "weight").agg(F.min("ord").alias("ord")))
    d = docs.select(*DOC, "topic", "lang", lowered(F.col("text"), F.col("lang")).alias("_text"))
    j = d.join(F.broadcast(terms), ["topic", "lang"])
    return j.select(*DOC, "term", "weight", "ord", count_occurrences(F.col("_text"), F.col("term")).alias("c"))


def event_naming(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    c = naming_counts(docs, lexicon).filter(F.col("c") > 0)
    per = c.groupBy(*DOC).agg(
        F.round(F.sum(F.col("weight") * F.col("c")) / F.sum("c"), 2).alias("escalation"),
        F.max("weight").alias("max_weight"),
        F.max(F.struct(F.col("c"), F.col("weight"), -F.col("ord"), F.col("term"))).alias("_d"))
    out = docs.select(*DOC).join(per, list(DOC), "left")
    return out.select(*DOC, "escalation", F.col("max_weight").cast("int"), F.col("_d.term").alias("dominant"))


def frame_counts(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Naming hits by band (threat >= 2, middle 1, opportunity 0) per source,
    with every source and band present."""
    band = F.when(F.col("weight") >= 2, "threat").when(F.col("weight") == 1, "middle").when(
        F.col("weight") == 0, "opportunity")
    c = naming_counts(docs, lexicon).withColumn("band", band).filter(F.col("band").isNotNull())
    per_doc = c.groupBy(*DOC, "band").agg(F.sum("c").alias("_h"))
    per = per_doc.groupBy("source", "band").agg(F.sum("_h").alias("hits"), F.count_if(F.col("_h") > 0).alias("docs"))
    grid = docs.select("source").distinct().withColumn(
        "band", F.explode(F.array(F.lit("threat"), F.lit("middle"), F.lit("opportunity"))))
    return (grid.join(per, ["source", "band"], "left")
            .select("source", "band", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                    F.coalesce("docs", F.lit(0)).cast("long").alias("docs")))


def actor_aliases(lexicon: DataFrame) -> DataFrame:
    """(actor, alias, ord): the names by which an actor is mentioned, lower-cased."""
    rows = lexicon.filter((F.col("lexicon") == "actor") & F.col("term").isNotNull())
    return rows.groupBy(F.col("topic").alias("actor"), F.lower("term").alias("alias")).agg(F.min("ord").alias("ord"))


def targeted_sentiment(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per (document, actor): positive and negative term hits in sentences
    naming the actor, score (p - n) / (p + n), the most criticised actor and
    the spread of scores."""
    terms = lexicon.filter(F.col("lexicon").isin("positive", "negative", "actor")).select("lexicon", F.lower("term").alias("term"))
    finder = TermFinder(terms, "lexicon")
    sentences = F.split(F.lower("text"), r"[.!?。！？\n]+")
    s = docs.select(*DOC, F.posexplode(sentences).alias("sent", "s")).select(
        *DOC, "sent", finder.count("s", F.lit("positive")).alias("p"), finder.count("s", F.lit("negative")).alias("n"),
        finder.terms("s", F.lit("actor")).alias("aliases"))
    m = (s.select(*DOC, "sent", "p", "n", F.explode("aliases").alias("alias")).join(actor_aliases(lexicon), "alias")
         .select(*DOC, "sent", "p", "n", "actor").distinct())
    per = m.groupBy(*DOC, "actor").agg(F.sum("p").cast("int").alias("pos"), F.sum("n").cast("int").alias("neg"),
                                      F.min("sent").alias("_first"))
    per = per.filter(F.col("pos") + F.col("neg") > 0).withColumn(
        "score", F.round((F.col("pos") - F.col("neg")) / (F.col("pos") + F.col("neg")), 2))
    w = Window.partitionBy(*DOC)
    low = F.min(F.struct("score", "_first", "actor")).over(w)
    out = per.withColumns({
        "most_criticised": F.col("actor") == low["actor"],
        "gap": F.when(F.count("*").over(w) >= 2, F.max("score").over(w) - F.min("score").over(w)),
    })
    return out.select(*DOC, "actor", "pos", "neg", "score", "most_criticised", "gap")


def criticism_balance(sentiment: DataFrame, docs: DataFrame, camp_a: Sequence[str], camp_b: Sequence[str]) -> DataFrame:
    top = sentiment.filter("most_criticised").select("source", "url", "actor")
    per = top.groupBy("source").agg(F.count_if(F.col("actor").isin(*camp_a)).alias("a"),
                                     F.count_if(F.col("actor").isin(*camp_b)).alias("b"))
    out = docs.select("source").distinct().join(per, "source", "left")
    a, b = F.coalesce("a", F.lit(0)), F.coalesce("b", F.lit(0))
    return out.select("source", a.alias("a"), b.alias("b"),
                      F.round(F.least(a, b) / F.greatest(a, b, F.lit(1)), 2).alias("balance"),
                      F.round(F.try_divide(F.abs(a - b).cast("double"), a + b), 2).alias("skew"))
