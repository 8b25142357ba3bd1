"""Text-measure jobs: lexicon rates, naming register, sentiment toward
actors, syntax measures from parses, and comparisons of sources.

Jobs read ``articles``, ``annotations``, ``lexicon``, ``tokens`` and
``calendar`` from a table folder; documents are the merged corpus (one per source and url).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import guarded_corr
from ..operators import annotations as an
from ..operators import contrasts
from ..operators import corpus as cp
from ..operators import stats
from ..operators import syntax as sx
from ..operators import text as tx
from ..session import checkpoint_dir
from ..sources.tables import Tables

# Camps for the criticism balance.
CAMP_A = ("Aldmark", "Council")
CAMP_B = ("Veltra", "Orsk Union")
ANNOTATION_TEXT_CHARS = 6000


def docs(t: Tables) -> DataFrame:
    return cp.build_corpus(t.articles, t.calendar)


def lexicon_hits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tx.term_hits(docs(t), t.lexicon, "mutual", negation=True).filter(F.col("hits") > 0)


def mutuality(t: Tables, d: DataFrame) -> DataFrame:
    return tx.rate_table(d, tx.term_hits(d, t.lexicon, "mutual", negation=True))


def hedging(t: Tables, d: DataFrame) -> DataFrame:
    """Documents in a language without hedge terms are searched for the
    English ones; their words are counted as their own language asks."""
    return tx.rate_table(d, tx.term_hits(d, t.lexicon, "hedge", negation=False), key_trim=True)


def mutuality_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mutuality(t, docs(t))


def hedging_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hedging(t, docs(t))


def event_naming(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tx.event_naming(docs(t), t.lexicon)


def frame_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tx.frame_counts(docs(t), t.lexicon)


def targeted_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tx.targeted_sentiment(docs(t), t.lexicon)


def criticism_balance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = docs(t)
    return tx.criticism_balance(tx.targeted_sentiment(d, t.lexicon), d, CAMP_A, CAMP_B)


def _corpus_once(spark: SparkSession, t: Tables) -> DataFrame:
    """The merged corpus, written once for the several measures that read it."""
    checkpoint_dir(spark)
    return docs(t).checkpoint()


def _mutuality_by_event(t: Tables) -> DataFrame:
    d = docs(t)
    m = mutuality(t, d).select("source", "url", F.col("rate").alias("mutuality"))
    return d.select("source", "url", "event_id").join(m, ["source", "url"])


def _rates(t: Tables, d: DataFrame) -> DataFrame:
    m = mutuality(t, d).select("source", "url", F.col("rate").alias("mutuality"))
    h = hedging(t, d).select("source", "url", F.col("rate").alias("hedging"))
    return m.join(h, ["source", "url"])


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = _rates(t, _corpus_once(spark, t)).unpivot(["source", "url"], ["mutuality", "hedging"], "measure", "rate")
    return stats.group_summary(r, ["source", "measure"], "rate").select(
        "source", "measure", "n", "mean", "sd", "min", "max")


def source_keyness(spark: SparkSession, root: str) -> DataFrame:
    """The words that each source uses more or less than the others in its language, over documents without copies."""
    d = _corpus_once(spark, Tables(spark, root))
    kept = cp.content_dedup(d).select("source", "url")
    return contrasts.keyness(d.join(kept, ["source", "url"], "left_semi"))


def _document_rates(spark: SparkSession, t: Tables) -> DataFrame:
    """One row for each document and measure, with the document's source, event and language."""
    d = _corpus_once(spark, t)
    return (d.select("source", "url", "event_id", "lang").join(_rates(t, d), ["source", "url"])
            .unpivot(["source", "event_id", "lang"], ["mutuality", "hedging"], "measure", "rate"))


def original_language_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether translation flattens the tone: English statements against those in a source's own language."""
    return contrasts.translation_gap(_document_rates(spark, Tables(spark, root)))


def stance_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The event after which a source's mutuality or hedging shifted most, within each topic."""
    t = Tables(spark, root)
    return contrasts.change_points(_document_rates(spark, t), t.calendar)


def source_consistency(spark: SparkSession, root: str) -> DataFrame:
    r = _mutuality_by_event(Tables(spark, root)).filter(F.col("event_id") != "")
    per = r.groupBy("source", "event_id").agg(F.avg("mutuality").alias("m"))
    out = per.groupBy("source").agg(F.count("m").alias("events"), F.avg("m").alias("mean_of_means"),
                                    F.stddev_samp("m").alias("sd_of_means"))
    return out.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("sd_of_means").asc_nulls_last()))
                          .cast("int"))


def event_divergence(spark: SparkSession, root: str) -> DataFrame:
    r = _mutuality_by_event(Tables(spark, root)).filter(F.col("event_id") != "")
    per = r.groupBy("event_id", "source").agg(F.avg("mutuality").alias("m"))
    out = per.groupBy("event_id").agg(F.count("m").alias("sources"), F.stddev_samp("m").alias("sd_between"),
                                      F.min(F.struct(-F.col("m"), F.col("source"))).alias("_best"))
    return (out.select("event_id", "sources", "sd_between", F.col("_best.source").alias("max_source"))
            .withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("sd_between").desc_nulls_last())).cast("int")))


def source_gap_test(spark: SparkSession, root: str) -> DataFrame:
    r = _mutuality_by_event(Tables(spark, root))
    return stats.pairwise_group_tests(r, "source", "mutuality", min_n=2)


def measure_minmax_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = _corpus_once(spark, t)
    r = _rates(t, d)
    esc = tx.event_naming(d, t.lexicon).select("source", "url", "escalation")
    long = (r.join(esc, ["source", "url"], "left")
            .unpivot(["source", "url"], ["mutuality", "hedging", "escalation"], "measure", "value"))
    means = long.groupBy("source", "measure").agg(F.avg("value").alias("mean"))
    return stats.minmax_scale(means, ["measure"], "mean").select("source", "measure", "mean", "scaled")


def text_annotation_requests(spark: SparkSession, root: str, max_chars: int = ANNOTATION_TEXT_CHARS) -> DataFrame:
    d = docs(Tables(spark, root)).filter(F.col("text") != "")
    body = F.substring("text", 1, max_chars)
    payload = F.to_json(F.struct("source", "topic", "event_id", "title", body.alias("text")))
    return d.select("source", "url", F.length(body).cast("int").alias("n_chars"), payload.alias("payload"))


def annotation_parse(spark: SparkSession, root: str) -> DataFrame:
    return an.parse_annotations(Tables(spark, root).annotations)


def annotation_agreement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return an.annotation_agreement(mutuality(t, docs(t)), an.parse_annotations(t.annotations))


# ---------------------------------------------------------------- syntax

def directness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sx.directness(t.tokens, t.articles)


def verb_strength(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sx.verb_strength(t.tokens, t.lexicon)


def subject_pattern(spark: SparkSession, root: str) -> DataFrame:
    return sx.subject_pattern(Tables(spark, root).tokens)


def pronoun_resolution(spark: SparkSession, root: str) -> DataFrame:
    return sx.resolve_pronouns(Tables(spark, root).tokens)


def svo_triples(spark: SparkSession, root: str) -> DataFrame:
    return sx.svo_triples(Tables(spark, root).tokens)


def blame_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sx.blame(sx.svo_triples(t.tokens), t.tokens, t.lexicon)


def length_bias(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of strong-verb counts, and of their density, with
    document length, over all documents and per source."""
    t = Tables(spark, root)
    tok = sx.unique_tokens(t.tokens)
    ladder = (t.lexicon.filter(F.col("lexicon") == "strength").select(F.lower("term").alias("_l")).distinct())
    per = (tok.join(F.broadcast(ladder), F.lower(tok["lemma"]) == ladder["_l"], "left")
           .groupBy("doc_id").agg(F.count_if(F.col("pos") != "PUNCT").alias("words"),
                                  F.count_if(F.col("_l").isNotNull() & F.col("pos").isin(*sx.LADDER_POS)).alias("verbs")))
    d = docs(t).select(F.col("id").alias("doc_id"), "source").distinct()
    j = per.join(d, "doc_id").withColumn("density", F.try_divide(F.col("verbs") * 1000.0, F.col("words")))

    def scope(df, name_col):
        g = df.groupBy(name_col).agg(F.count("*").alias("n"), guarded_corr("verbs", "words").alias("r_count"),
                                     guarded_corr("density", "words").alias("r_density"))
        return g.select(F.col(name_col).alias("scope"), "n",
                        F.when(F.col("n") >= 3, F.col("r_count")).alias("r_count"),
                        F.when(F.col("n") >= 3, F.col("r_density")).alias("r_density"))

    return scope(j.withColumn("_all", F.lit("all")), "_all").unionByName(scope(j, "source"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """One flat row of all measures per corpus document: lexicon rates,
    naming register, sentiment summary and, where a parse exists, syntax
    measures (null without tokens; absent subject shares are 0)."""
    t = Tables(spark, root)
    c = _corpus_once(spark, t)
    d = c.select("id", "source", "url", "event_id", "date", "lang")
    m = mutuality(t, c).select("source", "url", F.col("rate").alias("mutuality_rate"), F.col("n_hits").alias("mutuality_hits"))
    h = hedging(t, c).select("source", "url", F.col("rate").alias("hedging_rate"))
    n = tx.event_naming(c, t.lexicon).select("source", "url", "escalation", "max_weight", "dominant")
    s = (tx.targeted_sentiment(c, t.lexicon).groupBy("source", "url")
         .agg(F.max(F.when(F.col("most_criticised"), F.col("actor"))).alias("most_criticised"),
              F.first("gap").alias("sentiment_gap")))
    dr = sx.directness(t.tokens, t.articles).select(F.col("doc_id").alias("id"), "directness")
    vs = sx.verb_strength(t.tokens, t.lexicon).select(F.col("doc_id").alias("id"), "max_strength", "mean_strength")
    classes = [c for c, _, _ in sx.SUBJECT_CLASSES] + ["other"]
    sp = (sx.subject_pattern(t.tokens).groupBy(F.col("doc_id").alias("id")).pivot("class", classes).agg(F.first("share")))
    sp = sp.select("id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"subj_{c}") for c in classes])
    bl = sx.blame(sx.svo_triples(t.tokens), t.tokens, t.lexicon).select(F.col("doc_id").alias("id"), "blame")
    out = (d.join(m, ["source", "url"], "left").join(h, ["source", "url"], "left").join(n, ["source", "url"], "left")
           .join(s, ["source", "url"], "left").join(dr, "id", "left").join(vs, "id", "left")
           .join(sp, "id", "left").join(bl, "id", "left"))
    return out
