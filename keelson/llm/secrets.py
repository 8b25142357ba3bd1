"""Secrets in texts: known forms by pattern, unknown ones by character model.

Two Markov models of neighbouring characters, one of random strings and one
of ordinary identifiers and words, are trained from labelled samples. A long
run of characters whose log-likelihood ratio favours the random model counts
as a secret, also where no pattern knows its form. Everything runs as column
expressions; the trained table has one entry for each pair of characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import hashed_uniform
from keelson.llm.text import let, text_or_empty

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]{24,}"
#: Kind, pattern, the group whose length counts, its least length; in the order of reports.
PATTERNS = (("assign", ASSIGNED, 2, 6), ("access", ACCESS_KEY, 0, 20), ("hex", HEX, 0, 24))
RUN = "[A-Za-z0-9+/_=-]{16,}"
RANDOM = "random"
#: The least log-likelihood ratio of a run, in all and for each character, in nats.
LEAST_RATIO, LEAST_RATIO_EACH = 20.0, 0.8
#: Rulers and fillers repeat a few characters; neither model has seen them.
LEAST_CHARACTERS = 8
FIRST, CODES = ord("+"), ord("z") - ord("+") + 1
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _found(text: Column, pattern: str, kind: int, group: int, least: int, judge=None) -> Column:
    """Spans of the leftmost matches that do not overlap, by start.

    Matches whose group is too short, or that ``judge`` refuses, are dropped
    afterwards, so they still hide what they cover.
    """
    expression = F.lit(pattern)
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, expression, F.lit(0))
    groups = F.regexp_extract_all(text, expression, F.lit(group)) if group else matches
    rows = F.arrays_zip(F.transform(between, F.length).alias("gap"), matches.alias("all"), groups.alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(so_far: Column, row: Column) -> Column:
        begin = so_far["at"] + row["gap"]
        end = begin + F.coalesce(F.length(row["all"]), F.lit(0))
        good = F.length(row["part"]) >= least
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(good if judge is None else good & judge(row["part"]), F.array_append(so_far["spans"], span))
        return F.struct(end.alias("at"), F.coalesce(spans, so_far["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(rows, start, add)["spans"]).otherwise(F.array().cast(SPAN))


def _pairs(run: Column) -> Column:
    """An index for each two neighbouring characters of a run."""
    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c) - FIRST)
    two = lambda own: F.transform(F.sequence(F.lit(0), F.length(run) - 2), lambda i: F.get(own, i) * CODES + F.get(own, i + 1))
    return let(codes, two)


def random_strings(spark: SparkSession, n: int = 20_000, seed: int = 11) -> DataFrame:
    """Labelled random samples: digests written in hexadecimal, in base 64 and in capitals with digits."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "id").cast("binary"), 256)
    coded = F.base64(F.unhex(digest))
    form = F.element_at(F.array(digest, coded, F.upper(F.regexp_replace(coded, "[+/=]", ""))), (F.col("id") % 3 + 1).cast("int"))
    return spark.range(n).select(form.alias("run"), F.lit(True).alias("random"))


def ordinary_strings(docs: DataFrame, text: str = "text", documents: int = 5_000, seed: int = 11) -> DataFrame:
    """Labelled ordinary samples: the words and identifiers of at most about
    ``documents`` documents, without what a pattern knows as a secret. Texts
    are drawn by a hash, so the same documents always give the same sample,
    and copies of a text count once."""
    share = min(1.0, documents / max(docs.count(), 1))
    texts = docs.select(text_or_empty(text).alias("text"))
    drawn = texts.where(hashed_uniform(seed, "text") < share).distinct()
    clean = F.col("text")
    for _, pattern, _, _ in PATTERNS:
        clean = F.regexp_replace(clean, pattern, " ")
    return drawn.select(F.explode(F.regexp_extract_all(clean, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("run"), F.lit(False).alias("random"))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random against ordinary, for each pair of
    characters, from labelled samples (run, random). Half a count is added to
    every pair; without samples all ratios are 0."""
    rows = samples.select("random", F.explode(_pairs(F.col("run"))).alias("pair")).groupBy("random", "pair").count().collect()
    counts = {True: [0.5] * CODES**2, False: [0.5] * CODES**2}
    for row in rows:  # at most two for each pair of characters
        counts[row["random"]][row["pair"]] += row["count"]
    ratios = []
    for a in range(CODES):
        own = {label: c[a * CODES : (a + 1) * CODES] for label, c in counts.items()}
        shift = math.log(sum(own[False]) / sum(own[True]))
        ratios += [math.log(r / o) + shift for r, o in zip(own[True], own[False])]
    return ratios


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a column ``into``: spans (start, kind, end) of all secrets.

    Places count code points from 0, the end excluded. ``kind`` is the place
    in PATTERNS; the one after them marks runs found by the character models,
    which are left out where they overlap a known form. Spans are sorted by
    start, then kind. A null or empty text has none. A column that is already
    called ``into`` is replaced.
    """
    table = F.lit(ratios)

    def looks_random(run: Column) -> Column:
        ratio = F.aggregate(_pairs(run), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        varied = F.size(F.array_distinct(F.split(run, ""))) >= LEAST_CHARACTERS
        return varied & (ratio >= LEAST_RATIO) & (ratio >= LEAST_RATIO_EACH * F.length(run))

    held = docs.select(F.struct("*").alias("row"), text_or_empty(text).alias("text"))
    known = F.concat(*(_found(F.col("text"), p, k, group, least) for k, (_, p, group, least) in enumerate(PATTERNS)))
    modelled = _found(F.col("text"), RUN, len(PATTERNS), 0, 16, looks_random)

    def together(base: Column) -> Column:
        apart = lambda span: ~F.exists(base, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return F.sort_array(F.concat(base, F.filter(modelled, apart)))

    return (
        held.select("row", let(known, together).alias("spans"))
        .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != into), F.col("spans").alias(into))
    )


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*(F.lit(name) for name, *_ in PATTERNS), F.lit(RANDOM))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, ratios: list[float], text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts stay as they are, null included."""
    nothing = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def add(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, F.greatest(span["start"] - so_far["at"], F.lit(0)))
        new = F.when(span["start"] >= so_far["at"], F.concat(so_far["text"], gap, F.lit(mark))).otherwise(so_far["text"])
        return F.struct(new.alias("text"), F.greatest(so_far["at"], span["end"]).alias("at"))

    def rest(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

    column = "secret spans"
    cleaned = F.when(F.size(column) > 0, F.aggregate(column, nothing, add, rest)).otherwise(F.col(text))
    return find_secrets(docs, ratios, text, column).withColumn(text, cleaned).select(*docs.columns)
