"""Quality rules as a short-circuit cascade.

A document is rejected when any rule rejects it, so the verdict does not
depend on the order of the rules, but the cost does. The order is chosen
from a sample: each rule is timed and its rejections counted there, and the
rules run by rejections per second. A document that one rule rejects is not
measured by the rules after it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import let, pieces, text_or_empty

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_characters(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def word_characters(words: Column) -> Column:
    return F.aggregate(words, F.lit(0).cast("long"), lambda total, word: total + F.length(word))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))


def window_hashes(words: Column) -> Column:
    """A 64-bit hash for each run of eight words; empty for shorter texts."""

    def hashes(own: Column) -> Column:
        last = F.size(own) - WINDOW_WORDS
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(WINDOW_WORDS))))

    return let(words, hashes)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window found at least twice, its first place included.

    Windows are sorted by hash, so that equal ones are neighbours; the places
    of those are sorted back and each adds the words no earlier one covered.
    Texts without a repeated window skip the sorting.
    """

    def places(windows: Column) -> Column:
        same = lambda i, j: F.get(windows, i)["hash"].eqNullSafe(F.get(windows, j)["hash"])
        found = F.filter(F.sequence(F.lit(0), F.size(windows) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(found, lambda i: F.get(windows, i)["place"]))

    def covered(starts: Column) -> Column:
        nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
        add = lambda so_far, start: F.struct(
            (so_far["words"] + F.least(F.lit(WINDOW_WORDS), start - so_far["last"])).alias("words"), start.alias("last")
        )
        return F.aggregate(starts, nothing, add)["words"]

    def counted(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        none = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(none, F.lit(0).cast("long")).otherwise(covered(let(by_hash, places)))

    return let(window_hashes(words), counted)


#: What the rules measure, as expressions over a text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: word_characters(words),
    "n_symbols": lambda text, words: count_characters(text, SYMBOLS),
    "n_dup_lines": lambda text, words: duplicate_lines(text),
    "n_repeat_words": lambda text, words: repeated_words(words),
    "n_capitals": lambda text, words: count_characters(text, CAPITALS),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document by the named measures, handed over in that order."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


TOO_SHORT = Rule("too_short", ("n_words",), lambda n: n < 20)
REPEATED_PASSAGES = Rule("repeated_passages", ("n_repeat_words", "n_words"), lambda r, n: 100 * r > 30 * n)
#: Prose carries a symbol every few hundred words; tables and markup debris carry one for most words.
SYMBOL_HEAVY = Rule("symbol_heavy", ("n_symbols", "n_words"), lambda s, n: 10 * s > 3 * n)
ODD_WORD_LENGTH = Rule("odd_word_length", ("word_chars", "n_words"), lambda c, n: (c < 2 * n) | (c > 15 * n))
REPEATED_LINES = Rule("repeated_lines", ("n_dup_lines", "n_words"), lambda d, n: 10 * d > n)
SHOUTING = Rule("shouting", ("n_capitals", "word_chars"), lambda u, c: 2 * u > c)
RULES = (TOO_SHORT, REPEATED_PASSAGES, SYMBOL_HEAVY, ODD_WORD_LENGTH, REPEATED_LINES, SHOUTING)


def _rejected(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether one of the rules rejects; those after the first that does are not worked out."""

    def cascade(words: Column) -> Column:
        verdict = F.lit(False)
        for rule in reversed(rules):
            verdict = F.when(rule.rejects(*(MEASURES[m](text, words) for m in rule.measures)), F.lit(True)).otherwise(verdict)
        return verdict

    return let(pieces(text), cascade)


def ranked_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 2000,
                 seed: int = 7) -> list[tuple[Rule, float, float]]:
    """The rules by rejections per second on about ``sample_rows`` random
    documents, each with its rejected share and its seconds there."""
    rows = docs.count()
    sample = docs.sample(min(1.0, sample_rows / max(rows, 1)), seed).select(text_or_empty(text).alias("text")).persist()
    try:
        drawn = sample.count()

        def timed(own: Sequence[Rule]) -> tuple[int, float]:
            began = time.perf_counter()
            return sample.agg(F.count_if(_rejected(F.col("text"), own))).first()[0], time.perf_counter() - began

        idle = min(timed(())[1] for _ in range(3))
        found = []
        for rule in rules:
            runs = [timed((rule,)) for _ in range(2)]
            seconds = max(min(s for _, s in runs) - idle, 1e-4)
            found.append((rule, runs[0][0] / max(drawn, 1), seconds))
    finally:
        sample.unpersist()
    return sorted(found, key=lambda x: -x[1] / x[2])


def quality_filter(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns as they were.

    A null text counts as empty. Repeated rows are judged alike.
    """
    rejected = _rejected(text_or_empty(text), [rule for rule, _, _ in ranked_rules(docs, rules, text)])
    return docs.where(~rejected)


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Keys, every measure and the verdict ``kept`` of each document.

    The cascade reads the measures that the report holds anyway. A null text
    counts as empty: no words, all measures 0, not kept.
    """
    ranked = ranked_rules(docs, rules, text)
    measured = (
        docs.select(F.struct(*dict.fromkeys((*keys, text))).alias("row"), text_or_empty(text).alias("text"))
        .withColumn("words", pieces(F.col("text")))
        .select("row", *(measure(F.col("text"), F.col("words")).alias(name) for name, measure in MEASURES.items()))
    )
    verdict = F.lit(True)
    for rule, _, _ in reversed(ranked):
        verdict = F.when(rule.rejects(*map(F.col, rule.measures)), F.lit(False)).otherwise(verdict)
    return measured.withColumn("kept", verdict).select(*(F.col("row")[k].alias(k) for k in keys), *MEASURES, "kept")
