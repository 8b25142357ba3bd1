"""Licences in texts: short phrases in place, notices by set similarity.

Notices are found by an exact similarity join between blocks of text and
templates. The words of all templates are ordered by their frequency in the
whole corpus, rarest first. A block that holds enough of a template must hold
one of its rarest words, so most blocks fall away at once. Blocks with too few
words of any template go next, and those in which too few words follow the last
rare one to reach the threshold. Only the rest is compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import ascii_lower, let, pieces, text_or_empty

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: The standard notices, as their licences give them, by opening and further passages. What follows a slash in a name tells passages of one licence apart.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation",
    "cc-by": "This work is licensed under a Creative Commons Attribution International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution NonCommercial International License",
    "mit/conditions": "and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit/notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit/warranty": "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "apache-2/warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS "
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
    "and limitations under the License.",
    "bsd/source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd/binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
    "the documentation and/or other materials provided with the distribution.",
    "bsd/names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission.",
    "bsd/warranty": "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT "
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED "
    "TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    "gpl/version": "either version 3 of the License, or (at your option) any later version",
    "gpl/warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
    "gpl/copy": "You should have received a copy of the GNU General Public License along with this program. If not, see",
}
THRESHOLD = 0.9


def license_words(text: str = "text") -> Column:
    return pieces(ascii_lower(text_or_empty(text)), NO_WORD)


def _notice_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def template_words(notices: Mapping[str, str]) -> dict[str, list[str]]:
    """The distinct words of each notice."""
    return {label: sorted(set(_notice_words(text))) for label, text in notices.items()}


def block_step(notices: Mapping[str, str]) -> int:
    """The words of the longest notice. Blocks start at every step and are twice as long, so one of them holds any whole notice."""
    return max(len(_notice_words(text)) for text in notices.values())


def _small_table(docs: DataFrame, rows: Sequence[tuple], *names: str) -> DataFrame:
    """A table of literals; ``rows`` has at least one row."""
    structs = [F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rows]
    return docs.sparkSession.range(1).select(F.inline(F.array(*structs)))


def word_frequencies(docs: DataFrame, words: Sequence[str], text: str = "text") -> dict[str, int]:
    """How often each of the given words stands in the whole corpus."""
    wanted = _small_table(docs, [(w,) for w in words], "word")
    counted = docs.select(F.explode(license_words(text)).alias("word")).join(F.broadcast(wanted), "word").groupBy("word").count()
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in counted.collect()}  # one row for each given word


def candidate_blocks(docs: DataFrame, templates: Mapping[str, list[str]], step: int, threshold: float, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, block, label, words, own, needed) of all blocks of ``step`` times two words that may hold ``threshold`` of a template.

    ``words`` are the block's words that any template has, ``own`` those of
    the label's template, both rarest first.
    """
    frequency = word_frequencies(docs, sorted(set().union(*templates.values())), text)
    order = sorted(frequency, key=lambda w: (frequency[w], w))
    prefixes, sizes = [], []
    for label, words in templates.items():
        own = sorted(words, key=order.index)
        needed = math.ceil(threshold * len(own) - 1e-9)
        first = len(own) - needed + 1
        prefixes += [(w, label) for w in own[:first]]
        sizes.append((label, needed, own))
    rare = F.array(*(F.lit(w) for w in sorted({w for w, _ in prefixes})))
    least = min(needed for _, needed, _ in sizes)

    def blocks(words: Column) -> Column:
        last = F.greatest(F.ceil(F.size(words) / step) - 2, F.lit(0)).cast("int")
        inside = lambda start: F.sequence(start, F.least(start + 2 * step, F.size(words)) - 1)
        block = lambda k: F.array_distinct(F.transform(inside(k * step), lambda i: F.get(words, i)))
        return F.when(F.size(words) >= least, F.transform(F.sequence(F.lit(0), last), block)).otherwise(F.array().cast("array<array<string>>"))

    found = docs.select(F.col(key).alias("key"), F.posexplode(let(license_words(text), blocks)).alias("block", "words"))
    found = found.where((F.size("words") >= least) & F.arrays_overlap("words", rare))
    known = found.withColumn("words", F.array_intersect(F.array(*map(F.lit, order)), "words"))
    index, template = _small_table(docs, prefixes, "word", "label"), _small_table(docs, sizes, "label", "needed", "own")
    after = F.size("words") - F.col("last") - 1
    return (
        known.select("*", F.posexplode("words").alias("place", "word")).join(F.broadcast(index), "word")
        .groupBy("key", "block", "words", "label").agg(F.count("*").alias("rare"), F.max("place").alias("last"))
        .join(F.broadcast(template), "label").where((F.size("words") >= F.col("needed")) & (F.col("rare") + after >= F.col("needed")))
        .select(F.col("key").alias(key), "block", "label", "words", "own", "needed")
    )


def similar_blocks(docs: DataFrame, notices: Mapping[str, str] = NOTICES, threshold: float = THRESHOLD, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """(key, block, label, share, words) of all text blocks that hold at least ``threshold`` of a notice's words.

    ``block`` counts steps of ``block_step`` words from 0, ``words`` are the
    block's words that any notice has. Null and empty texts have no block.
    """
    candidates = candidate_blocks(docs, template_words(notices), block_step(notices), threshold, text, key)
    shared = F.size(F.array_intersect("words", "own"))
    return candidates.where(shared >= F.col("needed")).select(key, "block", "label", (shared / F.size("own")).alias("share"), "words")


def variants(templates: Mapping[str, list[str]], threshold: float) -> list[tuple[str, str, list[str]]]:
    """(label, other, words) for every two notices so alike that a text of ``other`` passes for ``label``: the words that only ``label`` has."""
    close = lambda a, b: len(set(a) & set(b)) >= threshold * len(a) - 1e-9
    return [(x, y, sorted(set(a) - set(b))) for x, a in templates.items() for y, b in templates.items() if x != y and close(a, b)]


def told_apart(blocks: DataFrame, notices: Mapping[str, str] = NOTICES, threshold: float = THRESHOLD, key: str = "doc_id") -> DataFrame:
    """``blocks`` of similar_blocks without mistaken variants.

    Of notices that differ in a few words, a label goes where one of the words
    that set it apart is missing, and where another notice is there with more
    such words.
    """
    alike = variants(template_words(notices), threshold)
    if not alike:
        return blocks
    pairs = _small_table(blocks, alike, "label", "other", "apart")
    missing = F.size(F.array_except("apart", "words")) > 0
    sure = blocks.join(blocks.join(F.broadcast(pairs), "label").where(missing).select(key, "block", "label"), [key, "block", "label"], "left_anti")
    # A notice that crosses the end of a block is whole in the next, so neighbours count too.
    plain = _small_table(blocks, [(x, y) for x, y, apart in alike if not apart] or [("", "")], "plain", "label")
    near = F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)).alias("block")
    replaced = sure.join(F.broadcast(plain), "label").select(key, near, F.col("plain").alias("label"))
    return sure.join(replaced, [key, "block", "label"], "left_anti")


def phrase_places(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep``, n_words, and the word places (label, start) at which a phrase's words stand one after the other."""

    def places(words: Column) -> Column:
        line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

        def of(joined: Column, phrase: str, label: str) -> Column:
            own = phrase.split()
            here = lambda i: reduce(lambda a, b: a & b, (F.get(words, i + k) == w for k, w in enumerate(own)))
            starts = F.filter(F.sequence(F.lit(0), F.size(words) - len(own)), here)
            found = F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("start")))
            return F.when(F.contains(joined, F.lit(f" {phrase} ")), found).otherwise(F.array().cast("array<struct<label:string,start:bigint>>"))

        return F.struct(F.size(words).cast("long").alias("n_words"), let(line, lambda joined: F.concat(*(of(joined, *p) for p in phrases.items()))).alias("places"))

    return docs.select(*keep, let(license_words(text), places).alias(" found")).select(*keep, "` found`.n_words", "` found`.places")


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: key, n_words, places of phrases, all labels sorted, and a score.

    The score is 1 where a phrase stands, else the largest share of a notice
    found in a block, else 0. A null text counts as empty. Rows that are equal
    in key and text share their result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    blocks = told_apart(similar_blocks(rows, key="row"), key="row")
    notices = blocks.groupBy("row").agg(F.collect_set(F.substring_index("label", "/", 1)).alias("notices"), F.max("share").alias("share"))
    phrases = phrase_places(rows, keep=("key", "row"))
    labels = F.array_union(F.transform("places", lambda p: p["label"]), F.coalesce("notices", F.array().cast("array<string>")))
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return phrases.join(notices, "row", "left").select(F.col("key").alias(key), "n_words", "places", F.sort_array(labels).alias("labels"), score.alias("score"))
