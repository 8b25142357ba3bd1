"""Alignment of two tokenizers over a corpus, each distinct text once.

Documents are grouped by their full text. A distinct text is encoded by both
tokenizers, and the places where tokens of both end cut it into groups; the
two tokens that end there are linked. Links are counted over the corpus, each
as often as its text occurs, and a text's measures go back to all its
documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keelson.llm.skew import join_weighted
from keelson.llm.storage import stored
from keelson.llm.token_store import WordIds

CHARACTERS_AT_ONCE, WORDS_REMEMBERED = 500_000, 600_000
SPACE = "▁"


def _bytes_of_marks() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands: itself if printable in Latin-1, else the next one from U+0100."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class SpacedWordIds(WordIds):
    """Encodes texts with a space before them by a byte-level tokenizer, each distinct word once.

    Such a tokenizer takes a word with the space before it. Texts in which
    white space follows white space are encoded whole, since a gap's tokens
    depend on what comes after it.
    """

    letters_only = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
    words = re.compile(r" ?[^ \n]+|[ \n]")
    gap = re.compile(r"\s\s")

    def __init__(self, tokenizer: str):
        self.tokenizer, self.kind, self.known = Tokenizer.from_str(tokenizer), np.dtype("<i4"), {}
        self.tokenizer.encode_special_tokens = True
        self.letters = self._without_rules(tokenizer)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        spaced = [f" {text}" for text in texts]
        words = [None if self.gap.search(text) else self.words.findall(text) for text in spaced]
        self._learn(set(chain.from_iterable(filter(None, words))).difference(self.known))
        for text, own in zip(spaced, words):
            yield self.whole(text) if own is None else b"".join(map(self.known.__getitem__, own))


class Aligner:
    """Both tokenizers, with the bytes that each token stands for."""

    def __init__(self, byte_level: bytes, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.first, self.second = SpacedWordIds(byte_level.decode()), SentencePieceProcessor(model_proto=model)
        marks, sp, vocabulary = _bytes_of_marks(), self.second, self.first.tokenizer.get_vocab()
        written = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            written[i] = bytes(map(marks.__getitem__, token)) if set(token) <= marks.keys() else token.encode()
        pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        self.written = written, [bytes([int(p[3:-1], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.array(list(map(len, w))) for w in self.written]
        #: Ids in decimals with what follows them: another of the same tokenizer, the other tokenizer's, or the next group.
        self.decimals = [f"{i}{mark}" for i in range(max(map(len, self.written))) for mark in ",|;"]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of each text by both; none where either's tokens are not the text with a space before it."""
        for text, found, other in zip(texts, self.first.encode(texts), self.second.encode(texts, num_threads=1)):
            ids, whole = (np.frombuffer(found, self.first.kind).tolist(), other), f" {text}".encode()
            same = text and all(b"".join(map(written.__getitem__, own)) == whole for written, own in zip(self.written, ids))
            yield ids if same else ([], [])

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """Per text n_a, n_b, its groups in decimals, and its distinct links (a, b, n)."""
        encoded = list(self.encode(texts))
        n_a, n_b = (np.array([len(ids[side]) for ids in encoded]) for side in (0, 1))
        a, b = (np.concatenate([np.array(ids[side], np.int64) for ids in encoded]) for side in (0, 1))
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b)))
        both = np.zeros((2, (ends_a[-1] if len(a) else 0) + 1), bool)
        both[0, ends_a] = both[1, ends_b] = True
        shared = both.all(axis=0)
        cut_a, cut_b = shared[ends_a], shared[ends_b]

        # A group's tokens are written one after the other, those of the first tokenizer before those of the second.
        last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.r_[0, last_b + 1][np.cumsum(cut_a) - cut_a]] = a * 3 + cut_a
        order[np.arange(len(b)) + (last_a + 1)[np.cumsum(cut_b) - cut_b]] = b * 3 + 2 * cut_b
        at = np.r_[0, np.cumsum(n_a + n_b)]
        groups = ["".join(map(self.decimals.__getitem__, order[s:e].tolist()))[:-1] for s, e in zip(at, at[1:])]

        text = np.repeat(np.arange(len(texts)), n_a)[cut_a]
        pairs, own = np.unique(a[cut_a] << 32 | b[cut_b], return_inverse=True)
        keys, counts = np.unique(text * max(1, len(pairs)) + own, return_counts=True)
        text, own = np.divmod(keys, max(1, len(pairs)))
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs[own] >> 32, pairs[own] & 0xFFFFFFFF, counts)], ["a", "b", "n"])
        offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, links)],
                                          ["n_a", "n_b", "groups", "links"])


@lru_cache(maxsize=2)
def _aligner(byte_level: bytes, model: bytes) -> Aligner:
    return Aligner(byte_level, model)


def align(texts: DataFrame, byte_level: bytes, model: bytes) -> DataFrame:
    """``texts``, a table with a column ``text`` without nulls, with the tokens of each text aligned.

    ``byte_level`` is a tokenizers JSON file of that kind (A), ``model`` a
    sentencepiece model that sets a space before a text (B). Special tokens
    written in a text are plain text. Added are ``n_a`` and ``n_b``, the
    numbers of tokens; ``groups``, the ids between two common ends as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, how often the text links an A to a
    B id. A text whose tokens of either kind do not spell a space and the
    text has no tokens, nor has an empty one.
    """
    shared = texts.sparkSession.sparkContext.broadcast((byte_level, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            column = batch.column("text")
            start, part, size = 0, [], 0
            for i, text in enumerate(column):
                part.append(text.as_py())
                size += len(part[-1])
                if size >= CHARACTERS_AT_ONCE or i + 1 == len(column):
                    found = aligner.align(part)
                    rows = batch.slice(start, len(part))
                    yield pa.RecordBatch.from_arrays(rows.columns + found.columns, rows.schema.names + found.schema.names)
                    start, part, size = i + 1, [], 0

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema]
    return texts.mapInArrow(run, ", ".join([*fields, "n_a long, n_b long, groups string, links array<struct<a: int, b: int, n: int>>"]))


def count_links(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often each two ids are linked over the corpus, ``copies`` times for each text's link,
    and whether no other A id is linked to that B id more often."""
    links = aligned.select("copies", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum(F.col("n") * F.col("copies")).alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def alignment_report(docs: DataFrame, byte_level: bytes, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs`` how the two tokenizers agree on its text.

    Returns ``key``, n_a, n_b, n_groups, n_links, n_best (links to the B id
    that no other A id has more often), count_sum (the links' counts added
    up) and groups_sha256 ('' without tokens). A null text counts as empty,
    which has zeros; repeated rows and keys all get a row.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = rows.groupBy("text").agg(F.count("*").alias("copies"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    hashed = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(align(texts, byte_level, model).select(digest, "copies", "n_a", "n_b", hashed, "links"), "aligned-texts")

    counts = stored(count_links(aligned), "link-counts")
    counted = join_weighted(aligned.select("digest", F.inline("links")), counts, ["a", "b"], "count", most=100_000)
    sums = counted.groupBy("digest").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                         F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    measures = stored(aligned.drop("links").join(sums, "digest", "left").na.fill(0), "alignment-measures")
    found = join_weighted(rows.select("key", digest), measures, ["digest"], "copies", most=1000)
    return found.select(F.col("key").alias(key), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
