"""Texts scored by an interpolated modified Kneser-Ney model.

Word pairs are counted in Spark and kept as sorted arrays of integers in the
shared folder, split into files by range. Scoring workers map the files into
memory and read only the pages they need, so the model may be larger than an
executor. Words stand for themselves as 64-bit hashes, then as their places
in the sorted list of hashes, so that a pair is one integer.

A word's probability after another is its discounted share of the pairs that
begin there, plus what the discounts leave free times its share of all
distinct pairs, which rests on equal shares for all words and one unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.array_files import counted, looked_up, packed, unpacked
from keelson.llm.storage import shared_folder, stored
from keelson.sources.arrays import mapped, write_arrays

#: No word is a space, so its hash can stand for the end of a text.
END = xxhash.xxh64_intdigest(b" ")
#: As the first of a pair: 0 is the start of a text, this an unknown word.
UNKNOWN = np.uint64(0xFFFFFFFF)
TOKENS_AT_ONCE = 1_000_000
BLOBS = "bucket long, keys binary, counts binary"


def hashed(text: str | None) -> np.ndarray:
    """The hashes of a text's words, A-Z in lower case, and of its end."""
    words = (text or "").encode().lower().split()
    return np.fromiter((*map(xxhash.xxh64_intdigest, words), END), np.uint64, len(words) + 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with the hashes of their texts, in runs of bounded size."""
    for batch in batches:
        start, run, size = 0, [], 0
        for i, text in enumerate(batch.column(0)):
            run.append(hashed(text.as_py()))
            size += len(run[-1])
            if size >= TOKENS_AT_ONCE or i == batch.num_rows - 1:
                yield batch.slice(start, len(run)), run
                start, run, size = i + 1, [], 0


def _blobs(buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket; ``keys`` rise, ``buckets`` with them or not."""
    order = np.argsort(buckets, kind="stable")
    buckets, keys, counts = buckets[order], keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    parts = list(zip(starts, np.r_[starts[1:], len(keys)]))
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets[starts].astype(np.int64)), pa.array([packed(keys[a:b], True) for a, b in parts], pa.binary()),
         pa.array([packed(counts[a:b]) for a, b in parts], pa.binary())], ["bucket", "keys", "counts"])


def _gathered(rows: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([unpacked(x.as_py(), True) for x in rows.column("keys")])
    counts = np.concatenate([unpacked(x.as_py()) for x in rows.column("counts")]).astype(np.int64)
    return rows.column("bucket")[0].as_py(), *counted(keys, counts)


def discounts(with_count: np.ndarray) -> np.ndarray:
    """What counts of 1, 2 and more give up, from how many things have counts 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(n) for n in with_count)
    share = n1 / (n1 + 2 * n2) if n1 else 0.0
    given = [k - (k + 1) * share * more / n if n else k / 2 for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.clip(given, 0, [1, 2, 3])


@dataclass(frozen=True)
class Model:
    """Paths of the model's files, and the numbers that hold for all words.

    Word files hold hashes, counts and distinct words before; pair files hold
    pairs and counts; first-word files hold words and how many of the pairs
    they begin were seen once, twice and more often.
    """

    words: tuple[str, ...]
    pairs: tuple[str, ...]
    vocabulary: int
    tokens: int
    texts: int
    distinct: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_rest: float

    def score(self, texts: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each text of hashes: known tokens, log10 by word frequency, log10 by this model."""
        word_files = [[*mapped(f"{p}/words", 2), *mapped(f"{p}/before", 1)] for p in self.words]
        pair_files, first_files = ([mapped(f"{p}/{name}", n) for p in self.pairs] for name, n in (("pairs", 2), ("firsts", 4)))
        sizes = np.array([len(t) for t in texts])
        place, count, before = looked_up(word_files, np.concatenate(texts), 2)
        starts = np.cumsum(sizes) - sizes
        first, total = np.roll(place, 1).astype(np.uint64), np.roll(count, 1)
        first[first == 0] = UNKNOWN
        first[starts], total[starts] = 0, self.texts

        _, seen = looked_up(pair_files, first << np.uint64(32) | place.astype(np.uint64), 1)
        _, *followers = looked_up(first_files, first, 3)
        give = np.array([0.0, *self.pair_discounts])
        rest = sum(d * n for d, n in zip(self.pair_discounts, followers))
        alone = np.maximum(before - np.array([0.0, *self.word_discounts])[np.minimum(before, 3)], 0) / max(self.distinct, 1)
        alone += self.word_rest / (self.vocabulary + 1)
        known = total > 0
        chance = np.where(known, (seen - give[np.minimum(seen, 3)] + rest * alone) / np.maximum(total, 1), alone)
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
        for each in (count > 0, base, np.log10(chance)):
            yield np.add.reduceat(each.astype(float), starts)


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count the words and word pairs of all texts. Null texts count as empty; without rows every chance is 1.

    A vocabulary may have up to 2**32 - 2 words. Files are as many as shuffle partitions.
    """
    spark = docs.sparkSession
    folder, files = shared_folder(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(text)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, run in _runs(batches):
            words, counts = counted(np.concatenate(run))
            yield _blobs((words >> np.uint64(32)) * np.uint64(files) >> np.uint64(32), words, counts)

    def write_words(rows: pa.Table) -> pa.Table:
        bucket, words, counts = _gathered(rows)
        write_arrays(f"{folder}/{bucket:05d}/words", words, counts, np.cumsum(counts) - counts)
        ended = int(counts[words == np.uint64(END)].sum())
        return pa.table({"bucket": [bucket], "words": [len(words)], "tokens": [int(counts.sum())], "texts": [ended]})

    found = texts.mapInArrow(count_words, BLOBS).groupBy("bucket").applyInArrow(write_words, "bucket long, words long, tokens long, texts long")
    parts = sorted(stored(found, "model-words").collect())  # one row for each file
    paths = tuple(f"{folder}/{r['bucket']:05d}" for r in parts)
    vocabulary, tokens, n_texts = (sum(r[c] for r in parts) for c in ("words", "tokens", "texts"))
    if not parts:
        return Model((), (), 0, 0, 0, 0, (0.0,) * 3, (0.0,) * 3, 1.0)
    if vocabulary >= int(UNKNOWN):
        raise ValueError("the vocabulary is too large")
    ends = np.cumsum([r["words"] for r in parts])  # places of words count from 1
    passed = n_texts + np.cumsum([0, *(r["tokens"] for r in parts)])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [mapped(f"{p}/words", 3) for p in paths]
        for _, run in _runs(batches):
            place, count, before = looked_up(words, np.concatenate(run), 2)
            before += passed[np.searchsorted(ends, place)]
            starts = np.cumsum([0, *map(len, run[:-1])])
            first, count, before = np.roll([place, count, before], 1, axis=1)
            first[starts], count[starts], before[starts] = 0, n_texts, 0
            pairs, at, counts = np.unique(first.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64), return_index=True, return_counts=True)
            # A word begins as many pairs as it has tokens. Spread over second words they fill files of about equal size.
            filled = before[at] + count[at] * (place[at] / (vocabulary + 1))
            yield _blobs((filled * files / (tokens + n_texts)).astype(np.int64), pairs, counts)

    def write_pairs(rows: pa.Table) -> pa.Table:
        bucket, pairs, counts = _gathered(rows)
        write_arrays(f"{folder}/{bucket:05d}/pairs", pairs, counts.astype(np.uint32))
        first = pairs >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
        often = (np.add.reduceat((np.minimum(counts, 3) == k).astype(np.int64), starts).astype(np.uint32) for k in (1, 2, 3))
        write_arrays(f"{folder}/{bucket:05d}/firsts", first[starts], *often)
        second, before = counted(pairs & np.uint64(0xFFFFFFFF))
        blobs = _blobs(np.searchsorted(ends, second), second, before)
        having = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()
        return pa.Table.from_batches([blobs]).append_column("file", pa.array([bucket] * len(blobs), pa.int64())).append_column(
            "having", pa.array([having if i == 0 else None for i in range(len(blobs))], pa.list_(pa.int64())))

    found = texts.mapInArrow(count_pairs, BLOBS).groupBy("bucket").applyInArrow(write_pairs, f"{BLOBS}, file long, having array<long>")
    pairs = stored(found, "model-pairs")

    def write_before(rows: pa.Table) -> pa.Table:
        bucket, second, before = _gathered(rows)
        offset = int(ends[bucket - 1]) if bucket else 0
        types = np.zeros(int(ends[bucket]) - offset, np.uint32)
        types[second.astype(np.int64) - 1 - offset] = before
        write_arrays(f"{paths[bucket]}/before", types)
        return pa.table({"distinct": [int(before.sum())], "having": [np.bincount(np.minimum(before, 5), minlength=6)[1:5].tolist()],
                         "more": [int((before >= 3).sum())]})

    befores = pairs.select("bucket", "keys", "counts").groupBy("bucket").applyInArrow(write_before, "distinct long, having array<long>, more long").collect()
    having = np.sum([r["having"] for r in befores], axis=0)
    distinct, word_discounts = sum(r["distinct"] for r in befores), discounts(having)
    rest = float(word_discounts @ [having[0], having[1], sum(r["more"] for r in befores)]) / distinct
    of_files = pairs.where("having is not null").select("file", "having").collect()
    pair_discounts = discounts(np.sum([r["having"] for r in of_files], axis=0))
    return Model(paths, tuple(f"{folder}/{r['file']:05d}" for r in sorted(of_files)), vocabulary, tokens, n_texts, distinct,
                 tuple(pair_discounts.tolist()), tuple(word_discounts.tolist()), rest)


def score(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, n_tokens, n_known, base_score and score of each whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _runs(batches):
            known, base, own = model.score(texts)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[1:], pa.array([len(t) for t in texts], pa.int64()), pa.array(known.astype(np.int64)), pa.array(base), pa.array(own)],
                [*rows.schema.names[1:], "n_tokens", "n_known", "base_score", "score"])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(F.col(text).alias(" text"), *keep).mapInArrow(run, f"{kept}, n_tokens long, n_known long, base_score double, score double")
