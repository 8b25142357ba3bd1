"""SimHash near-duplicates by bit-sliced comparison.

Fingerprints that differ in at most three bits agree in at least two of five
blocks of bits, so each is filed under the ten pairs of blocks. Fingerprints
filed alike are compared 64 at a time: bit planes are stored vertically, and
carry-save counters add up the differing bits of all of them at once. Blocks
in which every counter has passed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components, local_roots
from keelson.llm.storage import stored
from keelson.session import checkpoint_dir

SHINGLE_WORDS = 3
RADIUS = 3
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints of one key that are compared in one piece; more are dealt to pairs of pieces.
PIECE = 4096
#: Small keys are compared together up to this many fingerprints.
TOGETHER = 512
HASHES_AT_ONCE = 1 << 16

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None) -> int:
    """The SimHash of a whole text: a bit is set if it is set in over half of
    its shingles' hashes. Texts without a word have fingerprint 0."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        octets = hashes[start : start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fp) of every row; fp holds the 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["key", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, fp bigint")


def _fingerprint_of(text: Column) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(run, "bigint")(text)


def near_pairs(prints: np.ndarray, radius: int = RADIUS, queries: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of fingerprints at most ``radius`` bits apart."""
    n, counters = len(prints), max(1, radius.bit_length())
    lanes = np.zeros(-(-n // 64) * 64, np.uint64)
    lanes[:n] = prints
    octets = lanes.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.ascontiguousarray(np.unpackbits(octets, axis=1, bitorder="little").T)
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    for start in range(0, n, queries):
        own = prints[start : start + queries]
        row, word = (x.ravel() for x in np.indices((len(own), planes.shape[1]), np.int32))
        ahead = (word + 1) * 64 > row + start  # the rest was compared from the other side
        row, word = row[ahead], word[ahead]
        sums = np.zeros((counters, len(row)), np.uint64)
        over = np.zeros(len(row), np.uint64)
        for bit in range(64):
            carry = planes[bit, word] ^ np.where(own[row] >> np.uint64(bit) & np.uint64(1), _ALL, np.uint64(0))
            for digit in sums:
                digit ^= carry
                carry &= ~digit
            over |= carry
            if bit % 8 == 7:
                alive = over != _ALL
                row, word, sums, over = row[alive], word[alive], sums[:, alive], over[alive]
                if not len(row):
                    break
        if len(row):
            cell, lane = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            i, j = row[cell] + start, word[cell] * 64 + lane
            near = (i < j) & (j < n)
            i, j = i[near], j[near]
            exact = np.bitwise_count(prints[i] ^ prints[j]) <= radius
            yield i[exact], j[exact]


def joined(prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever the near pairs join, at most one for each fingerprint."""
    root = local_roots(len(prints), near_pairs(prints, radius))
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return prints[moved], prints[root[moved]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each cell. Rows (cell, fp) come sorted by cell."""

    def linked(parts: list[np.ndarray]) -> pa.RecordBatch:
        a, b = joined(np.unique(np.concatenate(parts)))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    waiting, size = [], 0
    cells, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        cells = np.concatenate([cells, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start > 1:
                waiting.append(prints[start:end])
                size += end - start
                if size >= TOGETHER:
                    yield linked(waiting)
                    waiting, size = [], 0
        if len(starts):
            cells, prints = cells[starts[-1] :], prints[starts[-1] :]
    if len(prints) > 1:
        waiting.append(prints)
    if waiting:
        yield linked(waiting)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within the radius.

    A key with more than PIECE fingerprints is cut into pieces, and each pair
    of pieces is a cell of its own, so no task needs a whole key.
    """
    masks = [sum(((1 << width) - 1) << at for at, width in pair) for pair in combinations(BLOCKS, 2)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    filed = prints.select(
        "fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("file", "bits")
    ).select("fp", F.xxhash64("file", "bits").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE)
    own = F.pmod(F.xxhash64("fp"), pieces)
    other = F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))
    cells = (
        filed.join(shared, "key")
        .select("fp", "key", own.alias("own"), other.alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fp")
    )
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links, "a bigint, b bigint")


def _grouped(found: DataFrame) -> DataFrame:
    """(fp, first, root) of every distinct fingerprint: its smallest key, and the fingerprint that stands for its group."""
    distinct = found.groupBy("fp").agg(F.min("key").alias("first"))
    roots = connected_components(near_links(distinct.select("fp")))
    return distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("root")).checkpoint()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fp, component) of every row of ``docs``.

    Rows link when their fingerprints differ in at most three bits; component
    is the smallest key that a row reaches over links, its own included. A
    null or blank text has fingerprint 0 and links like any other. Rows with a
    null key get their group's component, null if no key is known there.
    Repeated rows stay repeated.
    """
    checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, key, text).checkpoint()
    grouped = _grouped(found)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    named = grouped.join(smallest, "root").select("fp", "component")
    return found.join(named, "fp").select(F.col("key").alias(key), "fp", "component")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest key.

    Where a key does not name a single row, or is null, the row is told by its
    fingerprint too: different texts under one key stay, copies without a key go.
    """
    checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, key, text).checkpoint()
    least = F.min(F.struct(F.col("first").isNull().alias("unknown"), "first", "fp")).alias("least")
    chosen = _grouped(found).groupBy("root").agg(least).select(F.col("least.first").alias("key"), "least.fp")
    rows = found.where("key is not null").groupBy("key").agg(F.count("*").alias("rows"))
    kept = chosen.join(rows, "key", "left").checkpoint()
    once = docs.join(kept.where("rows = 1").select(F.col("key").alias(key)), key, "left_semi")

    unclear = kept.where("rows > 1 or key is null").select(F.col("key").alias(" key"), F.col("fp").alias(" chosen"))
    shared = docs.join(unclear.where("` key` is not null").select(F.col(" key").alias(key)), key, "left_semi")
    # Written first, or Spark would print all texts before it picks out these few.
    few = stored(shared.unionByName(docs.where(F.col(key).isNull())), "unclear-documents")
    printed = few.withColumn(" fp", _fingerprint_of(F.col(text)))
    same = F.col(key).eqNullSafe(F.col(" key")) & (F.col(" fp") == F.col(" chosen"))
    told = printed.dropDuplicates([key, " fp"]).join(unclear, same, "left_semi")
    return once.select(*docs.columns).unionByName(told.select(*docs.columns))
