"""Token ids in raw binary shards with constant-time access by document key.

A store is a folder below which each shard has two files:

- ``shard-00000.ids``: the ids of its documents, one after the other, as
  little-endian unsigned integers of 16 bits, or 32 for larger vocabularies;
- ``shard-00000.idx``: numpy arrays, in this order: the item size in bytes;
  the shard's keys in document order; the start of each document in ids, and
  the end of the last; the sizes and bits of a minimal perfect hash over the
  distinct keys; and for each slot a 32-bit fingerprint of its key, the
  key's first document and the number of its documents.

Documents are in ascending order of their keys over all shards. A document's
ids are found by hashing its key: the slot's fingerprint is compared and its
place in the raw file read, however many documents there are.
"""

from __future__ import annotations

import io
import re
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from keelson.llm.hash_index import PerfectHash, mixed
from keelson.llm.storage import stored

WORDS_REMEMBERED = 1_000_000
#: Signs that are tokens of their own where they follow the last letter or digit of a word.
MARKS = '.,;:!?"()[]*$%&|<>#'
FINGERPRINT_SEED = 99


class WordIds:
    """Encodes whole texts with the tokenizers library, each distinct word once.

    Fits tokenizers that drop white space between words, so that the ids of a
    text are those of its words. Texts with a special token are encoded whole.
    """

    #: Words that no tokenizer's normaliser changes or splits, if it ignores case.
    letters_only = re.compile("[a-zà-öø-ÿ]+")

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        probe = "Two words, 'tis é\n1 2"
        if self.whole(probe) != b"".join(map(self.whole, probe.split())):
            raise ValueError("this tokenizer's ids depend on the white space around words")
        self.ignores_case = self.whole(probe.upper()) == self.whole(probe.lower())
        self.letters = self._without_rules(tokenizer)
        self.known: dict[str, bytes] = {}

    def _without_rules(self, tokenizer: str) -> Tokenizer:
        """The same tokenizer without the rules that normalise and split a text, where words of letters need none: it takes half the time."""
        bare = Tokenizer.from_str(tokenizer)
        bare.normalizer, bare.pre_tokenizer = None, ByteLevel(add_prefix_space=False, use_regex=False)
        probe = ["two", "words", "être", *filter(self.letters_only.fullmatch, map(chr, range(256)))]
        same = all(bare.encode(w, add_special_tokens=False).ids == self.tokenizer.encode(w, add_special_tokens=False).ids for w in probe)
        return bare if same else self.tokenizer

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def lower(self, text: str) -> str:
        """The text in lower case, if the tokenizer makes the same of both; fewer words are then distinct."""
        lowered = text.lower()
        same = text.isascii() or "Σ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lowered)
        return lowered if self.ignores_case and same else text

    def _learn(self, words: set[str]) -> None:
        """Encode words that are not known yet. Marks at a word's end are encoded apart, so that fewer words are distinct."""
        marked = {}
        for word in words:
            stem = word.rstrip(MARKS)
            if len(stem) < len(word) and stem[-1:].lower().isalnum():
                marked[word] = stem
        parts = words.difference(marked).union(marked.values(), (word[len(stem):] for word, stem in marked.items())).difference(self.known)
        letters = list(filter(self.letters_only.fullmatch, parts))
        for tokenizer, own in ((self.letters, letters), (self.tokenizer, list(parts.difference(letters)))):
            ids = [found.ids for found in tokenizer.encode_batch_fast(own, add_special_tokens=False)]
            written = np.fromiter(chain.from_iterable(ids), self.kind).tobytes()
            ends = list(accumulate((len(i) * self.kind.itemsize for i in ids), initial=0))
            self.known.update((word, written[start:end]) for word, start, end in zip(own, ends, ends[1:]))
        self.known.update((word, self.known[stem] + self.known[word[len(stem):]]) for word, stem in marked.items())

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        words = [self.lower(text or "").replace("\n", " ").split(" ") for text in texts]
        self._learn(set(chain.from_iterable(words)).difference(self.known))
        for text, own in zip(texts, words):
            if text and any(s in text for s in self.special):
                yield self.whole(text)
            else:
                yield b"".join(map(self.known.__getitem__, own))


@lru_cache(maxsize=2)
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def _index(keys: np.ndarray, starts: np.ndarray, itemsize: int) -> bytes:
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    hashed = PerfectHash.build(distinct.view(np.uint64))
    slots = hashed.slots(distinct.view(np.uint64))
    prints = np.empty(len(distinct), "<u4")
    places = np.empty((2, len(distinct)), "<i8")
    prints[slots] = mixed(distinct.view(np.uint64), FINGERPRINT_SEED).astype("<u4")
    places[:, slots] = first, copies
    out = io.BytesIO()
    for array in (np.array([itemsize]), keys, starts, hashed.sizes, hashed.bits, prints, *places):
        np.save(out, array)
    return out.getvalue()


class Shard:
    """Reads one shard; documents are found by their keys."""

    def __init__(self, path: str):
        self.files, place = FileSystem.from_uri(path)
        with self.files.open_input_stream(f"{place}.idx") as file:
            data = io.BytesIO(file.read())
        size, self.keys, self.starts, sizes, bits, self.prints, self.first, self.copies = (np.load(data) for _ in range(8))
        self.hashed, self.kind = PerfectHash(bits, sizes), np.dtype(f"<u{size[0]}")
        self.ids = self.files.open_input_file(f"{place}.ids")

    def documents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its first document and the number of its documents, 0 if it has none."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        if not len(self.prints):
            return np.zeros(len(keys), int), np.zeros(len(keys), int)
        slots = self.hashed.slots(keys)
        known = (slots >= 0) & (self.prints[slots] == mixed(keys, FINGERPRINT_SEED).astype("<u4"))
        return self.first[slots], np.where(known, self.copies[slots], 0)

    def read(self, documents: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each document. Neighbours in the file are read at once."""
        starts, ends = self.starts[documents], self.starts[documents + 1]
        for run in np.split(np.arange(len(documents)), np.flatnonzero(starts[1:] != ends[:-1]) + 1):
            if len(run):
                first, last = int(starts[run[0]]), int(ends[run[-1]])
                data = np.frombuffer(self.ids.read_at((last - first) * self.kind.itemsize, first * self.kind.itemsize), self.kind)
                yield from (data[s:e] for s, e in zip(starts[run] - first, ends[run] - first))


def write_store(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of every whole text, each followed by ``end``, below ``path``.

    ``tokenizer`` is the content of a tokenizers JSON file, ``key`` an integer
    column. A null text counts as empty; rows with a null key are written
    first, as key -2**63. Repeated keys keep all their documents. Returns the
    list of shards (shard, path, documents, ids); a shard holds what one task
    writes. Files get their names when they are complete, so a task that is
    run again leaves the same store.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        words, name, mine = _word_ids(shared.value), f"{path}/shard-{shard:05d}", uuid.uuid4().hex
        files, place = FileSystem.from_uri(name)
        files.create_dir(place.rpartition("/")[0], recursive=True)
        last, size = np.array([end], words.kind).tobytes(), words.kind.itemsize
        keys, lengths = [], []
        with files.open_output_stream(f"{place}.{mine}.ids") as out:
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    keys.append(part.column(0).to_numpy())
                    for ids in words.encode(part.column(1).to_pylist()):
                        out.write(ids + last)
                        lengths.append(len(ids) // size + 1)
        if not keys:
            files.delete_file(f"{place}.{mine}.ids")
            return
        starts = np.cumsum([0, *lengths], dtype="<i8")
        with files.open_output_stream(f"{place}.{mine}.idx") as out:
            out.write(_index(np.concatenate(keys), starts, size))
        for ending in ("ids", "idx"):
            files.move(f"{place}.{mine}.{ending}", f"{place}.{ending}")
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": name, "documents": len(lengths), "ids": int(starts[-1])}])

    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)).cast("long")).alias("key"), F.col(text).alias("text"))
    order = ("key", F.xxhash64("text"))  # copies of one key may lie in several shards
    written = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(written.mapInArrow(run, "shard long, path string, documents long, ids long"), "token-shards")


def read_store(shards: DataFrame) -> DataFrame:
    """Every document of a store as (key, start, ids), looked up by its key in the shards' indexes.

    ``ids`` holds little-endian unsigned 32-bit integers. ``shards`` is what write_store returned; ``start`` counts the ids of all
    documents before. The list has one row for each writing task.
    """
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = shards.select("shard", "path", before.alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            shard = Shard(row["path"])
            wanted = np.unique(shard.keys)
            first, copies = shard.documents(wanted)
            if copies.sum() != len(shard.keys):
                raise ValueError(f"{row['path']}.idx does not know all its keys")
            keys = np.repeat(wanted, copies)
            places = np.repeat(first - np.r_[0, np.cumsum(copies)[:-1]], copies) + np.arange(len(keys)) if len(keys) else keys
            for at in range(0, len(keys), 500):
                own, documents = keys[at : at + 500], places[at : at + 500]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == np.iinfo(np.int64).min), pa.array(shard.starts[documents] + row["before"]),
                     pa.array([ids.astype("<u4").tobytes() for ids in shard.read(documents)], pa.binary())], ["key", "start", "ids"])

    return placed.repartition(max(1, shards.count())).mapInArrow(run, "key long, start long, ids binary")
