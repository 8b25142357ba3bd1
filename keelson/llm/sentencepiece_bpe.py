"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A text falls into words that no vocabulary piece spans. All new words of a
batch lie in one flat array of symbols. In each round every word finds its
best pair, the leftmost such pairs merge in all words at once, the array is
compacted, and finished words leave it, until no pair remains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_NONE = np.iinfo(np.int64).max
#: Characters encoded in one piece, and bytes of words and ids that a worker remembers within a task.
CHARACTERS_AT_ONCE, BYTES_REMEMBERED = 500_000, 80_000_000
#: What Python and the dictionary need for a remembered word besides its characters and ids.
WORD_BYTES = 200


class Pieces:
    """The merges of a SentencePiece BPE model, given as the file's bytes."""

    def __init__(self, model: bytes):
        self.model = model
        self.processor = sp = SentencePieceProcessor(model_proto=model)
        kinds = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(sp.vocab_size())]
        self.ids = ids = {sp.id_to_piece(i): i for i, special in enumerate(kinds) if not special}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("the model has pieces that span words")
        scores = np.array([sp.get_score(i) for i in range(len(kinds))])
        self.rank = np.searchsorted(np.unique(-scores), -scores)  # equal scores share a rank
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        splits = []
        #: Pieces after whose merge a neighbouring pair can be better than the merge itself was.
        self.wakes = np.zeros(len(kinds), bool)
        for piece, i in ids.items():
            for at in range(1, len(piece)):
                left, right = ids.get(piece[:at]), ids.get(piece[at:])
                if left is not None and right is not None:
                    splits.append((left * len(kinds) + right, i))
                for part in (left, right):
                    if part is not None and self.rank[i] <= self.rank[part]:
                        self.wakes[part] = True
        self.pairs, self.merged = (np.array(x) for x in zip(*sorted(splits))) if splits else (np.full(1, -1), np.zeros(1, int))
        self.written = [b"" if sp.is_control(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(kinds))]
        for b, i in enumerate(self.bytes):
            if sp.is_byte(i):
                self.written[i] = bytes([b])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word. Words are not empty."""
        characters = {c: self.ids.get(c, -ord(c) - 1) for c in set(chain.from_iterable(words))}
        symbols = np.fromiter(map(characters.__getitem__, chain.from_iterable(words)), np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done = []
        while len(symbols):
            left, right = symbols[:-1], symbols[1:]
            key = np.where((word[:-1] == word[1:]) & (left >= 0) & (right >= 0), left * len(self.rank) + right, -1)
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merged = np.append(np.where((self.pairs[at] == key) & (key >= 0), self.merged[at], -1), -1)
            rank = np.where(merged >= 0, self.rank[merged], _NONE)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            over = np.repeat(best == _NONE, sizes)
            done.append((word[over], symbols[over]))
            chosen = np.flatnonzero((rank == np.repeat(best, sizes)) & ~over)
            first = np.r_[True, word[chosen[1:]] != word[chosen[:-1]]] if len(chosen) else np.zeros(0, bool)
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(chosen) > 1] | first, np.arange(len(chosen)), 0)) if len(chosen) else chosen
            apart = (np.arange(len(chosen)) - run) % 2 == 0  # of overlapping pairs the leftmost, then every other
            chosen = chosen[apart & (first | ~self.wakes[merged[chosen]])]
            symbols[chosen] = merged[chosen]
            keep = ~over
            keep[chosen + 1] = False
            symbols, word = symbols[keep], word[keep]
        owner, ids = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int), np.zeros(0, int))
        ids = ids[np.argsort(owner, kind="stable")]
        found = np.split(ids, np.cumsum(np.bincount(owner, minlength=len(words)))[:-1]) if words else []
        return [self._spelled(x) if x.min() < 0 else x for x in found]

    def _spelled(self, symbols: np.ndarray) -> np.ndarray:
        """Write characters that are no piece as bytes, or as the unknown id."""
        ids = []
        for s in symbols.tolist():
            spelled = [self.bytes[b] for b in chr(-s - 1).encode()] if s < 0 else [s]
            unknown = s < 0 and not self.processor.is_byte(spelled[0])
            if not (unknown and ids and ids[-1] == self.processor.unk_id()):  # neighbours share one unknown id
                ids += [self.processor.unk_id()] if unknown else spelled
        return np.array(ids)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Each text's ids, without begin or end; a null text counts as empty."""
        words = [_WORD.findall(self.processor.normalize(text)) if text else [] for text in texts]
        if self.held > BYTES_REMEMBERED // 2:  # words that come again move on from the older half, others are forgotten
            self.known, self.older, self.held = {}, self.known, 0
        unseen = set(chain.from_iterable(words)).difference(self.known)
        again = [word for word in unseen if word in self.older]
        new = list(unseen.difference(again))
        encoded = (ids.astype("<i4").tobytes() for ids in self.encode_words(new))
        for word, ids in chain(((w, self.older[w]) for w in again), zip(new, encoded)):
            self.known[word] = ids
            self.held += WORD_BYTES + len(word) + len(ids)
        for own in words:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        written = b"".join(map(self.written.__getitem__, ids.tolist()))
        return written.decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in runs of bounded size, each with the place of its first."""
    start, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text.as_py())
        size += len(run[-1] or "")
        if size > CHARACTERS_AT_ONCE:
            yield start, run
            start, run, size = i + 1, [], 0
    if run:
        yield start, run


def encode(docs: DataFrame, model: bytes, text: str = "text", end: bool = True, into: str = "ids", back: str | None = None) -> DataFrame:
    """``docs`` with each whole text's ids in ``into``, as array<int>.

    The ids are those of the sentencepiece library; with ``end`` the model's
    end id follows. A null text counts as empty. With ``back`` the ids are
    also decoded again, into the column of that name. Columns already called
    so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (into, back)]
    added = [into, *([back] if back else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        last = np.array([pieces.processor.eos_id()] if end else [], "<i4")
        try:
            for batch in batches:
                columns = pa.Table.from_batches([batch])
                for start, texts in _slices(batch.column(batch.schema.names.index(" text"))):
                    ids = [np.concatenate([own, last]) for own in pieces.encode(texts)]
                    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    new = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))]
                    if back:
                        new.append(pa.array([pieces.decode(own) for own in ids], pa.string()))
                    rows = columns.slice(start, len(texts)).select(kept)
                    for name, column in zip(added, new):
                        rows = rows.append_column(name, column)
                    yield from rows.combine_chunks().to_batches()
        finally:
            pieces.forget()  # the worker may go on to tasks that need the memory

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema] + [f"`{into}` array<int>"]
    return docs.select(*kept, docs[text].alias(" text")).mapInArrow(run, ", ".join([*fields, *([f"`{back}` string"] if back else [])]))
