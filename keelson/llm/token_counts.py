"""Token counts of whole texts, without keeping any token.

An Arrow function hands a tokenizer library batches of about equal size in
bytes and returns the numbers of tokens only. A long text is split before it
is encoded, at single spaces between letters or digits: no token spans such a
place, so the pieces have exactly the tokens of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: Size of a batch, and of the pieces of a long text, in bytes.
BATCH_BYTES, PIECE_BYTES = 1 << 20, 1 << 17
_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


class Tokens:
    """Counts tokens with the library that the file belongs to: tokenizers for JSON, else sentencepiece."""

    def __init__(self, file: bytes):
        if file.lstrip().startswith(b"{"):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
            tokenizer = Tokenizer.from_str(file.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.count = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            #: Whether a piece of a text keeps the space that it was split at.
            self.keeps_space = True
            before = tokenizer.pre_tokenizer
            self.splits = before is not None and len(before.pre_tokenize_str("a a")) > 1
        else:
            pieces = SentencePieceProcessor(model_proto=file)
            self.count = lambda texts: list(map(len, pieces.encode(texts, num_threads=1)))
            self.keeps_space = not pieces.normalize("a").startswith("▁")
            self.splits = not any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.vocab_size()))

    def pieces(self, text: str, size: int) -> Iterator[str]:
        """``text`` in pieces of about ``size`` characters whose tokens are those of the text, or whole where it has no safe boundary."""
        start = 0
        while self.splits and len(text) - start > size and (found := _BOUNDARY.search(text, start + size)):
            yield text[start : found.start()]
            start = found.start() if self.keeps_space else found.end()
        yield text[start:]


@lru_cache(maxsize=2)
def _tokens(file: bytes) -> Tokens:
    return Tokens(file)


def count_batch(tokens: Tokens, texts: pa.Array, batch_bytes: int = BATCH_BYTES, piece_bytes: int = PIECE_BYTES) -> np.ndarray:
    """The number of tokens of each text; 0 for null."""
    counts = np.zeros(len(texts), np.int64)
    owners, batch, size = [], [], 0

    def flush() -> None:
        np.add.at(counts, owners, tokens.count(batch))
        owners.clear()
        batch.clear()

    for i, text in enumerate(texts):
        text = text.as_py()
        if not text:
            continue
        width = len(text.encode()) / len(text)  # bytes of a character
        for piece in tokens.pieces(text, max(1, int(piece_bytes / width))):
            owners.append(i)
            batch.append(piece)
            size += len(piece) * width
            if size >= batch_bytes:
                flush()
                size = 0
    if batch:
        flush()
    return counts


def token_count(spark: SparkSession, text: str | Column, tokenizer: bytes) -> Column:
    """The number of tokens of a whole text, by the content of a tokenizers JSON file or a sentencepiece model.

    No begin, end or other tokens are added, and nothing is cut off or
    filled up; special tokens written in a text are handled as the library
    does by default. Null and empty texts have 0.
    """
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(count_batch(_tokens(shared.value), texts))

    return lengths(text)
