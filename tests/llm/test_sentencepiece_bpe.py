import os
import random

import pytest
from cases import PROSE, odd_texts

from keelson.llm import sentencepiece_bpe as bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return bpe.Pieces(bpe.model_bytes(MODEL))


def check(pieces, texts):
    for text, ids in zip(texts, pieces.encode(texts)):
        expected = pieces.processor.encode(text or "")
        assert ids.tolist() == expected, text and text[:80]
        assert pieces.decode(ids) == pieces.processor.decode(expected)


def test_ids_equal_the_library(pieces, spark, data_dir):
    check(pieces, odd_texts() + [" lead", "trail  ", "a▁b ▁ c", "  ", " " * 70, "日本語の文章 और हिन्दी", "\x00\x7f �", "aaaa" * 40])
    check(pieces, [r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()])


def test_random_mixtures_equal_the_library(pieces):
    draw = random.Random(1)
    parts = [p for p in pieces.ids if len(p) > 1] + list("aeiou  \n\t=-_.#0129é字😀")
    check(pieces, ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(4000)])
    check(pieces, ["".join(draw.choices("abab e-= tn", k=draw.randint(1, 200))) for _ in range(2000)])


def test_columns_and_empty_tables(spark):
    rows = [(1, None, "x"), (1, PROSE, None), (None, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = bpe.encode(docs, bpe.model_bytes(MODEL), back="decoded")
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    assert [(len(r.ids) > 1, r.ids[-1], r.decoded) for r in found.collect()] == [(False, 2, ""), (True, 2, PROSE), (False, 2, "")]
    assert bpe.encode(docs.limit(0), bpe.model_bytes(MODEL)).count() == 0
