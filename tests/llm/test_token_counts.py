import os

import pyarrow as pa
import pytest
from cases import odd_texts
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keelson.llm import token_counts
from keelson.llm.queries import document_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
SPECIAL = "tail<|endoftext|> <|startoftext|>head <s> </s> a <|endoftext|> b"


def read(name):
    with open(os.path.join(FOLDER, name), "rb") as file:
        return file.read()


def library(name, texts):
    path = os.path.join(FOLDER, name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    pieces = SentencePieceProcessor(model_file=path)
    return [len(pieces.encode(t or "")) for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library_wherever_texts_are_split(name, spark, data_dir):
    texts = odd_texts() + [SPECIAL, SPECIAL * 40, "a  b   c \n d é f ́g 1 2 3 x_ y _z", "語 文 章 " * 200, "don't  we'll it's"]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").limit(60).collect()]
    tokens, expected = token_counts.Tokens(read(name)), library(name, texts)
    for piece in (1, 7, 100, 1 << 17):
        assert token_counts.count_batch(tokens, pa.array(texts), 400, piece).tolist() == expected
    assert len(list(tokens.pieces("one two three four", 5))) == 3


def test_documents(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        counts = library(FILES[0], [r.text for r in rows])
        expected = [(r.doc_id, len((r.text or "").encode()), n, n > 2048) for r, n in zip(rows, counts)]
        assert sorted(map(tuple, document_token_counts(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
