import os
import random
import zlib

import numpy as np
import pytest
from cases import PROSE, odd_texts
from tokenizers import Tokenizer

from keelson.llm import token_store
from keelson.llm.hash_index import PerfectHash
from keelson.llm.queries import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_every_key_has_its_own_slot(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 62, n).astype(np.uint64)) if n > 2 else np.arange(n, dtype=np.uint64)
    hashed = PerfectHash.build(keys)
    assert sorted(hashed.slots(keys)) == list(range(len(keys)))
    assert len(hashed.bits) * 64 <= 5 * len(keys) + 1000


def test_word_ids_equal_the_library():
    words, library = token_store.WordIds(open(PATH, encoding="utf-8").read()), Tokenizer.from_file(PATH)
    texts = odd_texts() + ["don't, they'll. O'Re! ''s", "á ́b é,", "x<|endoftext|>y", "ΑΣ, ΑΣ.", "3.14, \"quoted\", (so)...", " nbsp em\x1cfs"]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, words.kind).tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_any_mix_of_signs_has_the_ids_of_the_library():
    words, library, draw = token_store.WordIds(open(PATH, encoding="utf-8").read()), Tokenizer.from_file(PATH), random.Random(1)
    signs = "aB1é'’.,;:!?|$ \n\t\u0301\u0345İßΣ²½中sT\"()<>"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(25))) for _ in range(20_000)]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, words.kind).tolist() == library.encode(text, add_special_tokens=False).ids, text


def expected(rows):
    library, start = Tokenizer.from_file(PATH), 0
    for key, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        yield key, start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)


def test_documents_read_back_from_their_files(spark, data_dir):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect())
    assert sorted(map(tuple, token_files(spark, data_dir).collect())) == list(expected(docs))


def test_repeated_and_missing_keys(spark, tmp_path):
    rows = [(None, PROSE), (7, PROSE), (7, "other"), (7, PROSE), (-5, None), (2**40, "far")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, key string")
    shards = token_store.write_store(docs, f"file://{tmp_path}/store", open(PATH, encoding="utf-8").read(), 2)
    found = token_store.read_store(shards).collect()
    library = Tokenizer.from_file(PATH)
    ids = lambda text: np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert sorted((str(r.key), bytes(r.ids)) for r in found) == sorted((str(k), ids(t)) for k, t in rows)
    ordered = sorted(found, key=lambda r: r.start)
    assert [r.key for r in ordered] == [None, -5, 7, 7, 7, 2**40]
    assert [r.start for r in ordered] == np.cumsum([0, *(len(r.ids) // 4 for r in ordered)])[:-1].tolist()
    shard = token_store.Shard(shards.first().path)
    assert shard.documents(np.array([123456789]))[1].tolist() == [0]
    empty = token_store.write_store(docs.limit(0), f"file://{tmp_path}/empty", open(PATH, encoding="utf-8").read(), 2)
    assert token_store.read_store(empty).count() == 0


def test_documents_come_through_the_index(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"{PROSE} {i}") for i in range(9)], "doc_id long, text string").coalesce(1)
    shards = token_store.write_store(docs, f"file://{tmp_path}/store", open(PATH, encoding="utf-8").read(), 2)
    before = {r.key: bytes(r.ids) for r in token_store.read_store(shards).collect()}
    for path in (r.path.removeprefix("file://") for r in shards.collect()):
        with open(f"{path}.idx", "rb") as file:
            arrays = [np.load(file) for _ in range(8)]
        arrays[6] = arrays[6][::-1]  # each slot's first document
        with open(f"{path}.idx", "wb") as file:
            for array in arrays:
                np.save(file, array)
    after = {r.key: bytes(r.ids) for r in token_store.read_store(shards).collect()}
    assert after != before and sorted(after) == sorted(before)
