import hashlib
import os
import random
from collections import Counter

import numpy as np
from cases import PROSE, odd_texts
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from keelson.llm import alignment, skew
from keelson.llm.queries import document_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def plain(texts):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups) by comparing all byte ranges."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    known, found = {}, []
    for text in texts:
        if text in known:
            found.append(known[text])
            continue
        whole, ends, ids = f" {text}".encode(), [], []
        encoding = first.encode(f" {text or ''}", add_special_tokens=False)
        ends.append([])
        for i, (_, end) in enumerate(encoding.offsets):  # several tokens may share a character
            own = len(f" {text}"[:end].encode()) if text else 0
            ends[0].append(own)
        for i in range(len(ends[0]) - 1, 0, -1):
            if ends[0][i] <= ends[0][i - 1]:
                ends[0][i - 1] = ends[0][i] - len(_written(encoding.tokens[i]))
        ids.append(encoding.ids)
        own, at = second.encode(text or ""), 0
        ends.append([])
        spelled = b""
        for i in own:
            piece = second.id_to_piece(i)
            spelled += bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
            ends[1].append(len(spelled))
        ids.append(own)
        if not text or spelled != whole:
            ids, ends = [[], []], [[], []]
        groups, links, start = [], [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(cut) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, x[s:e])) for x, s, e in zip(ids, start, stop)))
            links.append((ids[0][stop[0] - 1], ids[1][stop[1] - 1]))
            start = stop
        known[text] = (len(ids[0]), len(ids[1]), groups, links)
        found.append(known[text])
    counts = Counter(link for *_, links in found for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(a, b, len(g), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for a, b, g, links in found]


def _written(token):
    return alignment._bytes_of_marks().keys() & set(token) and bytes(alignment._bytes_of_marks()[c] for c in token)


def test_marks_are_those_of_the_library():
    marks = alignment._bytes_of_marks()
    assert len(marks) == 256 and ByteLevel().decode([c for c, b in marks.items() if b in b"a z\n"]) == "".join(chr(b) for b in marks.values() if b in b"a z\n")


def test_measures_equal_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHARACTERS_AT_ONCE", 300)
    texts = odd_texts() + [PROSE] * 30 + ["a▁b", "<s> x <|endoftext|>", "日本語の文章 और हिन्दी", "\x00 null", "  lead", "trail  ", "don't", "é é"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "x", 1), (0, "x", 1)], "doc_id long, text string, copies int")
    first, second = (open(os.path.join(FOLDER, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = sorted(map(tuple, alignment.alignment_report(docs, first, second).collect()), key=repr)
    ids = [*range(len(texts)), None, 0]
    assert found == sorted(((i, *x) for i, x in zip(ids, plain(texts + ["x", "x"]))), key=repr)
    assert alignment.alignment_report(docs.limit(0), first, second).count() == 0


def test_documents(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = {(r.doc_id, *x) for r, x in zip(rows, plain([r.text for r in rows]))}
    assert set(map(tuple, document_alignment(spark, data_dir).collect())) == expected


def test_heavy_keys_join_as_others_do(spark):
    rows = spark.createDataFrame([(k, i) for k in range(20) for i in range(200 if k == 3 else 2)], "k int, i int")
    table = rows.groupBy("k").count()
    for most in (1, 3, 1000):
        joined = skew.join_weighted(rows, table, ["k"], "count", most)
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, rows.join(table, "k").collect()))


def test_words_encoded_apart_have_the_ids_of_the_whole_text():
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(1)
    with open(path, encoding="utf-8") as file:
        words = alignment.SpacedWordIds(file.read())
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    signs = "aB1é'’.,;:!?|$ \n\t́ͅİß\xa0\x1c²½中sT\"()<> "
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(18))) for _ in range(20_000)] + ["it's 's <|endoftext|> x", "a  b   c\n\nd ", "a\nb "]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, words.kind).tolist() == library.encode(f" {text}", add_special_tokens=False).ids, text
