import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from cases import PROSE, odd_texts

from keelson.llm import kneser_ney
from keelson.llm.queries import document_scores

LOWER = {c: c + 32 for c in range(65, 91)}


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


def estimates(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    return [0.0, *kneser_ney.discounts(np.array(n))]


class Plain:
    """The same model in dictionaries."""

    def __init__(self, texts):
        own = [tokens(t) for t in texts]
        self.words = Counter(w for t in own for w in t)
        self.pairs = Counter((a, b) for t in own for a, b in zip(["start", *t], t))
        self.firsts, self.follow = Counter(), {}
        for (a, b), n in self.pairs.items():
            self.firsts[a] += n
            self.follow.setdefault(a, []).append(n)
        self.before = Counter(b for _, b in self.pairs)
        self.give, self.give_words = estimates(self.pairs.values()), estimates(self.before.values())
        self.free = sum(self.give_words[min(n, 3)] for n in self.before.values()) / max(len(self.pairs), 1)

    def chance(self, a, b):
        distinct = len(self.pairs)
        n = self.before[b]
        alone = (n - self.give_words[min(n, 3)]) / distinct + self.free / (len(self.words) + 1)
        if a not in self.follow:
            return alone
        n, rest = self.pairs[a, b], sum(self.give[min(n, 3)] for n in self.follow[a])
        return (n - self.give[min(n, 3)] + rest * alone) / self.firsts[a]

    def score(self, text):
        own = tokens(text)
        total, kinds = sum(self.words.values()), len(self.words)
        base = sum(math.log10((self.words[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        return len(own), sum(w in self.words for w in own), base, sum(math.log10(self.chance(a, b)) for a, b in zip(["start", *own], own))


def test_scores_equal_a_plain_model_and_chances_add_up(spark):
    learned = [PROSE, PROSE, "the tide and the tide", "", None, *PROSE.split("."), "the boats leave the harbour"]
    texts = learned + [t for t in odd_texts() if len(t or "") < 10_000]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in learned], "text string").repartition(3))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    plain = Plain(learned)
    for r in kneser_ney.score(docs, model).collect():
        assert (r.n_tokens, r.n_known, r.base_score, r.score) == pytest.approx(plain.score(texts[r.doc_id])), r.doc_id
    for first in ("start", "the", "never seen"):
        assert sum(plain.chance(first, w) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_sample_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    held_out = {r.doc_id for r in docs if zlib.crc32(str(r.doc_id).encode()) % 10 == 0}
    plain, texts = Plain([r.text for r in docs if r.doc_id not in held_out]), {r.doc_id: r.text for r in docs}
    rows = document_scores(spark, data_dir).collect()
    assert len(rows) == len(docs)
    for r in rows[:60]:
        assert r.held_out == (r.doc_id in held_out) and r.train_tokens == sum(plain.words.values())
        assert (r.n_tokens, r.n_known, r.base_score, r.score) == pytest.approx(plain.score(texts[r.doc_id]))
    new = [r for r in rows if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = kneser_ney.train(docs.limit(0))
    assert kneser_ney.score(docs, model).first().score == 0
    assert kneser_ney.score(docs.limit(0), model).count() == 0
