import random
import re

import numpy as np
import pytest
import xxhash
from cases import PROSE, odd_texts

from keelson.llm import simhash
from keelson.llm.components import connected_components

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """prints: (key, fingerprint); the smallest key reachable, for each row."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= 3:
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(prints):
        least[find(i)] = min(least.get(find(i), key), key)
    return [least[find(i)] for i in range(len(prints))]


def test_fingerprint_equals_a_plain_count():
    for text in odd_texts():
        if len(text or "") < 10_000:
            assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_sliced_pairs_equal_all_pairs(radius):
    draw = random.Random(radius)
    prints = [draw.getrandbits(64) for _ in range(150)]
    for _ in range(250):
        flipped = draw.choice(prints)
        for b in draw.sample(range(64), draw.randint(0, 6)):
            flipped ^= 1 << b
        prints.append(flipped)
    prints = np.array(prints, np.uint64)
    found = {(int(a), int(b)) for i, j in simhash.near_pairs(prints, radius, 64) for a, b in zip(i, j)}
    assert found == {(i, j) for j in range(400) for i in range(j) if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_links_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 16)  # so that the large group is dealt to several cells
    draw = random.Random(3)
    center, rows = draw.getrandbits(64), []
    for key in range(300):
        bits = center if key < 200 else draw.getrandbits(64)
        for b in draw.sample(range(64), draw.randint(0, 3)):
            bits ^= 1 << b
        rows.append((key, bits))
    signed = [(b - (1 << 64) if b >> 63 else b,) for b in {b for _, b in rows}]
    links = simhash.near_links(spark.createDataFrame(signed, "fp long"))
    roots = {r.node: r.component for r in connected_components(links).collect()}
    groups = {}
    for (key, bits), least in zip(rows, plain_components(rows)):
        value = bits - (1 << 64) if bits >> 63 else bits
        groups.setdefault(roots.get(value, value), set()).add(least)
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(plain_components(rows)))


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3), (300, 301), (301, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()} | {10_000 + i: t for i, t in enumerate(odd_texts())}
    both = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(both).collect()}
    prints = [(key, simhash.fingerprint(text)) for key, text in texts.items()]
    assert {k: rows[k].component for k in rows} == {k: c for (k, _), c in zip(prints, plain_components(prints))}


def test_one_of_each_group_stays(spark):
    rows = [(5, PROSE, "a"), (3, PROSE, "b"), (3, PROSE, "b"), (9, "something else entirely here", "a"), (None, PROSE, "a"), (8, None, None), (4, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "9"]
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_keys_that_do_not_name_one_row(spark):
    other, third = "something else entirely here", "and a third text of its own"
    rows = [(1, PROSE), (1, other), (1, other), (2, other), (None, PROSE), (None, third), (None, third), (7, PROSE.upper())]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, PROSE), (1, other), (None, third)], key=str)
