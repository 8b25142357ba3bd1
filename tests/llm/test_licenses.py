import re

from cases import PROSE, odd_texts

from keelson.llm import licenses
from keelson.llm.queries import document_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
MIT, BSD = licenses.NOTICES["mit"], licenses.NOTICES["bsd"]
TEXTS = odd_texts() + [
    f"{PROSE}\nReleased under the MIT License. {PROSE} Apache License, Version 2.0. under the  MIT\nlicense",
    f"{PROSE * 4} {MIT.upper()} {PROSE * 3}",
    f"{PROSE} {BSD.replace('source', 'text')}",
    f"{PROSE} {' '.join(BSD.split()[:12])}",
    "Licensed under CC BY-NC 4.0.",
]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def base(text):
    own = words(text)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
    starts, labels = [i for i, _ in found], sorted({label for _, label in found})
    return len(own), len(found), min(starts, default=None), max(starts, default=None), ",".join(labels)


def check(texts, rows):
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(texts[r.doc_id]), r.doc_id
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_phrases_and_labels(spark, data_dir, tmp_path):
    texts = dict(enumerate(TEXTS))
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, row string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_licenses(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    check(texts, rows)
    labels = {r.doc_id - len(odd_texts()): r.labels for r in rows if r.labels}
    assert labels == {0: "apache-2,mit", 1: "mit", 2: "bsd", 4: "cc-by-nc"}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = document_licenses(spark, data_dir).collect()
    check({r.doc_id: r.text for r in docs.collect()}, rows)
    assert len(rows) == docs.count() and all(r.labels == r.base_labels for r in rows)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_similar_blocks_equal_all_comparisons(spark):
    texts = TEXTS + [" ".join(sorted(set(words(MIT)))[:n]) for n in range(30, 50, 2)]
    notices = {label: text for label, text in licenses.NOTICES.items()}
    docs, step = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.block_step(notices)
    for threshold in (0.5, 0.9):
        expected = set()
        for i, text in enumerate(texts):
            own = words(text)
            for k in range(max(1, -(-len(own) // step) - 1)):
                block = set(own[k * step : (k + 2) * step])
                expected |= {(i, k, label) for label, t in licenses.template_words(notices).items() if len(block & set(t)) >= threshold * len(t) - 1e-9}
        found = [(r.doc_id, r.block, r.label) for r in licenses.similar_blocks(docs, notices, threshold).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_later_passages_and_long_templates(spark):
    passages = {i: name for i, name in enumerate(licenses.NOTICES) if "/" in name}
    docs = spark.createDataFrame([(i, f"{PROSE} {licenses.NOTICES[name]} {PROSE}") for i, name in passages.items()], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == {i: [name.split("/")[0]] for i, name in passages.items()}
    whole = " ".join(f"word{i}" for i in range(400))
    long = spark.createDataFrame([(1, f"{PROSE * 9} {whole} {PROSE}")], "doc_id long, text string")
    assert {r.label for r in licenses.similar_blocks(long, {"own": whole}).collect()} == {"own"}


def test_variants_of_a_notice_get_one_label(spark):
    by, nc = licenses.NOTICES["cc-by"], licenses.NOTICES["cc-by-nc"]
    texts = [by, nc, f"{PROSE * 30} {nc} {PROSE * 30}", f"{PROSE * 2} {by} {PROSE * 60} {nc}", by.replace("International", "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["cc-by"], 1: ["cc-by-nc"], 2: ["cc-by-nc"], 3: ["cc-by", "cc-by-nc"], 4: ["cc-by"]}


def test_places_of_rare_words_rule_blocks_out(spark):
    templates = {"a": [f"a{i}" for i in range(10)], "b": [f"b{i}" for i in range(10)]}
    common = " ".join(templates["a"])
    texts = [common, common, " ".join([*templates["b"][:8], "a0", "a1"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.label) for r in licenses.candidate_blocks(docs, templates, 20, 0.8).collect()}
    assert found == {(0, "a"), (1, "a"), (2, "b")}  # the last holds a rare word of a, and ten known words, but nothing after it
