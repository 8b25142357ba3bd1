import re
from collections import defaultdict

from cases import PROSE, odd_texts
from pyspark.sql import functions as F

from keelson.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words, places, covered, seen, repeated = WORD.findall(text), defaultdict(list), set(), set(), 0
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    for found in places.values():
        if len(found) > 1:
            covered.update(i + k for i in found for k in range(8))
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def check(rows):
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(r.text), r.doc_id


def test_measures_equal_a_plain_count(spark):
    texts = odd_texts() + [PROSE + " | # <b> &amp; " + PROSE]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = quality.quality_report(docs, keys=("doc_id", "text")).collect()
    assert len(rows) == len(texts)
    check(rows)


def test_measures_on_the_sample_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    check(quality.quality_report(docs, keys=("doc_id", "text")).collect())


def test_filter_keeps_clean_rows_and_their_columns(spark):
    rows = [(1, PROSE, "a"), (1, PROSE, "a"), (None, PROSE, None), (2, "too short", "a"), (3, "spam " * 99, "a"), (4, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    kept = quality.quality_filter(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[2]], key=str)
    assert quality.quality_filter(docs.limit(0)).count() == 0


def test_rules_run_by_rejections_per_second(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ranked = quality.ranked_rules(docs)
    gains = [share / seconds for _, share, seconds in ranked]
    assert gains == sorted(gains, reverse=True) and len(ranked) == len(quality.RULES)


def test_filter_and_report_agree_with_the_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    report = quality.quality_report(docs)
    assert report.where("kept").count() == quality.quality_filter(docs).count()
    agreed = report.join(labels, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert agreed > 0.95
