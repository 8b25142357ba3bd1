"""Written outputs hold what the jobs return, each as a run of its own."""

import datetime as dt
from collections import Counter
from statistics import NormalDist

import pytest

from keelson.functions.columns import normal_quantile
from keelson.operators.corpus import read_records
from keelson.plans import corpus, markets, survey
from keelson.sources.runs import runs


def rows(frame):
    return Counter(map(str, frame.collect()))


def test_corpus_is_written_and_read_back(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    want = corpus.build_corpus(spark, odd_dir)
    assert [corpus.write_corpus(spark, odd_dir, out) for _ in range(2)] == [1, 2]
    first, second = (spark.read.parquet(f"{out}/corpus/run_id={n}") for n in (1, 2))
    assert rows(first) == rows(second) == rows(want)
    records = read_records(spark, [f"{out}/corpus_json/run_id=2"])
    assert rows(records.select("source", "url", "text", "date")) == rows(want.selectExpr("source", "url", "text", "coalesce(cast(date as string), '') as date"))
    coverage = spark.read.parquet(f"{out}/coverage/run_id=1")
    known = want.join(coverage.select("event_id"), "event_id").count()
    assert coverage.groupBy().sum("total").first()[0] == known and runs(spark, f"{out}/manifest", "run_id") == [1, 2]
    corpus.write_clean_corpus(spark, odd_dir, out)
    assert rows(spark.read.parquet(f"{out}/clean_corpus/run_id=1")) == rows(corpus.clean_corpus(spark, odd_dir))


def test_frame_and_risk_report_are_written(spark, data_dir, tmp_path):
    assert rows(survey.write_modeling_frame(spark, data_dir, str(tmp_path))) == rows(survey.survey_modeling_frame(spark, data_dir))
    report = spark.read.option("header", True).csv(markets.write_risk_report(spark, data_dir, str(tmp_path), dt.date(2025, 1, 2)))
    assert report.count() == markets.core_risk_report(spark, data_dir).count() > 0


def test_every_level_has_its_quantile():
    for level in (0.9, 0.95, 0.975, 0.99):
        assert normal_quantile(level) == pytest.approx(NormalDist().inv_cdf(1 - level), abs=1e-6)
