import numpy as np
import pytest
from cases import odd_texts

from keelson.llm import language_id
from keelson.llm.queries import document_languages


def test_held_out_texts_are_recognised(spark, data_dir):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = document_languages(spark, data_dir).collect()
    assert len(rows) == len(labels)
    new = [r for r in rows if r.held_out and r.lang_pred != "und"]
    assert sum(r.lang_pred == labels[r.doc_id] for r in new) > 0.95 * len(new) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_tables(spark):
    rows = [("the harbour and the tide", "en"), ("le port et la marée", "fr"), (None, "en"), ("kein Etikett", None)] * 5
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("en", "fr")
    texts = [*odd_texts(), "12 ² __ -- 😀", "la marée"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    for i, text in enumerate(texts):
        assert (found[i].language == "und") == (not any(c.isalpha() for c in text or ""))
    assert found[len(texts) - 1].language == "fr"
    empty = language_id.train(docs.limit(0).withColumnRenamed("language", "lang"))
    assert empty.predict("text") == ("und", 0.0)
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_copies_do_not_take_the_place_of_examples(spark):
    rows = [(f"texto {i}", "es") for i in range(40)] + [("una copia", "es")] * 4000 + [(f"text {i}", "en") for i in range(2000)]
    drawn = language_id.draw_examples(spark.createDataFrame(rows, "text string, language string"), 200).collect()
    assert len({r.text for r in drawn}) == len(drawn)
    assert sum(r.language == "es" for r in drawn) == 41
    assert 60 < sum(r.language == "en" for r in drawn) < 140


def test_ngrams_count_every_position():
    places, counts = language_id.ngrams("Abab")
    assert counts.sum() == 4 + 3 + 2 and sorted(counts) == [1, 1, 1, 2, 2, 2]
    assert language_id.ngrams("")[0].size == 0


def test_temperature_finds_the_scale_of_the_labels():
    draw = np.random.default_rng(1)
    scores = draw.standard_normal((4000, 3)) * 2
    labels = np.array([draw.choice(3, p=p) for p in language_id.probabilities(scores / 2.5)])
    assert language_id.temperature(scores, labels) == pytest.approx(2.5, rel=0.15)
