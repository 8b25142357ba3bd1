"""Lexicon and syntax measures on sentences counted by hand. All sentences, parses and actors are made up for the tests."""

import pytest
from keelson.operators import text as tx

LEXICON = [
    ("mutual", None, "en", "mutual", None), ("mutual", None, "en", "cooperation", None), ("mutual", None, "en", "dialogue", None),
    ("mutual", None, "zh", "合作", None), ("negator", None, "en", "no ", None), ("negator", None, "zh", "不", None),
    ("hedge", None, "en", "may ", None), ("hedge", None, "en", "perhaps", None), ("hedge", None, "en", "perhaps ", None),
    ("naming", "strait", "fr", "invasion", 3), ("naming", "strait", "fr", "agression", 3), ("naming", "strait", "fr", "crise", 1),
    ("naming", "strait", "fr", "dialogue", 0), ("positive", None, "en", "welcome", None), ("negative", None, "en", "condemn", None),
    ("actor", "Veltra", "en", "veltra", None), ("actor", "Aldmark", "en", "aldmark", None), ("actor", "Council", "en", "veltran council", None),
    ("strength", None, "en", "condemn", 7), ("strength", None, "en", "demand", 6), ("strength", None, "en", "note", 2),
    ("strength", None, "en", "concern", 4), ("aggressive", None, "en", "attack", None), ("aggressive", None, "en", "shell", None),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [(name, topic, lang, term, weight, i) for i, (name, topic, lang, term, weight) in enumerate(LEXICON)]
    return spark.createDataFrame(rows, "lexicon string, topic string, lang string, term string, weight int, ord int")


def corpus(spark, *texts, lang="en", topic="strait"):
    return spark.createDataFrame([("S", str(i), topic, lang, t) for i, t in enumerate(texts)], "source string, url string, topic string, lang string, text string")


def by_url(frame):
    return {r.url: r for r in frame.collect()}


def test_mutuality_and_negation(spark, lexicon):
    docs = corpus(spark, "We seek mutual cooperation and dialogue.", "There is no mutual interest and no cooperation here.", "Nothing.")
    rates = by_url(tx.rate_table(docs, tx.term_hits(docs, lexicon, "mutual")))
    assert [(rates[u].n_hits, rates[u].rate) for u in "012"] == [(3, 500.0), (0, 0.0), (0, 0.0)]
    assert rates["0"].hit_map == {"mutual": 1, "cooperation": 1, "dialogue": 1}
    raw = tx.term_hits(docs, lexicon, "mutual", negation=False).filter("url = '1'").groupBy().sum("hits").first()[0]
    assert raw == 2


def test_chinese_words_are_half_the_characters(spark, lexicon):
    docs = corpus(spark, "双方合作对话和平", "双方不合作对话了", lang="zh")
    rates = by_url(tx.rate_table(docs, tx.term_hits(docs, lexicon, "mutual")))
    assert [(rates[u].words, rates[u].n_hits, rates[u].rate) for u in "01"] == [(5, 1, 200.0), (5, 0, 0.0)]


def test_hedging_falls_back_to_english_terms_but_counts_own_words(spark, lexicon, tmp_path):
    from keelson.plans.text import hedging
    from keelson.sources.tables import Tables

    lexicon.write.parquet(f"{tmp_path}/lexicon.parquet")
    tables = Tables(spark, str(tmp_path))
    english = by_url(hedging(tables, corpus(spark, "It may rain, maybe. Perhaps perhaps not.")))["0"]
    assert (english.words, english.n_hits, english.hit_map) == (7, 5, {"may": 1, "perhaps": 4})
    chinese = by_url(hedging(tables, corpus(spark, "双方perhaps对话", lang="zh")))["0"]
    assert (chinese.words, chinese.n_hits, chinese.rate) == (6, 1, 166.67)


def test_naming_prefers_list_order_on_ties(spark, lexicon):
    docs = corpus(spark, "L'invasion et l'agression.", "La crise, la crise, une agression.", "Rien.", lang="fr")
    found = by_url(tx.event_naming(docs, lexicon))
    assert [tuple(found[u])[2:] for u in "012"] == [(3.0, 3, "invasion"), (1.67, 3, "crise"), (None, None, None)]
    bands = {r.band: (r.hits, r.docs) for r in tx.frame_counts(docs, lexicon).collect()}
    assert bands == {"threat": (3, 2), "middle": (2, 1), "opportunity": (0, 0)}


def test_sentiment_toward_actors(spark, lexicon):
    docs = corpus(spark, "We welcome Aldmark. We condemn, we condemn Veltra! Welcome Veltra\nWe condemn nobody.")
    rows = {r.actor: r for r in tx.targeted_sentiment(docs, lexicon).collect()}
    assert {a: (r.pos, r.neg, r.score, r.most_criticised) for a, r in rows.items()} == {"Aldmark": (1, 0, 1.0, False), "Veltra": (1, 2, -0.33, True)}
    assert rows["Veltra"].gap == pytest.approx(1.33)
    balance = tx.criticism_balance(tx.targeted_sentiment(docs, lexicon), docs, ["Aldmark"], ["Veltra"]).first()
    assert (balance.a, balance.b, balance.balance, balance.skew) == (0, 1, 0.0, 1.0)


TOKENS = "doc_id string, sent_i int, i int, text string, lemma string, pos string, dep string, head_i int, subtree_text string, ent_label string, ent_text string"


def parse(spark, **docs):
    """Tokens as (text, lemma, pos, dep, head), with subtree and entity texts where given."""
    rows = [(doc, 0, i, *t[:5], t[5] if len(t) > 5 else None, "ORG" if len(t) > 6 else None, t[6] if len(t) > 6 else None)
            for doc, tokens in docs.items() for i, t in enumerate(tokens)]
    return spark.createDataFrame(rows + rows[:1], TOKENS)  # one row stands twice


@pytest.fixture(scope="module")
def tokens(spark):
    return parse(
        spark,
        active=[("Veltra", "Veltra", "PROPN", "nsubj", 1, "Veltra", "Veltra"), ("attacked", "attack", "VERB", "ROOT", 1), ("ships", "ship", "NOUN", "dobj", 1, "ships")],
        hidden=[("Civilians", "civilian", "NOUN", "nsubjpass", 2, "Civilians"), ("were", "be", "AUX", "auxpass", 2), ("attacked", "attack", "VERB", "ROOT", 2)],
        agent=[("Ports", "port", "NOUN", "nsubjpass", 2, "Ports"), ("were", "be", "AUX", "auxpass", 2), ("shelled", "shell", "VERB", "ROOT", 2),
               ("by", "by", "ADP", "agent", 2), ("council", "council", "NOUN", "pobj", 3, "the Veltran council")],
        pronoun=[("Aldmark", "Aldmark", "PROPN", "nsubj", 1, "Aldmark", "Aldmark"), ("spoke", "speak", "VERB", "ROOT", 1),
                 ("It", "it", "PRON", "nsubj", 3), ("attacked", "attack", "VERB", "ROOT", 3)],
        subjects=[("We", "we", "PRON", "nsubj", 1), ("condemn", "condemn", "VERB", "ROOT", 1), ("parties", "party", "NOUN", "nsubj", 3, "All parties"),
                  ("note", "note", "VERB", "ROOT", 3), ("concern", "concern", "NOUN", "dobj", 3), ("note", "note", "ADV", "advmod", 3)],
    )
