"""The operators applied to whole stored tables.

Each function takes (spark, folder of tables) and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (alignment, kneser_ney, language_id, licenses, mixing, quality, secrets, sentencepiece_bpe, simhash, token_counts,
                         token_store, vector_codes, whitening)
from keelson.llm.storage import shared_folder
from keelson.llm.text import SPACES
from keelson.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is
    kept. ``base_failed`` marks texts under 20 words or with over 30 % of
    their words in repeated passages."""
    report = quality.quality_report(_table(spark, root, "documents"))
    short, repeated = quality.TOO_SHORT, quality.REPEATED_PASSAGES
    failed = short.rejects(F.col("n_words")) | repeated.rejects(F.col("n_repeat_words"), F.col("n_words"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), "kept", "n_capitals")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id among its near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def character_ratios(docs: DataFrame) -> list[float]:
    """The secret scan's character models, trained on random strings and on the documents' own words."""
    return secrets.train(secrets.random_strings(docs.sparkSession).unionByName(secrets.ordinary_strings(docs)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, a digest of their places and all places."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, character_ratios(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select(
        "doc_id", *(count(k).alias(f"n_{name}") for k, (name, *_) in enumerate(secrets.PATTERNS)),
        F.sha2(secrets.written(known), 256).alias("base_sha256"), secrets.written(F.col("secrets")).alias("spans"),
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, back: str | None = None) -> DataFrame:
    """``docs`` with SentencePiece ``ids``, and the text decoded from them in ``back`` where it is named."""
    return sentencepiece_bpe.encode(docs, sentencepiece_bpe.model_bytes(_tokenizer("piece_bpe_32k.model")), back=back)


def sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SentencePiece ids, counted and digested, and a digest of the text decoded from them."""
    encoded = encode_documents(_table(spark, root, "documents").select("doc_id", "text"), "decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


#: Documents of 1,000 words and more are rare, and worth more for long contexts.
LONG_WORDS = 1000
MIXTURE = {"domain": {"long": 1.0, "short": 2.0}, "lang": {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0}}


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` drawn to the target weights, no text more than twice. Domains are long and short documents; sources weigh the same."""
    long = F.size(F.split(F.coalesce("text", F.lit("")), SPACES)) >= LONG_WORDS
    return mixing.mix(docs.withColumn("domain", F.when(long, "long").otherwise("short")), ("domain", "lang", "source"), MIXTURE, epochs=2.0)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents that a training mixture takes, once for each epoch in which it does."""
    return mix_documents(_table(spark, root, "documents").select("doc_id", "text", "lang", "source")).drop("text")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids into binary shards and read them back by key: start, length and checksum."""
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    shards = token_store.write_store(_table(spark, root, "documents"), shared_folder(spark, "tokens"), tokenizer, end=2)
    return token_store.read_store(shards).select(F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                                 F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of each document, with the first and last place of a phrase."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    starts = F.transform("places", lambda p: p["start"])
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), F.array_join(base, ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links of each embedding to others of its label, and the embedding that stands for its group."""
    found = vector_codes.near_vectors(_table(spark, root, "embeddings"))
    return found.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def _id_checksum() -> Column:
    """Splits documents by their ids, evenly and always alike; a null id has 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(1))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to a language model that learned from nine tenths of them; the others are marked as held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text", (_id_checksum() % 10 == 0).alias("held_out"))
    model = kneser_ney.train(docs.where(~F.col("held_out")))
    scored = kneser_ney.score(docs, model, keep=("doc_id", "held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document by a model that learned from three quarters of them; the others are marked as held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", (_id_checksum() % 4 == 2).alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")))
    found = language_id.identify(docs.drop("lang"), model, keep=("doc_id", "held_out"))
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("probability").alias("score"))


def _tokenizer_file(name: str) -> bytes:
    with open(_tokenizer(name), "rb") as file:
        return file.read()


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the strongest components of all embeddings, scaled to variance 1: one row for each component."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at"))
    # A deviation beyond a long integer, which takes millions of distinct vectors, is null.
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
                        "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer agree on each document, and how common its links of ids are."""
    return alignment.alignment_report(_table(spark, root, "documents"), _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))


#: The longest text, in tokens, that a model with a short context takes whole.
CONTEXT_TOKENS = 2048


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a short context."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(spark, "text", _tokenizer_file("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
