"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed
character n-grams, trained with the follow-the-regularised-leader rule and
elastic-net penalties. A temperature fitted on examples set aside turns its
scores into probabilities. Document frequencies come from all labelled
texts; the regression is fitted on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS, LONGEST = 15, 3
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_FACTOR = np.uint32(2654435761)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of one to LONGEST characters in lower case, and how often each stands in the text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    found, so_far = [], np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        if len(codes) < n:
            break
        so_far = (so_far[: len(codes) - n + 1] * np.uint32(31) + codes[n - 1 :] + np.uint32(n)) * _FACTOR
        found.append(so_far >> np.uint32(32 - BITS))
    counts = np.bincount(np.concatenate(found), minlength=1 << BITS) if found else np.zeros(1 << BITS, np.int64)
    places = np.flatnonzero(counts)
    return places, counts[places]


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """The number of texts, and for each hashed n-gram how many of them have it. Null texts do not count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, having = 0, np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for each in batch.column(0):
                having[ngrams(each.as_py())[0]] += 1
                texts += 1
        places = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, places]), pa.array(np.r_[texts, having[places]])], ["place", "n"])

    found = docs.where(F.col(text).isNotNull()).select(text).mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    totals = {r["place"]: r["n"] for r in found.collect()}  # at most one row for each hashed n-gram
    return totals.pop(-1, 0), np.array([totals.get(i, 0) for i in range(1 << BITS)])


def weighted(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places, counts = ngrams(text)
    values = (1 + np.log(counts)) * rarity[places]
    return places, values / max(np.linalg.norm(values), 1e-12)


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the labelled texts that the regression is fitted on, in all languages together."""

    sample: int = 8000
    epochs: int = 2
    rate: float = 1.0
    damping: float = 1.0
    lasso: float = 1e-3
    ridge: float = 1e-3
    set_aside: float = 0.2


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, settings: Settings) -> np.ndarray:
    """Weights (class, n-gram) after ``epochs`` passes over the examples, in their order."""
    pull, squares = np.zeros((classes, 1 << BITS)), np.zeros((classes, 1 << BITS))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        steep = (settings.damping + np.sqrt(n)) / settings.rate + settings.ridge
        return -np.sign(z) * np.maximum(np.abs(z) - settings.lasso, 0) / steep

    for _ in range(settings.epochs):
        for (places, values), label in zip(examples, labels):
            z, n = pull[:, places], squares[:, places]
            own = weights(z, n)
            wrong = probabilities(own @ values)
            wrong[label] -= 1
            slope = wrong[:, None] * values
            grown = n + slope**2
            pull[:, places] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / settings.rate * own
            squares[:, places] = grown
    return weights(pull, squares)


def probabilities(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores, from a fine grid, that makes the labels most likely; 1 without examples."""
    grid = np.geomspace(0.05, 20, 200)
    if not len(labels):
        return 1.0
    loss = [-np.log(probabilities(scores / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in grid]
    return float(grid[int(np.argmin(loss))])


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; UNKNOWN and 0 for a text without a letter."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        places, values = weighted(text, self.rarity)
        chances = probabilities(self.weights[:, places] @ values / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def draw_examples(labelled: DataFrame, bound: int) -> DataFrame:
    """(text, language, turn): up to about ``bound`` different texts of ``labelled`` (text, language), in a random order by ``turn``.

    Each language gives an equal part, or all its texts; copies of a text count
    once. Texts are drawn by their hashes, so partitions do not matter.
    """
    different = labelled.select("language", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r["language"]: r["count"] for r in different.groupBy("language").count().collect()}
    share = F.create_map(*(F.lit(x) for name, size in sizes.items() for x in (name, min(1.0, bound / len(sizes) / size))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = labelled.where(draw < F.element_at(share, F.col("language")))
    return drawn.select("text", "language", F.xxhash64("text", F.lit(1)).alias("turn")).dropDuplicates(["language", "turn"])


def train(docs: DataFrame, text: str = "text", language: str = "lang", settings: Settings = Settings()) -> Model:
    """Learn from the rows with a text and a language."""
    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    languages = tuple(sorted(r["language"] for r in labelled.select("language").distinct().collect()))
    texts, having = document_frequencies(labelled)
    rarity = np.log((1 + texts) / (1 + having)) + 1
    if not languages:
        return Model((), rarity, np.zeros((0, 1 << BITS)), 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            examples += [weighted(t.as_py(), rarity) for t in batch.column(0)]
            labels += [languages.index(name) for name in batch.column(1).to_pylist()]
        labels, learned = np.array(labels, int), len(labels) - int(len(labels) * settings.set_aside)
        weights = fit(examples[:learned], labels, len(languages), settings)
        scores = np.array([weights[:, places] @ values for places, values in examples[learned:]]).reshape(-1, len(languages))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()], pa.binary()), pa.array([temperature(scores, labels[learned:])])], ["weights", "temperature"])

    fitted = draw_examples(labelled, settings.sample).repartition(1).sortWithinPartitions("turn", "language").mapInArrow(run, "weights binary, temperature double").first()
    return Model(languages, rarity, np.frombuffer(fitted["weights"], "<f4").reshape(len(languages), -1), fitted["temperature"])


def identify(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, language and probability of each whole text; UNKNOWN and 0 where it is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, chances = zip(*(shared.value.predict(t.as_py()) for t in batch.column(0))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                                             [*batch.schema.names[1:], "language", "probability"])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(F.col(text).alias(" text"), *keep).mapInArrow(run, f"{kept}, language string, probability double")
