"""Feature importance by permutation, and rank agreement between methods.

Rows are numbered once. A seeded one-to-one mapping of the numbers then tells
each row from which other row it takes a feature's value, so a column is
shuffled over all rows without sorting it again, at any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .forest import feature_values
from .leaf_sets import LeafSets
from .relational import sequence_number


def shuffled_number(number: Column, n: int, *seed: Column) -> Column:
    """A random one-to-one mapping of 0 to ``n - 1`` onto themselves, given by ``seed``.

    In each step all numbers are paired by a random sum, and each pair is
    exchanged or not by a random bit that both share.
    """
    def step(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), F.lit(n)) - x, F.lit(n))
        swap = F.xxhash64(F.greatest(x, partner), turn, *seed).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    turns = 20 + 2 * n.bit_length()
    return F.aggregate(F.sequence(F.lit(1), F.lit(turns)), number.cast("long"), step)


def _with_donors(df: DataFrame, key: str, features: Sequence[str], seed: int, repeats: int) -> DataFrame:
    """Each row once for each ``repeat``, with the features of the row that it takes values from in ``_donor``."""
    numbered = sequence_number(df, [key], out="_n").withColumn("_n", F.col("_n") - 1)
    n = df.count()
    turns = numbered.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).repartition("_n", "repeat")
    turns = turns.withColumn("_n", shuffled_number(F.col("_n"), max(n, 1), F.lit(seed), F.col("repeat")))
    donors = numbered.select("_n", F.struct(*[F.col(f).cast("double").alias(f) for f in features]).alias("_donor"))
    return turns.join(donors, "_n").drop("_n")


def permuted_copies(df: DataFrame, key: str, features: Sequence[str], seed: int = 42, repeats: int = 5) -> DataFrame:
    """One copy of ``df`` per (feature, repeat) with that feature permuted
    over all rows, tagged by ``feature`` and ``repeat``. The features of one
    repeat take their values from the same rows, so rows meet once for each
    repeat; the copies for the features need no shuffle."""
    out = _with_donors(df, key, features, seed, repeats).withColumn("feature", F.explode(F.array(*map(F.lit, features))))
    swapped = {f: F.when(F.col("feature") == f, F.col("_donor")[f]).otherwise(F.col(f).cast("double")) for f in features}
    return out.withColumns(swapped).drop("_donor")


def permuted_scores(forest: LeafSets, df: DataFrame, key: str, features: Sequence[str], permuted: Sequence[str], seed: int = 42,
                    repeats: int = 5, label: str = "label") -> DataFrame:
    """(feature, repeat, label, score) of every row of ``permuted_copies(df,
    key, permuted, seed, repeats)``. A row meets its donor once for each repeat
    and is scored there for all features, so no copies are made. ``features``
    are those of the forest, in its order."""
    changed, names = [list(features).index(f) for f in permuted], np.array(permuted, dtype=object)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                found = forest.exchanged(np.vstack(rows["_x"]), np.vstack(rows["_other"]), changed)
                yield pd.DataFrame({"feature": np.tile(names, len(rows)), "repeat": np.repeat(rows["repeat"].to_numpy(), len(names)),
                                    "label": np.repeat(rows["label"].to_numpy(), len(names)), "score": found.ravel()})

    rows = _with_donors(df, key, features, seed, repeats)
    other = F.array(*[F.col("_donor")[f] for f in features]).alias("_other")
    return rows.select("repeat", F.col(label).cast("int").alias("label"), feature_values(features), other).mapInPandas(
        score, "feature string, repeat int, label int, score double")


def avg_rank(df: DataFrame, value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Rank of ``value`` within ``by`` (1 = largest); ties share the mean
    of their positions."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last())
    ranked = df.withColumn("_r", F.rank().over(w))
    tie = Window.partitionBy(*by, "_r")
    return ranked.withColumn(out, F.col("_r") + (F.count("*").over(tie) - 1) / 2.0).drop("_r")


def spearman(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Spearman correlation of ``a`` and ``b``: Pearson correlation of their
    average ranks."""
    ranked = avg_rank(avg_rank(df, a, "_ra", by), b, "_rb", by)
    return ranked.groupBy(*by).agg(F.corr("_ra", "_rb").alias("spearman"))
