"""Scale specifications, scoring and reliability.

A scale is a list of item columns with an answer range and the items
that are keyed negatively. Scoring and reliability are single aggregate
passes over wide survey tables; no row leaves its partition until the
final per-scale statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import guarded_corr

MISSING_CODES = (-9,)


@dataclass(frozen=True)
class Scale:
    name: str
    items: tuple[str, ...]
    lo: int | None = None
    hi: int | None = None
    reverse: tuple[str, ...] = field(default=())
    method: str = "mean"
    min_valid: int = 1
    status: str = "verified"

    def __post_init__(self):
        if self.reverse and (self.lo is None or self.hi is None):
            raise ValueError(f"scale {self.name}: reversing items needs a range")
        if self.method not in ("mean", "sum"):
            raise ValueError(f"scale {self.name}: unknown scoring method {self.method!r}")
        unknown = set(self.reverse) - set(self.items)
        if unknown:
            raise ValueError(f"scale {self.name}: reversed items not in the scale: {sorted(unknown)}")


def items(prefix: str, n: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{i}" for i in range(1, n + 1))


def recode_missing(c: Column, codes: Sequence[int] = MISSING_CODES) -> Column:
    """Sentinel codes become null."""
    return F.when(~c.isin(*codes) | c.isNull(), c) if codes else c


def item_value(scale: Scale, item: str, reverse: bool = True, codes: Sequence[int] = MISSING_CODES) -> Column:
    """An item as double: missing codes null, reversed as lo + hi - x when
    the scale keys it negatively. Out-of-range values are kept."""
    x = recode_missing(F.col(item), codes).cast("double")
    if reverse and item in scale.reverse:
        x = F.lit(float(scale.lo + scale.hi)) - x
    return x


def reverse_code(df: DataFrame, columns: Sequence[str], lo: int, hi: int) -> DataFrame:
    return df.withColumns({c: F.lit(lo + hi) - F.col(c) for c in columns})


def answered(scale: Scale, present: Sequence[str], reverse: bool = True) -> Column:
    vals = F.array(*[item_value(scale, i, reverse) for i in scale.items if i in present])
    return F.size(F.array_compact(vals))


def scale_score(scale: Scale, present: Sequence[str], reverse: bool = True) -> Column:
    """Mean of answered items (null below ``min_valid``); ``sum`` is the mean
    prorated to the items present in the table."""
    used = [i for i in scale.items if i in present]
    if not used:
        return F.lit(None).cast("double")
    vals = F.array_compact(F.array(*[item_value(scale, i, reverse) for i in used]))
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / n
    score = F.when(n >= scale.min_valid, mean)
    return score * len(used) if scale.method == "sum" else score


def _complete(cols: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def alpha_aggs(tag: str, vals: Sequence[Column]) -> list[Column]:
    """Aggregates for Cronbach's alpha of ``vals`` over the rows complete on
    them: n, the sum of item variances and the variance of the item sum."""
    ok = _complete(vals)
    total = sum(vals[1:], vals[0]) if vals else F.lit(None)
    return [F.count_if(ok).alias(f"{tag}__n"),
            sum([F.var_samp(F.when(ok, v)) for v in vals[1:]], F.var_samp(F.when(ok, vals[0]))).alias(f"{tag}__iv"),
            F.var_samp(F.when(ok, total)).alias(f"{tag}__tv")]


def alpha_from(tag: str, k: Column) -> Column:
    n, iv, tv = F.col(f"{tag}__n"), F.col(f"{tag}__iv"), F.col(f"{tag}__tv")
    return F.when((k >= 2) & (n >= 2) & (tv > 0), k / (k - 1) * (1 - iv / tv))


def _val(s: Scale, item: str, reverse: bool, flip: dict[str, Sequence[str]] | None) -> Column:
    v = item_value(s, item, reverse)
    if flip and item in flip.get(s.name, ()):
        v = F.lit(float(s.lo + s.hi)) - v
    return v


def _item_values(df: DataFrame, scales: Sequence[Scale], reverse: bool = True,
                 flip: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """The values of each scale's items, named by scale and place in it."""
    return df.select(*[_val(s, item, reverse, flip).alias(f"{s.name}__{j}") for s in scales for j, item in enumerate(s.items)])


def _row_per_scale(values: DataFrame, scales: Sequence[Scale]) -> tuple[DataFrame, list[Column]]:
    """One row per scale for each row of item values: the scale's place
    ``pos``, its number of items ``k`` and the values, which are also returned
    as columns. Shorter scales are filled up with zeros; constants add nothing
    to variances."""
    widest = max(len(s.items) for s in scales)
    rows = [F.struct(F.lit(pos).alias("pos"), F.lit(len(s.items)).alias("k"),
                     *[(F.col(f"{s.name}__{j}") if j < len(s.items) else F.lit(0.0)).alias(f"v{j}") for j in range(widest)])
            for pos, s in enumerate(scales)]
    return values.select(F.inline(F.array(*rows))), [F.col(f"v{j}") for j in range(widest)]


def with_all(labels: Sequence[Column], found: DataFrame, on: Sequence[str]) -> DataFrame:
    """The structs ``labels`` as rows, joined to what was found for them; a
    label that got no rows stays, with nulls."""
    wanted = found.sparkSession.range(0, 1, 1, 1).select(F.inline(F.array(*labels)))
    return wanted.join(F.broadcast(found), list(on), "left")


def cronbach_alpha(df: DataFrame, scales: Sequence[Scale], reverse: bool = True,
                   flip: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Alpha of each scale on its complete rows, from one aggregate pass.
    ``flip`` reverses further items per scale."""
    answers, vals = _row_per_scale(_item_values(df, scales, reverse, flip), scales)
    found = answers.groupBy("pos").agg(*alpha_aggs("scale", vals))
    labels = [F.struct(F.lit(pos).alias("pos"), F.lit(s.name).alias("scale"), F.lit(len(s.items)).alias("k")) for pos, s in enumerate(scales)]
    return with_all(labels, found, ["pos"]).select(
        "scale", "k", F.coalesce("scale__n", F.lit(0)).alias("n"), alpha_from("scale", F.col("k")).alias("alpha"))


def item_total(df: DataFrame, scales: Sequence[Scale], reverse: bool = True) -> DataFrame:
    """Correlation of each item with the mean of the scale's other items on
    complete rows (scales of two or more items).

    Every row is turned into one short row per item, so that there is a single
    correlation to aggregate however many items the scales have."""
    used = [s for s in scales if len(s.items) > 1]
    totals = {f"{s.name}__total": sum([F.col(f"{s.name}__{j}") for j in range(1, len(s.items))], F.col(f"{s.name}__0")) for s in used}
    values = _item_values(df, used, reverse).withColumns(totals)  # a total is null on incomplete rows
    pairs, labels = [], []
    for s in used:
        for j, item in enumerate(s.items):
            pos, v = F.lit(len(pairs)).alias("pos"), F.col(f"{s.name}__{j}")
            pairs.append(F.struct(pos, v.alias("value"), ((F.col(f"{s.name}__total") - v) / (len(s.items) - 1)).alias("rest")))
            labels.append(F.struct(pos, F.lit(s.name).alias("scale"), F.lit(item).alias("item")))
    found = (values.select(F.inline(F.array(*pairs))).groupBy("pos")
             .agg(F.count("rest").alias("n"), guarded_corr("value", "rest").alias("r")))
    return with_all(labels, found, ["pos"]).select("scale", "item", F.coalesce("n", F.lit(0)).alias("n"), "r")


def alpha_if_deleted(df: DataFrame, scales: Sequence[Scale], reverse: bool = True) -> DataFrame:
    """Alpha without each item, complete rows chosen again for every subset;
    with the full alpha and the gain (scales of three or more items).

    A row counts once for each item left out, with a zero in its place, and
    once with all items (``left_out`` is -1)."""
    used = [s for s in scales if len(s.items) > 2]
    answers, vals = _row_per_scale(_item_values(df, used, reverse), used)
    subsets = answers.select("pos", F.explode(F.sequence(F.lit(-1), F.col("k") - 1)).alias("left_out"), *vals).withColumns(
        {f"v{j}": F.when(F.col("left_out") == j, F.lit(0.0)).otherwise(v) for j, v in enumerate(vals)})
    found = subsets.groupBy("pos", "left_out").agg(*alpha_aggs("subset", vals))
    labels = [F.struct(F.lit(pos).alias("pos"), F.lit(j).alias("left_out"), F.lit(s.name).alias("scale"),
                       F.lit(item).cast("string").alias("item"), F.lit(len(s.items) - (j >= 0)).alias("k"))
              for pos, s in enumerate(used) for j, item in enumerate([None, *s.items], -1)]
    alphas = with_all(labels, found, ["pos", "left_out"]).withColumn("alpha", alpha_from("subset", F.col("k")))
    full = F.max(F.when(F.col("left_out") == -1, F.col("alpha"))).over(Window.partitionBy("pos"))
    return alphas.withColumn("alpha_full", full).filter("left_out >= 0").select(
        "scale", "item", F.coalesce("subset__n", F.lit(0)).alias("n"), F.col("alpha").alias("alpha_without"),
        "alpha_full", (F.col("alpha") - F.col("alpha_full")).alias("gain"))
