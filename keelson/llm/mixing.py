"""Mixing sources to target weights by budgets over a tree.

The levels, say domain, language and source, form a tree. A token budget runs
down it: every node shares its budget among its children by their weights. A
child that cannot use its share, because its texts may be repeated only so
often, leaves the rest to its siblings; only what a whole subtree cannot use
goes to the neighbours of its parent. Each leaf then takes whole epochs of
its documents and the first part of one more, in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.llm.text import pieces, text_or_empty

#: Each leaf's documents are summed in 4,096 slices of their order, so that no task orders a whole leaf.
SLICE_BITS = 12


def _path(levels: Sequence[str]) -> Column:
    """One text for a node; null names differ from the word null."""
    return F.to_json(F.struct(F.lit(0).alias("root"), *(F.col(name).cast("string").alias(f"level {i}") for i, name in enumerate(levels))))


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    own = weights.get(level, {})
    if not own:
        return F.lit(1.0)
    listed = F.create_map(*(F.lit(x) for name, weight in own.items() for x in (name, float(weight))))
    return F.coalesce(F.try_element_at(listed, F.coalesce(F.col(level).cast("string"), F.lit(""))), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float | None = None,
                 epochs: float = 4.0) -> DataFrame:
    """``leaves`` (levels, tokens) with the column ``budget``, in tokens.

    ``weights`` names children's weights by level; others, and null names,
    weigh 1. A child of weight 0 gets nothing. ``total`` is what the root may
    spend, by default all tokens there are; no leaf gets more than ``epochs``
    times its tokens.
    """
    usable = F.lit(True)
    for level in levels:
        usable &= _weight(level, weights) > 0
    nodes = leaves.withColumn("capacity", F.when(usable, F.col("tokens") * float(epochs)).otherwise(0.0))
    whole = nodes.agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
    wanted = F.col("tokens") if total is None else F.lit(float(total))
    above = whole.select(_path(()).alias("parent"), F.least("capacity", wanted).cast("double").alias("given"))
    for depth, level in enumerate(levels):
        names = levels[: depth + 1]
        children = nodes.groupBy(*names).agg(F.sum("capacity").alias("capacity"))
        children = children.withColumns({"weight": _weight(level, weights), "parent": _path(levels[:depth]), "node": _path(names)})
        above = _shared(children.join(above, "parent")).select(F.col("node").alias("parent"), F.col("budget").alias("given"))
    return nodes.withColumn("parent", _path(levels)).join(above, "parent").select(*leaves.columns, F.col("given").alias("budget"))


def _shared(children: DataFrame) -> DataFrame:
    """Share each parent's ``given`` by weight, no child above its capacity.

    Children are taken by capacity for their weight: as long as one cannot use
    its share of what is left, it is filled up; the rest is then shared.
    """
    order = Window.partitionBy("parent").orderBy(F.try_divide("capacity", "weight"), "node")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("capacity") * weight_left <= F.col("weight") * (F.col("given") - before)
    siblings = Window.partitionBy("parent")
    filled = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    loose = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    share = F.coalesce(F.try_divide((F.col("given") - filled) * F.col("weight"), loose), F.lit(0.0))
    return children.withColumn("full", full).withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(share))


def mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float | None = None, epochs: float = 4.0,
        seed: int = 13, text: str = "text", epoch: str = "epoch") -> DataFrame:
    """``docs``, each row as often as the mixture takes it, numbered from 1 in ``epoch``.

    Tokens are counted as words. A leaf takes its documents in an order that
    depends on the seed, the epoch and the row alone, until its budget is
    used; the last document may exceed it. Rows without a word cost nothing
    and come with each whole epoch. Equal rows share their place in the
    order. Null names are leaves of their own; a leaf without any word is left out. A column that is already called
    ``epoch`` is replaced.
    """
    place = F.xxhash64(*(F.col(c) for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))))
    counted = stored(docs.select(*levels, F.size(pieces(text_or_empty(text))).cast("long").alias("n"), place.alias("place")), "mixing-counts")
    leaves = counted.groupBy(*levels).agg(F.sum("n").alias("tokens"))
    given = leaf_budgets(leaves, levels, weights, total, epochs)
    whole = F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0))
    rest = F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0))
    plan = stored(given.withColumn("whole", whole).select(_path(levels).alias("leaf"), "whole", rest.alias("rest")), "mixing-budgets")

    turn = F.xxhash64("place", F.lit(seed), "whole")
    ordered = counted.select(_path(levels).alias("leaf"), "n", "place").join(plan, "leaf").select("leaf", "n", "rest", turn.alias("turn"))
    ordered = ordered.withColumn("slice", F.shiftright("turn", 64 - SLICE_BITS))
    slices = ordered.groupBy("leaf", "slice").agg(F.sum("n").alias("tokens"), F.first("rest").alias("rest"))
    run = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("tokens").over(run), F.lit(0)))
    last = slices.where("before < rest").groupBy("leaf").agg(F.max_by(F.struct("slice", "before"), "slice").alias("last"))
    last = last.select("leaf", "last.*")
    run = Window.partitionBy("leaf", "slice").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    inside = ordered.join(last, ["leaf", "slice"]).withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(run), F.lit(0)))
    cuts = inside.where("before < rest").groupBy("leaf").agg(F.max("turn").alias("cut"))
    plan = stored(plan.join(cuts, "leaf", "left").select("leaf", "whole", "cut"), "mixing-plan")

    rows = docs.select(F.struct("*").alias("row"), _path(levels).alias("leaf"), place.alias("place")).join(plan, "leaf")
    times = F.col("whole") + F.coalesce((turn <= F.col("cut")).cast("long"), F.lit(0))
    taken = rows.select("row", F.explode(F.sequence(F.lit(0).cast("long"), times)).alias("epoch")).where("epoch > 0")
    return taken.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != epoch), F.col("epoch").cast("int").alias(epoch))
