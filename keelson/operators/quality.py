"""Data-quality checks and codebook handling for wide survey tables.

Checks over many columns run as one aggregate pass; per-column results are
turned into rows with ``inline`` afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .relational import prefix_sum


def check_id(df: DataFrame, id_col: str) -> DataFrame:
    """Rows, distinct non-null ids, null ids and uniqueness of ``id_col``."""
    out = df.agg(F.count("*").alias("rows"), F.count_distinct(id_col).alias("distinct_ids"),
                 F.count_if(F.col(id_col).isNull()).alias("null_ids"))
    return out.withColumn("unique", (F.col("null_ids") == 0) & (F.col("distinct_ids") == F.col("rows")))


def require_unique_id(df: DataFrame, id_col: str, what: str) -> None:
    """Stop the job when ``id_col`` is null or repeated."""
    bad = (df.groupBy(id_col).agg(F.count("*").alias("_c"))
           .filter(F.col(id_col).isNull() | (F.col("_c") > 1)).limit(5).collect())
    if bad:
        raise ValueError(f"{what}: null or repeated ids in {id_col}: {[r[id_col] for r in bad]}")


def missing_rates(df: DataFrame, table: str, digits: int = 4) -> DataFrame:
    """Null count and share (rounded) of every column; all rows count."""
    cols = df.columns
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(f"_n{i}").alias("nulls"),
                              F.round(F.try_divide(F.col(f"_n{i}").cast("double"), F.col("_rows")), digits).alias("rate"))
                     for i, c in enumerate(cols)])
    return agg.select(F.inline(rows))


def constant_columns(df: DataFrame, table: str) -> DataFrame:
    """Columns with at most one distinct non-null value; decided from min,
    max and count so that no distinct-count expansion is needed."""
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_c{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.when(F.col(f"_c{i}") == 0, F.lit(0))
                              .when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.lit(1)).otherwise(F.lit(2))
                              .cast("long").alias("distinct"))
                     for i, c in enumerate(cols)])
    return agg.select(F.inline(rows)).filter(F.col("distinct") <= 1)


def check_items(df: DataFrame, table: str, ranges: dict[str, tuple[int, int]],
                missing_codes: Sequence[int] = (-9,)) -> DataFrame:
    """Values outside each item's [lo, hi] after missing codes become null;
    only items with violations, plus absent items, are reported."""
    present = [c for c in ranges if c in df.columns]
    absent = [c for c in ranges if c not in df.columns]
    aggs = []
    for i, c in enumerate(present):
        lo, hi = ranges[c]
        x = F.when(~F.col(c).isin(*missing_codes), F.col(c)) if missing_codes else F.col(c)
        aggs += [F.count_if((x < lo) | (x > hi)).alias(f"_o{i}"), F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(False).alias("absent"),
                        F.col(f"_o{i}").cast("long").alias("out_of_range"), F.col(f"_lo{i}").cast("long").alias("min_value"),
                        F.col(f"_hi{i}").cast("long").alias("max_value"))
               for i, c in enumerate(present)]
    entries += [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(True).alias("absent"),
                         F.lit(None).cast("long").alias("out_of_range"), F.lit(None).cast("long").alias("min_value"),
                         F.lit(None).cast("long").alias("max_value"))
                for c in absent]
    agg = df.agg(*aggs) if aggs else df.agg(F.count("*").alias("_rows"))
    return agg.select(F.inline(F.array(*entries))).filter(F.col("absent") | (F.col("out_of_range") > 0))


def _blank(c):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def fill_down(df: DataFrame, columns: Sequence[str], order: str, extra_counts: Sequence[str] = ()) -> DataFrame:
    """Replace blank cells with the last non-blank value above in ``order``.

    Each non-blank cell opens a group numbered by one distributed running
    count (all columns share it); every row then takes its group's value
    through a join, so no window runs over the whole table in one task.
    ``extra_counts`` names 0/1 columns whose running totals are kept as
    ``_g<name>``.
    """
    flags = {c: f"_nb_{c}" for c in columns}
    out = df.withColumns({f: F.when(_blank(c), 0).otherwise(1) for c, f in flags.items()})
    out = prefix_sum(out, [*flags.values(), *extra_counts], [order], prefix="_g")
    for c, f in flags.items():
        vals = out.filter(F.col(f) == 1).select(F.col(f"_g{f}").alias(f"_k{f}"), F.col(c).alias(f"_v{f}"))
        out = out.join(vals, F.col(f"_g{f}") == F.col(f"_k{f}"), "left").withColumn(c, F.col(f"_v{f}"))
    drop = [x for f in flags.values() for x in (f, f"_g{f}", f"_k{f}", f"_v{f}")]
    return out.drop(*drop)


def codebook_table(rows: DataFrame, wave_columns: dict[str, Sequence[str]]) -> DataFrame:
    """One row per codebook variable: inherited hierarchy, value labels and
    whether each wave table has a column of that name."""
    starts = F.when(_blank("variable"), 0).otherwise(1)
    tagged = (fill_down(rows.withColumn("_start", starts), ["level1", "level2", "level3"], "row_no",
                        extra_counts=["_start"])
              .withColumnRenamed("_g_start", "_v_start"))
    var_rows = tagged.filter(F.col("_start") == 1)
    label_rows = tagged.filter((F.col("_start") == 0) & ~_blank("value") & (F.col("_v_start") > 0))
    value_int = F.expr("try_cast(trim(value) AS INT)")
    labels = (label_rows.select("_v_start", "row_no", value_int.alias("v"), "label")
              .filter(F.col("v").isNotNull())
              .groupBy("_v_start")
              .agg(F.sort_array(F.collect_list(F.struct("row_no", "v", "label"))).alias("_l")))
    own = F.when(~_blank("value") & value_int.isNotNull(),
                 F.array(F.struct(F.col("row_no"), value_int.alias("v"), F.col("label"))))
    j = var_rows.withColumn("_own", F.coalesce(own, F.array().cast("array<struct<row_no:long,v:int,label:string>>")))
    j = j.join(labels, "_v_start", "left")
    merged = F.concat(F.col("_own"), F.coalesce(F.col("_l"), F.array().cast("array<struct<row_no:long,v:int,label:string>>")))
    var = F.lower(F.trim(F.col("variable")))
    out = j.select(
        "row_no", "level1", "level2", "level3", "question", var.alias("variable"),
        F.transform(merged, lambda e: F.struct(e["v"].alias("value"), e["label"].alias("label"))).alias("labels"))
    return out.withColumns({f"in_{w}": F.col("variable").isin(*cols) for w, cols in wave_columns.items()})
