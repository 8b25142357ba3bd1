"""Panel-survey jobs: quality checks, codebook, scale scores, reliability,
the two-wave modelling frame and descriptive statistics.

Jobs read ``survey_w5`` (earlier wave), ``survey_w6`` (later wave) and
``codebook_rows`` from a table folder.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import guarded_corr
from ..operators import quality as dq
from ..operators import relational as rel
from ..operators import stats
from ..operators.scales import Scale, alpha_if_deleted, cronbach_alpha, item_total, items, scale_score, with_all
from ..sources.runs import append_run
from ..sources.tables import Tables, table_path
from ..sources.text_files import read_file

ID = "pid"
SCORES = ("selfest", "depress", "peer", "parsup", "accul", "school")

# Earlier-wave scales: items, answer range and negatively keyed items.
W5_SCALES = (
    Scale("selfest", items("w5_selfest", 4), 1, 4, reverse=("w5_selfest_2", "w5_selfest_4")),
    Scale("depress", items("w5_depress", 10), 1, 4),
    Scale("peer", items("w5_peer", 5), 1, 4, reverse=("w5_peer_3",)),
    Scale("parsup", items("w5_parsup", 6), 1, 4),
    Scale("accul", items("w5_accul", 10), 1, 4),
    Scale("school", items("w5_school", 5), 1, 5),
)
# Later-wave scales.
W6_SCALES = (
    Scale("accul", items("w6_accul", 10), 1, 4),
    Scale("selfest", items("w6_selfest", 4), 1, 4, reverse=("w6_selfest_2", "w6_selfest_4")),
    Scale("depress", items("w6_depress", 10), 1, 4),
)
# Target: later-wave acculturative stress, needing 8 of 10 answers.
TARGET = Scale("target", items("w6_accul", 10), 1, 4, min_valid=8)
ORIGIN_LEVELS = (1, 2, 3, 4, 5, 6)


@dataclass(frozen=True)
class FrameSpec:
    """What the modelling frame is built from; checked before any work."""
    id: str = ID
    predictors: tuple[Scale, ...] = W5_SCALES
    target: Scale = TARGET
    background: tuple[str, ...] = ("gender", "w5_income")
    categorical: dict = field(default_factory=lambda: {"parent_origin": ("origin", ORIGIN_LEVELS)})
    status: str = "verified"

    def validate(self) -> None:
        if self.status != "verified":
            raise ValueError("specification is not verified")
        if not self.id:
            raise ValueError("specification lacks an id column")
        if not self.target.items:
            raise ValueError("specification lacks target items")
        if not self.predictors:
            raise ValueError("specification lacks predictors")
        later = [i for s in self.predictors for i in s.items if i.startswith("w6_")]
        later += [c for c in self.background if c.startswith("w6_")]
        if later:
            raise ValueError(f"later-wave columns cannot be predictors: {later}")


def participants(df: DataFrame) -> DataFrame:
    return df.filter(F.col("participated") == 1).distinct()


def modeling_frame(w5: DataFrame, w6: DataFrame, spec: FrameSpec = FrameSpec()) -> DataFrame:
    """Earlier-wave scale scores and background joined one-to-one to the
    later-wave target. Exact repeated rows count once; a null or repeated
    id stops the job."""
    spec.validate()
    a, b = w5.distinct(), w6.distinct()
    dq.require_unique_id(a, spec.id, "earlier wave")
    dq.require_unique_id(b, spec.id, "later wave")
    cols = [F.col(spec.id)]
    cols += [scale_score(s, a.columns).alias(s.name) for s in spec.predictors]
    cols += [F.col(c) for c in spec.background]
    for col, (prefix, levels) in spec.categorical.items():
        cols += [F.coalesce((F.col(col) == lv).cast("int"), F.lit(0)).alias(f"{prefix}_{lv}") for lv in levels]
    left = a.select(*cols)
    right = b.select(F.col(spec.id), scale_score(spec.target, b.columns).alias("target"))
    frame = left.join(right, spec.id)
    any_score = F.lit(False)
    for s in spec.predictors:
        any_score = any_score | F.col(s.name).isNotNull()
    return frame.filter(F.col("target").isNotNull() & any_score)


def frame(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return modeling_frame(t.survey_w5, t.survey_w6)


def survey_modeling_frame(spark: SparkSession, root: str) -> DataFrame:
    return frame(spark, root)


def written_frame(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The frame, written as the next run below ``out_dir`` and read back."""
    folder = f"{out_dir}/modeling_frame"
    return spark.read.parquet(f"{folder}/run_id={append_run(frame(spark, root), folder)}")


def write_modeling_frame(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the frame, and the quality report beside it, as the next run of each; returns the frame."""
    append_run(survey_quality_report(spark, root), f"{out_dir}/quality_report")
    return written_frame(spark, root, out_dir)


# ---------------------------------------------------------------- import

def import_waves(spark: SparkSession, files: dict[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Write each wave's export as a typed table ``survey_<wave>.parquet``
    below ``out_dir`` and return the tables. All answers are whole numbers;
    blank cells are null, anything else stops the import. No row is dropped
    or merged, and missing codes stay."""
    waves = {}
    for wave, path in files.items():
        raw = read_file(spark, path)
        raw.select(*[F.col(f"`{c}`").cast("long").alias(c) for c in raw.columns]).write.parquet(table_path(out_dir, f"survey_{wave}"))
        waves[wave] = spark.read.parquet(table_path(out_dir, f"survey_{wave}"))
    return waves


def column_report(waves: dict[str, DataFrame]) -> DataFrame:
    """Per wave and column: place, rows, nulls, distinct values and range.
    Equal values are counted together first, so one pass serves all columns."""
    cells = None
    for wave, df in waves.items():
        each = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(df.columns, 1)]
        own = df.select(F.lit(wave).alias("wave"), F.inline(F.array(*each)))
        cells = own if cells is None else cells.unionByName(own)
    values = cells.groupBy("wave", "column_name", "position", "value").agg(F.count("*").alias("n"))
    return values.groupBy("wave", "column_name", "position").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


# ---------------------------------------------------------------- quality

def wave_id_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (dq.check_id(t.survey_w5, ID).select(F.lit("w5").alias("wave"), "*")
            .unionByName(dq.check_id(t.survey_w6, ID).select(F.lit("w6").alias("wave"), "*")))


def wave_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.key_overlap(t.survey_w5, t.survey_w6, ID)


_ITEM = re.compile(r"^(w5|w6)_(selfest|depress|peer|parsup|accul|school)_\d+$")


def item_ranges(columns, wave: str) -> dict[str, tuple[int, int]]:
    spec = {i: (s.lo, s.hi) for s in (W5_SCALES if wave == "w5" else W6_SCALES) for i in s.items}
    for c in columns:
        m = _ITEM.match(c)
        if m and m.group(1) == wave:
            spec[c] = (1, 5) if m.group(2) == "school" else (1, 4)
    return spec


def item_range_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    w5, w6 = t.survey_w5, t.survey_w6
    return (dq.check_items(w5, "survey_w5", item_ranges(w5.columns, "w5"))
            .unionByName(dq.check_items(w6, "survey_w6", item_ranges(w6.columns, "w6"))))


def missing_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dq.missing_rates(t.survey_w5, "survey_w5").unionByName(dq.missing_rates(t.survey_w6, "survey_w6"))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dq.constant_columns(t.survey_w5, "survey_w5").unionByName(dq.constant_columns(t.survey_w6, "survey_w6"))


def _metric_rows(df: DataFrame, check: str, subject, metrics: list[str]) -> DataFrame:
    subj = F.lit(subject) if isinstance(subject, str) else subject
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(check).alias("check"), subj.alias("subject"), F.inline(rows))


def survey_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Id checks, overlap, range checks, missing rates, constant columns and
    the target distribution as (check, subject, metric, value) rows."""
    ids = wave_id_check(spark, root).withColumn("unique", F.col("unique").cast("int"))
    parts = [
        _metric_rows(ids, "id", F.col("wave"), ["rows", "distinct_ids", "null_ids", "unique"]),
        _metric_rows(wave_overlap(spark, root), "overlap", "w5_w6", ["n_a", "n_b", "matched", "rate_a", "rate_b"]),
        _metric_rows(item_range_check(spark, root).filter(~F.col("absent")), "range", F.col("column_name"),
                     ["out_of_range"]),
        _metric_rows(missing_rates(spark, root), "missing", F.col("column_name"), ["rate"]),
        _metric_rows(constant_columns(spark, root), "constant", F.col("column_name"), ["distinct"]),
        _metric_rows(stats.group_summary(frame(spark, root), [], "target"), "target", "target",
                     ["n", "mean", "sd", "min", "max"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def origin_mode_by_region(spark: SparkSession, root: str) -> DataFrame:
    rows = participants(Tables(spark, root).survey_w5)
    return stats.group_mode(rows, ["region"], "parent_origin").select("region", "n", "mode", "mode_label")


# ---------------------------------------------------------------- codebook

def _wave_columns(t: Tables) -> dict[str, list[str]]:
    return {"w5": t.survey_w5.columns, "w6": t.survey_w6.columns}


def codebook_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dq.codebook_table(t.codebook_rows, _wave_columns(t))


def _codebook_long(t: Tables, book: DataFrame) -> DataFrame:
    """(variable, value) rows of participants for every codebook variable
    present in its wave table (w6_ names in the later wave, others in the
    earlier one)."""
    cols = _wave_columns(t)
    out = None
    for wave, table in (("w5", t.survey_w5), ("w6", t.survey_w6)):
        names = [r["variable"] for r in book.select("variable").distinct().collect()
                 if r["variable"] in cols[wave] and (r["variable"].startswith("w6_") == (wave == "w6"))]
        if not names:
            continue
        long = participants(table).select(*[F.col(c).cast("long").alias(c) for c in names]).unpivot(
            [], names, "variable", "value")
        out = long if out is None else out.unionByName(long)
    return out


def codebook_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    book = dq.codebook_table(t.codebook_rows, _wave_columns(t))
    codes = book.select("variable", F.filter(F.transform("labels", lambda e: e["value"]), lambda v: v != -9).alias("codes"))
    long = _codebook_long(t, book).join(F.broadcast(codes), "variable")
    v = F.col("value")
    unl = F.when(v.isNotNull() & ~F.coalesce(F.array_contains("codes", v.cast("int")), F.lit(False)), v)
    return long.groupBy("variable").agg(
        F.count("*").alias("n"), F.count_if(v.isNull()).alias("nulls"), F.min(v).alias("min_obs"),
        F.max(v).alias("max_obs"), F.array_sort(F.collect_set(unl)).alias("unlabelled"))


def propose_scales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cols = _wave_columns(t)
    book = dq.codebook_table(t.codebook_rows, cols)
    wave = F.regexp_extract("variable", r"^(w5|w6)_", 1)
    b = book.withColumn("wave", wave).filter(F.col("wave") != "")
    present = F.when(F.col("wave") == "w5", F.col("in_w5")).otherwise(F.col("in_w6"))
    long = _codebook_long(t, book)
    answered = (long.filter(F.col("value").isNotNull() & (F.col("value") != -9)).select("variable").distinct()
                .withColumn("_ans", F.lit(True)))
    codes = F.filter(F.transform("labels", lambda e: e["value"]), lambda v: v != -9)
    j = b.join(F.broadcast(answered), "variable", "left").withColumns({
        "_present": present, "_codes": codes})
    return (j.groupBy("wave", F.col("level3").alias("construct"))
            .agg(F.array_sort(F.collect_list("variable")).alias("listed"),
                 F.array_sort(F.collect_list(F.when(F.col("_present"), F.col("variable")))).alias("present"),
                 F.array_sort(F.collect_list(F.when(F.col("_present") & F.col("_ans").isNotNull(),
                                                    F.col("variable")))).alias("answered"),
                 F.array_min(F.flatten(F.collect_list("_codes"))).alias("lo"),
                 F.array_max(F.flatten(F.collect_list("_codes"))).alias("hi"))
            .withColumn("status", F.lit("unverified")))


# ---------------------------------------------------------------- scores and reliability

def scale_scores(spark: SparkSession, root: str) -> DataFrame:
    rows = participants(Tables(spark, root).survey_w5)
    from ..operators.scales import answered as n_answered
    entries = F.array(*[F.struct(F.lit(s.name).alias("scale"), n_answered(s, rows.columns).alias("answered"),
                                 scale_score(s, rows.columns).alias("score"),
                                 F.lit(len(s.items)).alias("_k"))
                        for s in W5_SCALES])
    return (rows.select(ID, F.inline(entries))
            .select(ID, "scale", F.col("answered").cast("int").alias("answered"), "score",
                    (F.col("score") * F.col("_k")).alias("sum_score")))


def panel_attrition(scores: DataFrame, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per scale, mean scores of people who stayed in the panel and of those
    who left it, and their difference in pooled standard deviations.

    Who takes part in ``later`` stayed. People with several differing rows in
    ``earlier`` are left out."""
    unclear = earlier.distinct().groupBy(ID).count().filter("count > 1")
    stayed = later.filter(F.col("participated") == 1).select(ID).distinct().withColumn("stayed", F.lit(True))
    rows = scores.join(unclear, ID, "left_anti").join(stayed, ID, "left")
    groups = {"stayed": F.when(F.col("stayed"), F.col("score")), "left": F.when(F.col("stayed").isNull(), F.col("score"))}
    found = rows.groupBy("scale").agg(*[f(x).alias(f"{name}_{side}") for side, x in groups.items()
                                        for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))])
    n_stayed, n_left = F.col("n_stayed"), F.col("n_left")
    pooled = F.try_divide((n_stayed - 1) * F.col("var_stayed") + (n_left - 1) * F.col("var_left"), n_stayed + n_left - 2)
    d = F.when((n_stayed > 1) & (n_left > 1) & (pooled > 0), (F.col("mean_left") - F.col("mean_stayed")) / F.sqrt(pooled))
    return found.select("scale", "n_stayed", "n_left", "mean_stayed", "mean_left", d.alias("d"))


def attrition_bias(spark: SparkSession, root: str) -> DataFrame:
    """Whether young people who left the panel differ from those who stayed, by their earlier scale scores."""
    t = Tables(spark, root)
    return panel_attrition(scale_scores(spark, root), t.survey_w5, t.survey_w6)


def _both_waves(spark, root, fn) -> DataFrame:
    t = Tables(spark, root)
    a = fn(participants(t.survey_w5), W5_SCALES).select(F.lit("w5").alias("wave"), "*")
    b = fn(participants(t.survey_w6), W6_SCALES).select(F.lit("w6").alias("wave"), "*")
    return a.unionByName(b)


def cronbach_alpha_table(spark: SparkSession, root: str) -> DataFrame:
    return _both_waves(spark, root, cronbach_alpha).select("wave", "scale", F.col("k").cast("int").alias("k"),
                                                           "n", "alpha")


def item_total_correlation(spark: SparkSession, root: str) -> DataFrame:
    return _both_waves(spark, root, item_total).select("wave", "scale", "item", "n", "r")


def alpha_if_deleted_table(spark: SparkSession, root: str) -> DataFrame:
    return _both_waves(spark, root, alpha_if_deleted).select(
        "wave", "scale", "item", "n", "alpha_without", "alpha_full", "gain")


def result_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Alpha from the tables as stored against alpha recomputed after
    reversing row order and repartitioning; every key should match."""
    t = Tables(spark, root)
    a = cronbach_alpha_table(spark, root).select("wave", "scale", F.col("alpha").alias("alpha_a"))

    def shuffled(df: DataFrame) -> DataFrame:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return df.orderBy(F.col(ID).desc()).repartition(n + 3)

    b5 = cronbach_alpha(participants(shuffled(t.survey_w5)), W5_SCALES).select(F.lit("w5").alias("wave"), "*")
    b6 = cronbach_alpha(participants(shuffled(t.survey_w6)), W6_SCALES).select(F.lit("w6").alias("wave"), "*")
    b = b5.unionByName(b6).select("wave", "scale", F.col("alpha").alias("alpha_b"))
    return reconcile(a, b, ["wave", "scale"], "alpha_a", "alpha_b")


def reconcile(a: DataFrame, b: DataFrame, keys, left: str, right: str, tol: float = 1e-9) -> DataFrame:
    """Full outer join on ``keys``; ``match`` when the key is on both sides
    and the values are both null or within ``tol``."""
    j = a.withColumn("_in_a", F.lit(True)).join(b.withColumn("_in_b", F.lit(True)), list(keys), "full")
    both_null = F.col(left).isNull() & F.col(right).isNull()
    close = F.abs(F.col(left) - F.col(right)) < tol
    on_both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    return (j.withColumn("match", on_both & F.coalesce(both_null | close, F.lit(False)))
            .drop("_in_a", "_in_b"))


def reverse_item_audit(spark: SparkSession, root: str) -> DataFrame:
    """Items whose item-total correlation is negative without any reversal,
    and alpha and target correlation before and after reversing them."""
    t = Tables(spark, root)
    w5 = participants(t.survey_w5)
    r = item_total(w5, W5_SCALES, reverse=False).filter(F.col("r") < 0).collect()
    flagged = {s.name: sorted(x["item"] for x in r if x["scale"] == s.name) for s in W5_SCALES}
    before = cronbach_alpha(w5, W5_SCALES, reverse=False).select("scale", F.col("alpha").alias("alpha_before"))
    after = cronbach_alpha(w5, W5_SCALES, reverse=False, flip=flagged).select("scale", F.col("alpha").alias("alpha_after"))
    fr = frame(spark, root).select(ID, "target")
    plain = [Scale(s.name, s.items, s.lo, s.hi) for s in W5_SCALES]
    flipped = [Scale(s.name, s.items, s.lo, s.hi, reverse=tuple(flagged[s.name])) for s in W5_SCALES]
    # The frame has stopped on ids with differing rows, so any row of an id will do.
    means = t.survey_w5.select(
        ID, *[scale_score(s, w5.columns).alias(f"b_{s.name}") for s in plain],
        *[scale_score(s, w5.columns).alias(f"a_{s.name}") for s in flipped]).dropDuplicates([ID])
    each = F.array(*[F.struct(F.lit(s.name).alias("scale"), F.col(f"b_{s.name}").alias("before"),
                              F.col(f"a_{s.name}").alias("after")) for s in plain])
    corr = fr.join(means, ID).select("target", F.inline(each)).groupBy("scale").agg(
        guarded_corr("before", "target").alias("r_target_before"), guarded_corr("after", "target").alias("r_target_after"))
    rows = [F.struct(F.lit(s.name).alias("scale"),
                     F.array(*[F.lit(i) for i in flagged[s.name]]).cast("array<string>").alias("flagged")) for s in plain]
    return (with_all(rows, corr, ["scale"]).join(before, "scale").join(after, "scale")
            .select("scale", "flagged", "alpha_before", "alpha_after", "r_target_before", "r_target_after"))


# ---------------------------------------------------------------- descriptive statistics

def score_describe(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(frame(spark, root), [*SCORES, "target"]).select(
        "column_name", "n", "mean", "sd", "min", "q1", "median", "q3", "max", "skew")


def target_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(frame(spark, root), "target", bins=10)


def gender_contrast(spark: SparkSession, root: str) -> DataFrame:
    f = frame(spark, root).filter(F.col("gender").isNotNull())
    return stats.two_group_contrast(f, "gender", 1, 2, [*SCORES, "target"]).select(
        "measure", "n_1", "mean_1", "n_2", "mean_2", "diff")


def bootstrap_mean_interval(spark: SparkSession, root: str) -> DataFrame:
    return stats.bootstrap_mean(frame(spark, root), "target", replicates=500, seed=42)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    cols = [*SCORES, "w5_income", "target"]
    pairs = stats.correlation_pairs(frame(spark, root), cols)
    with_target = (F.col("col_a") == "target") | (F.col("col_b") == "target")
    ranked = (pairs.filter(with_target)
              .withColumn("abs_rank", F.rank().over(Window.orderBy(F.abs("r").desc_nulls_last())))
              .select("col_a", "col_b", "abs_rank"))
    return pairs.join(ranked, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", "n", "r", F.col("abs_rank").cast("int").alias("abs_rank"))


def quantile_bin_rates(spark: SparkSession, root: str) -> DataFrame:
    f = frame(spark, root).filter(F.col("accul").isNotNull())
    cut = f.agg(F.percentile("target", 0.75)).scalar()
    labelled = f.withColumn("label", (F.col("target") >= cut).cast("int"))
    return stats.quantile_bin_rates(labelled, "accul", "label", q=5)


def vif(spark: SparkSession, root: str) -> DataFrame:
    """1 / (1 - R^2) of each predictor on the others over complete rows,
    from the diagonal of the inverse correlation matrix (features x features
    numbers, the only thing that reaches the driver)."""
    cols = [*SCORES, "w5_income"]
    f = frame(spark, root).select(*[F.col(c).cast("double") for c in cols]).na.drop()
    aggs = [F.count("*").alias("n")]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j > i:
                aggs.append(guarded_corr(a, b).alias(f"c_{i}_{j}"))
    row = f.agg(*aggs).first()
    n = row["n"]
    k = len(cols)
    out = []
    if n >= 2:
        m = np.eye(k)
        for i in range(k):
            for j in range(i + 1, k):
                v = row[f"c_{i}_{j}"]
                m[i, j] = m[j, i] = np.nan if v is None else v
        try:
            inv = np.linalg.inv(m)
            diag = np.diag(inv)
        except np.linalg.LinAlgError:
            diag = np.full(k, np.inf)
        for c, d in zip(cols, diag):
            r2 = None if not np.isfinite(d) else float(1 - 1 / d)
            v = None if (r2 is None or abs(1 - r2) < 1e-12) else float(d)
            out.append((c, int(n), r2, v))
    return spark.createDataFrame(out, "feature string, n long, r2 double, vif double")
