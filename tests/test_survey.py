import pytest
from pyspark.sql import functions as F

from keelson.operators import relational as rel
from keelson.operators.scales import Scale, alpha_if_deleted, cronbach_alpha, item_total, scale_score
from keelson.plans import survey


def test_scale_scores_examples(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (2, None), (-9, 2)], "a long, b long")
    mean = Scale("s", ("a", "b"), 1, 4)
    rev = Scale("s", ("a", "b"), 1, 4, reverse=("b",))
    total = Scale("s", ("a", "b"), 1, 4, method="sum")
    two = Scale("s", ("a", "b"), 1, 4, min_valid=2)
    rows = df.select(scale_score(mean, df.columns).alias("m"), scale_score(rev, df.columns).alias("r"),
                     scale_score(total, df.columns).alias("t"), scale_score(two, df.columns).alias("w")).collect()
    assert [r.m for r in rows] == [2.0, 1.0, 2.0, 2.0]
    assert rows[1].r == 2.5
    assert rows[2].t == 4.0
    assert [r.w for r in rows] == [2.0, 1.0, None, None]


def test_reversing_without_range_raises():
    with pytest.raises(ValueError):
        Scale("s", ("a",), reverse=("a",))


def test_key_overlap(spark):
    a = spark.range(1, 201).withColumnRenamed("id", "pid")
    b = spark.range(1, 171).withColumnRenamed("id", "pid")
    r = rel.key_overlap(a, b, "pid").collect()[0]
    assert (r.n_a, r.n_b, r.matched, r.rate_a) == (200, 170, 170, 0.85)


def test_alpha_matches_formula(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    base = rng.normal(size=300)
    rows = [tuple(int(np.clip(round(2.5 + b + rng.normal(scale=0.6)), 1, 4)) for _ in range(3)) for b in base]
    df = spark.createDataFrame(rows, "x1 long, x2 long, x3 long")
    a = cronbach_alpha(df, [Scale("s", ("x1", "x2", "x3"), 1, 4)]).collect()[0].alpha
    m = np.array(rows, dtype=float)
    k = 3
    expect = k / (k - 1) * (1 - m.var(axis=0, ddof=1).sum() / m.sum(axis=1).var(ddof=1))
    assert a == pytest.approx(expect)


# Made-up answers: nulls, missing codes, a value out of range, a row that comes twice and an item that never varies.
ANSWERS = [(1, 2, 4, 2), (2, 2, 3, 2), (4, 3, 1, 2), (4, 3, 1, 2), (3, 4, 2, 2), (9, 1, 4, 2), (2, -9, 3, 2), (None, 1, 2, 2), (1, 4, None, 2), (None, None, -9, 2), (3, 3, 2, None)]
ANSWER_SCALES = [Scale("s", ("a", "b", "c"), 1, 4, reverse=("c",)), Scale("flat", ("a", "d"), 1, 4), Scale("one", ("b",), 1, 4)]


def _complete_answers(scale, names):
    """Complete rows of ANSWERS on the named items, reversed as the scale says."""
    import numpy as np
    rows = [[None if r["abcd".index(i)] in (None, -9) else r["abcd".index(i)] for i in names] for r in ANSWERS]
    return np.array([[5 - v if i in scale.reverse else v for i, v in zip(names, r)] for r in rows if None not in r], dtype=float)


def test_item_total_correlation_of_complete_rows(spark):
    import numpy as np
    df = spark.createDataFrame(ANSWERS, "a long, b long, c long, d long")
    found = [tuple(r) for r in item_total(df, ANSWER_SCALES).collect()]
    m = _complete_answers(ANSWER_SCALES[0], "abc")
    expect = [("s", i, len(m), pytest.approx(np.corrcoef(m[:, j], np.delete(m, j, 1).mean(axis=1))[0, 1])) for j, i in enumerate("abc")]
    assert found == [*expect, ("flat", "a", 8, None), ("flat", "d", 8, None)]


def test_item_total_without_rows_keeps_every_item(spark):
    df = spark.createDataFrame([], "a long, b long, c long, d long")
    assert [tuple(r) for r in item_total(df, ANSWER_SCALES).collect()] == [
        ("s", "a", 0, None), ("s", "b", 0, None), ("s", "c", 0, None), ("flat", "a", 0, None), ("flat", "d", 0, None)]


def _aggregates(df, function):
    """How often the plan works out an aggregate function."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(f"{function}(")


def _expected_alpha(scale, names):
    m, k = _complete_answers(scale, names), len(names)
    return float(k / (k - 1) * (1 - m.var(axis=0, ddof=1).sum() / m.sum(axis=1).var(ddof=1)))


def test_alpha_of_complete_rows(spark):
    df = spark.createDataFrame(ANSWERS, "a long, b long, c long, d long")

    def expected(scale):
        return pytest.approx(_expected_alpha(scale, scale.items))

    s, flat, _ = ANSWER_SCALES
    assert [tuple(r) for r in cronbach_alpha(df, ANSWER_SCALES).collect()] == [("s", 3, 7, expected(s)), ("flat", 2, 8, expected(flat)), ("one", 1, 9, None)]
    flipped = cronbach_alpha(df, ANSWER_SCALES, reverse=False, flip={"s": ["a"]}).collect()[0]
    assert flipped.alpha == expected(Scale("s", ("a", "b", "c"), 1, 4, reverse=("a",)))
    assert [tuple(r) for r in cronbach_alpha(df.limit(0), ANSWER_SCALES).collect()] == [("s", 3, 0, None), ("flat", 2, 0, None), ("one", 1, 0, None)]


def test_alpha_aggregates_once_for_all_scales(spark):
    df = spark.createDataFrame(ANSWERS, "a long, b long, c long, d long")
    assert _aggregates(cronbach_alpha(df, ANSWER_SCALES), "var_samp") == 4  # the widest scale's three items and their sum


def test_alpha_without_an_item_chooses_complete_rows_again(spark):
    df = spark.createDataFrame(ANSWERS, "a long, b long, c long, d long")
    scales = [*ANSWER_SCALES, Scale("all", ("a", "b", "c", "d"), 1, 4)]
    expect = []
    for s in (scales[0], scales[3]):
        full = _expected_alpha(s, s.items)
        for i in s.items:
            rest = [x for x in s.items if x != i]
            without = _expected_alpha(s, rest)
            expect.append((s.name, i, len(_complete_answers(s, rest)), pytest.approx(without), pytest.approx(full), pytest.approx(without - full)))
    assert sorted(map(tuple, alpha_if_deleted(df, scales).collect())) == sorted(expect, key=lambda r: r[:2])
    assert sorted(map(tuple, alpha_if_deleted(df.limit(0), ANSWER_SCALES).collect())) == [("s", i, 0, None, None, None) for i in "abc"]


def test_alpha_without_items_aggregates_once_for_all_subsets(spark):
    df = spark.createDataFrame(ANSWERS, "a long, b long, c long, d long")
    assert _aggregates(alpha_if_deleted(df, ANSWER_SCALES), "var_samp") == 4  # three items and their sum


def test_reversed_items_and_the_target(spark, data_dir):
    audit = survey.reverse_item_audit(spark, data_dir)
    assert _aggregates(audit, "regr_sxy") == 2  # before and after reversing, for all scales at once
    found = {r.scale: r for r in audit.collect()}
    assert list(found) == [s.name for s in survey.W5_SCALES]
    f = survey.frame(spark, data_dir)
    for s in survey.W5_SCALES:
        r, scored = found[s.name], f.filter(F.col(s.name).isNotNull())
        if not s.reverse:
            assert r.r_target_before == pytest.approx(scored.corr(s.name, "target"))
        if not r.flagged:
            assert (r.alpha_after, r.r_target_after) == pytest.approx((r.alpha_before, r.r_target_before))


def test_item_total_has_one_correlation_for_all_items(spark):
    df = spark.createDataFrame(ANSWERS, "a long, b long, c long, d long")
    assert _aggregates(item_total(df, ANSWER_SCALES), "regr_sxy") == 1


def test_modeling_frame_one_row_per_person(spark, data_dir):
    f = survey.survey_modeling_frame(spark, data_dir)
    assert f.count() == f.select("pid").distinct().count() > 0
    assert f.filter(F.col("target").isNull()).count() == 0


def test_modeling_frame_rejects_repeated_ids(spark):
    w5 = spark.createDataFrame([(1, 1, 1, 2), (1, 1, 1, 3)], "pid long, hid long, participated long, gender long")
    w6 = spark.createDataFrame([(1, 1, 1)], "pid long, hid long, participated long")
    with pytest.raises(ValueError):
        survey.modeling_frame(w5, w6).collect()


def test_leavers_against_stayers(spark):
    from keelson.plans.survey import panel_attrition

    earlier = spark.createDataFrame([(i, 1, 0) for i in range(1, 7)] + [(1, 1, 0), (7, 1, 0), (7, 1, 9)], "pid long, participated int, x int")
    later = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (9, 1), (7, 1)], "pid long, participated int")
    scores = spark.createDataFrame([(1, "s", 1.0), (2, "s", 3.0), (3, "s", 4.0), (4, "s", 6.0), (5, "s", None), (7, "s", 99.0), (1, "t", 2.0), (4, "t", 2.0)],
                                   "pid long, scale string, score double")
    found = {r.scale: tuple(r)[1:] for r in panel_attrition(scores, earlier, later).collect()}
    assert found["s"][:4] == (2, 2, 2.0, 5.0) and abs(found["s"][4] - 3 / 2 ** 0.5) < 1e-12
    assert found["t"] == (1, 1, 2.0, 2.0, None)
