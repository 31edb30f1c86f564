"""Model inputs, fit and metrics against small hand-checked cases and numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators import  model


def test_class_weights_small(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "default_flag int")
    got = {r.default_flag: r.weight for r in model.class_balance_weights(df).collect()}
    assert got[0] == pytest.approx(2 / 3) and got[1] == pytest.approx(2.0)


def _split_rows(n=997, copies=300):
    # Made-up loans; one record repeated many times to form a hot group of copies.
    rows = [(f"L{i}", f"C{i % 37}", "Charged Off" if i % 5 == 0 else "Current", float(i)) for i in range(n)]
    rows += [("LHOT", "CHOT", "Current", 1.0)] * copies
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_split_sizes_disjoint_and_stable(spark, partitions):
    schema = "loan_id string, customer_id string, loan_status string, current_loan_amount double"
    df = spark.createDataFrame(_split_rows(), schema).withColumn(
        "default_flag", F.when(F.col("loan_status") == "Charged Off", 1).otherwise(0)
    )
    split = model.stratified_split(df.repartition(partitions)).cache()
    n = df.count()
    sizes = {(r.split, r.default_flag): r.rows for r in model.split_summary(split).collect()}
    assert sum(sizes.values()) == n
    v = int(np.ceil(0.25 * n))
    assert sizes[("validation", 0)] + sizes[("validation", 1)] == v
    n1 = df.filter("default_flag = 1").count()
    assert abs(sizes[("validation", 1)] - v * n1 / n) < 1
    marks = split.groupBy(*df.columns, "split").count()
    again = model.stratified_split(df.repartition(3)).groupBy(*df.columns, "split").count()
    assert marks.exceptAll(again).count() == 0 and again.exceptAll(marks).count() == 0
    # Looking at more bits of the hash leaves fewer rows to rank and chooses the same ones.
    narrowed = model.stratified_split(df, ranked=0).groupBy(*df.columns, "split").count()
    assert marks.exceptAll(narrowed).count() == 0 and narrowed.exceptAll(marks).count() == 0


def test_split_tells_apart_rows_that_differ_in_the_place_of_a_null(spark):
    rows = [("a", None, 0)] * 50 + [(None, "a", 0)] * 50
    df = spark.createDataFrame(rows, "loan_id string, customer_id string, default_flag int")
    held_out = lambda n: {r[0] for r in model.stratified_split(df.repartition(n)).filter("split = 'validation'").select("loan_id").collect()}
    # A quarter of the rows comes from one of the two kinds, however the rows are dealt.
    assert held_out(1) == held_out(7) and len(held_out(3)) == 1


def test_split_of_a_narrow_table_with_hashes_chooses_the_same_rows(spark):
    df = spark.createDataFrame(_split_rows(), "loan_id string, customer_id string, loan_status string, current_loan_amount double")
    df = df.withColumn("default_flag", (F.col("loan_status") == "Charged Off").cast("int"))
    narrow = model.stratified_split(model.with_split_hashes(df).select("current_loan_amount", "default_flag", "_h1", "_h2"))
    assert narrow.columns == ["current_loan_amount", "default_flag", "split"]
    whole = model.stratified_split(df).select(*narrow.columns)
    assert narrow.exceptAll(whole).count() == 0 and whole.exceptAll(narrow).count() == 0


def _newton(x, y, w, c=1.0, iters=50):
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + pen @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_fit_matches_newton_and_scores(spark):
    rng = np.random.default_rng(11)
    n = 400
    a = rng.normal(size=n)
    b = rng.normal(size=n) * 3 + 1
    b[rng.random(n) < 0.1] = np.nan
    cat = rng.choice(["x", "y", None], size=n)
    logit = 0.8 * a - 0.3 * np.nan_to_num(b) + (cat == "x") * 0.7 - 1
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(float(a[i]), None if np.isnan(b[i]) else float(b[i]), cat[i], int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, k string, default_flag int")
    fitted = model.fit_default_model(df, numeric=["a", "b"], categorical=["k"])
    terms = dict(model.model_terms(fitted))
    assert list(terms) == ["intercept", "a", "b", "k=Unknown", "k=x", "k=y"]
    # The same objective solved by Newton's method in numpy.
    med = np.nanmedian(b)
    bf = np.where(np.isnan(b), med, b)
    za = (a - a.mean()) / a.std()
    zb = (bf - bf.mean()) / bf.std()
    lv = np.array(["Unknown" if c is None else c for c in cat])
    onehot = np.stack([(lv == "Unknown"), (lv == "x"), (lv == "y")], axis=1).astype(float)
    weights = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    beta = _newton(np.hstack([za[:, None], zb[:, None], onehot]), y, weights)
    got = np.array(list(terms.values()))
    assert np.allclose(got, beta, rtol=1e-4, atol=1e-6)
    # Scores are the sigmoid of the fitted terms; an unseen level encodes as zeros.
    probe = spark.createDataFrame([(0.5, None, "z", 0)], "a double, b double, k string, default_flag int")
    p = model.score(fitted, probe).first().default_probability
    z = beta[0] + beta[1] * (0.5 - a.mean()) / a.std() + beta[2] * (med - bf.mean()) / bf.std()
    assert p == pytest.approx(1 / (1 + np.exp(-z)), rel=1e-5)


def test_single_class_fails_clearly(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0)], "a double, default_flag int")
    with pytest.raises(ValueError, match="single class"):
        model.fit_default_model(df, numeric=["a"], categorical=[])


def test_category_levels_code_point_order(spark):
    df = spark.createDataFrame([("other",), ("Other",), (None,), ("Other",), ("Débt",)], "purpose string")
    got = [(r.level, r.position, r.rows) for r in model.category_levels(df, ["purpose"]).orderBy("position").collect()]
    assert got == [("Débt", 0, 1), ("Other", 1, 2), ("Unknown", 2, 1), ("other", 3, 1)]


def test_leak_free_preset_and_model_frame(spark):
    from creditlens.config import MODEL_CATEGORICAL_NO_LEAK
    from creditlens.plans.inputs import feature_rows
    from tests.conftest import data_dir

    feats = feature_rows(spark, data_dir("sf0.001"))
    frame = model.model_frame(feats)
    assert frame.columns[-1] == "label" and "risk_segment" in frame.columns
    assert model.model_frame(feats.drop("default_flag")).agg(F.max("label")).first()[0] == 0.0
    filled = model.impute_category(feats, ["purpose"])
    assert filled.filter(F.col("purpose").isNull()).count() == 0
    fitted = model.fit_default_model(feats, categorical=MODEL_CATEGORICAL_NO_LEAK, max_iter=200, tol=1e-8)
    names = [n for n, _ in model.model_terms(fitted)]
    assert not any(n.startswith("risk_segment") for n in names)
    probs = model.score(fitted, feats).agg(F.min("default_probability"), F.max("default_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def _nearly_separable(spark):
    # Made-up loans whose segment all but gives the label away.
    rng = np.random.default_rng(3)
    y = rng.random(3000) < 0.2
    segment = np.where(y, "High", rng.choice(["Low", "Medium", "High"], len(y), p=[0.6, 0.399, 0.001]))
    rows = [(float(a), s, int(b)) for a, s, b in zip(rng.normal(size=len(y)) + y, segment, y)]
    return spark.createDataFrame(rows, "a double, segment string, default_flag int")


def test_both_ways_to_fit_find_the_same_model(spark):
    df = _nearly_separable(spark)
    few, many = (dict(model.model_terms(model.fit_default_model(df, ["a"], ["segment"], newton_inputs=n))) for n in (1000, 0))
    assert list(few) == list(many) and list(few.values()) == pytest.approx(list(many.values()), rel=1e-2, abs=1e-2)


def test_rows_that_are_surely_on_one_side_are_not_computed_for_the_boundary(spark):
    df = spark.range(20000).selectExpr("cast(id as string) loan_id", "cast(id % 5 = 0 as int) default_flag")
    seen = spark.sparkContext.accumulator(0)

    def costly(text):
        seen.add(1)
        return text

    wide = df.withColumn("extra", F.udf(costly, "string")("loan_id"))
    model.stratified_split(wide)
    assert seen.value < 1000
