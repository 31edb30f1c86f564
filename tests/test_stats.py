"""Distribution operators against numpy on made-up values, including hot values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators import stats


def _frame(spark, rng, groups=3, n=2000):
    rows = []
    for g in range(groups):
        vals = rng.integers(0, 300, size=n).astype(float)
        vals[: n // 3] = 42.0  # a hot value holding a third of the group
        rows += [(f"g{g}", float(v)) for v in vals]
    rows += [("g0", None), ("empty", None)]
    return spark.createDataFrame(rows, "g string, v double"), rows


@pytest.mark.parametrize("accuracy", [stats.SKETCH_ACCURACY, 40])
def test_exact_quantiles_match_numpy(spark, monkeypatch, accuracy):
    monkeypatch.setattr(stats, "SKETCH_ACCURACY", accuracy)
    rng = np.random.default_rng(7)
    df, rows = _frame(spark, rng)
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = stats.exact_quantiles(df, ["g"], "v", probs).collect()
    got = {r["g"]: r for r in got}
    assert "empty" not in got
    for g in ("g0", "g1", "g2"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["values"] == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, p))


def test_histogram_bins_and_edges(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (100.0,), (None,)], "current_loan_amount double")
    got = stats.loan_amount_histogram(df, bins=2).collect()
    assert [(r.bin, r.lower, r.upper, r.loans) for r in got] == [(1, 0.0, 50.0, 1), (2, 50.0, 100.0, 2)]
    const = spark.createDataFrame([(5.0,), (5.0,)], "current_loan_amount double")
    got = stats.loan_amount_histogram(const, bins=2).collect()
    assert [(r.lower, r.upper, r.loans) for r in got] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]
    empty = spark.createDataFrame([(None,)], "current_loan_amount double")
    assert stats.loan_amount_histogram(empty).count() == 0


def test_correlation_small_cases(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 6.0, 7.0), (None, 100.0, 7.0)], "x double, y double, c double"
    )
    got = {(r.col_x, r.col_y): r.corr for r in stats.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert len(got) == 9
    assert got[("x", "y")] == pytest.approx(1.0) and got[("y", "x")] == pytest.approx(1.0)
    assert got[("x", "x")] == 1.0
    assert got[("x", "c")] is None and got[("c", "c")] is None


def test_imputation_constants_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "a double")
    (k,) = stats.imputation_constants(df, ["a"])
    filled = np.array([1, 2, 3, 10, 2.5])
    assert k["median"] == 2.5 and k["non_null"] == 4
    assert k["mean"] == pytest.approx(filled.mean()) and k["scale"] == pytest.approx(filled.std())
    const = spark.createDataFrame([(3.0,), (None,)], "a double")
    assert stats.imputation_constants(const, ["a"])[0]["scale"] == 1.0
    assert stats.imputation_constants(spark.createDataFrame([(None,)], "a double"), ["a"]) == []


def test_exact_medians_of_few_and_many_distinct_values(spark):
    n = 20_000
    columns = {
        "constant": np.zeros(n),
        "mostly_zero": np.where(np.arange(n) % 10 == 0, 1.0, 0.0),
        "halves": np.where(np.arange(n) < n // 2, 1.0, 2.0),
        "many": np.random.default_rng(5).permutation(n) / 7,
    }
    rows = [tuple(map(float, row)) for row in zip(*columns.values())]
    df = spark.createDataFrame([*rows, (None, 0.0, None, None)], ", ".join(f"{c} double" for c in columns))
    got = stats.exact_medians(df, list(columns))
    assert got == {c: (n + (c == "mostly_zero"), float(np.median(v))) for c, v in columns.items()}


def test_approx_quantiles_within_rank_bound(spark):
    rng = np.random.default_rng(3)
    rows = [("p1" if i % 3 else "p2", float(v)) for i, v in enumerate(rng.normal(1e4, 3e3, 5000).round(2))]
    rows += [("tiny", 5.0), ("tiny", 9.0), ("tiny", 7.0)]
    df = spark.createDataFrame(rows, "purpose string, current_loan_amount double")
    got = stats.approx_amount_quantiles_by_purpose(df).collect()
    for r in got:
        vals = np.sort([v for k, v in rows if k == r.purpose])
        m = len(vals)
        assert r["values"] == m
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            ranks = np.nonzero(vals == r[name])[0] + 1
            target = int(np.ceil(p * m))
            assert np.min(np.abs(ranks - target)) <= 0.01 * m
        assert r.p25 <= r.p50 <= r.p75 <= r.p95


def test_correlation_across_partitions_matches_pandas(spark):
    import pandas as pd

    rng = np.random.default_rng(5)
    n = 3000
    a = rng.normal(size=n) + 1e9  # large offset: sums of squares would lose precision
    b = (a - 1e9) * 0.5 + rng.normal(size=n) * 0.1
    c = rng.normal(size=n)
    for col in (a, b, c):
        col[rng.random(n) < 0.2] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c})
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in pdf.itertuples(index=False)], "a double, b double, c double")
    got = {(r.col_x, r.col_y): r.corr for r in stats.correlation_matrix(df.repartition(5), ["a", "b", "c"]).collect()}
    want = pdf.corr()
    for x in "abc":
        for y in "abc":
            assert got[(x, y)] == pytest.approx(want.loc[x, y], abs=1e-7)
