"""Approximate reports against exact answers on the loan tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from creditlens.config import MODEL_NUMERIC
from creditlens.operators import reports, stats
from creditlens.plans.inputs import feature_rows
from tests.conftest import data_dir


def test_approx_distinct_customers_within_two_percent(spark):
    feats = feature_rows(spark, data_dir("sf0.01"))
    approx = {r.branch_id: (r.loans, r.customers) for r in reports.approx_distinct_customers_by_branch(feats).collect()}
    exact = {
        r.branch_id: (r.loans, r.customers)
        for r in feats.groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_distinct("customer_id").alias("customers"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for b, (loans, customers) in exact.items():
        assert approx[b][0] == loans
        assert abs(approx[b][1] - customers) <= 0.02 * customers
    assert approx["BR000"][1] == 0


def test_approx_medians_within_rank_bound(spark):
    feats = feature_rows(spark, data_dir("sf0.01"))
    got = {r.feature: r for r in stats.approx_numeric_medians(feats).collect()}
    pdf = feats.select(*MODEL_NUMERIC).toPandas()
    for c in MODEL_NUMERIC:
        vals = np.sort(pdf[c].dropna().to_numpy())
        if len(vals) == 0:
            assert c not in got
            continue
        m = len(vals)
        assert got[c].non_null == m
        ranks = np.nonzero(vals == got[c].median)[0] + 1
        assert np.min(np.abs(ranks - int(np.ceil(0.5 * m)))) <= 0.001 * m
