"""Data-quality profile laws on the odd tables and its required columns."""

from __future__ import annotations

import pytest

from creditlens.operators import quality
from creditlens.sources.tables import read_loan_book
from tests.conftest import data_dir


def test_profile_laws(spark):
    raw = read_loan_book(spark, data_dir("odd"))
    rows = quality.loan_book_quality_profile(raw).collect()
    assert len(rows) == 22 and {r.column_name for r in rows} == set(raw.columns)
    for r in rows:
        assert r.nulls + r.nans + r.placeholders <= r.rows == raw.count()
    by_name = {r.column_name: r for r in rows}
    assert by_name["loaded_at"].nulls == 0
    assert by_name["loan_id"].nans == 0 and by_name["loan_id"].placeholders == 0


def test_profile_requires_ids(spark):
    raw = read_loan_book(spark, data_dir("sf0.001")).drop("customer_id")
    with pytest.raises(ValueError, match="customer_id"):
        quality.loan_book_quality_profile(raw)


def test_copies_sum_to_rows(spark):
    raw = read_loan_book(spark, data_dir("odd"))
    total = quality.distinct_loan_rows(raw).agg({"copies": "sum"}).first()[0]
    assert total == raw.count()


def test_branch_exposure_shares_sum_per_branch(spark):
    from pyspark.sql import functions as F

    from creditlens.operators import customers
    from creditlens.plans.inputs import feature_rows

    feats = feature_rows(spark, data_dir("odd"))
    shares = customers.customer_branch_exposure(feats).groupBy("branch_id").agg(F.sum("branch_share").alias("s"))
    named = feats.filter("customer_id IS NOT NULL").groupBy("branch_id").agg(F.sum("current_loan_amount").alias("named"))
    total = feats.groupBy("branch_id").agg(F.sum("current_loan_amount").alias("total"))
    for r in shares.join(named, "branch_id").join(total, "branch_id").collect():
        assert r.s == pytest.approx(r.named / r.total)
