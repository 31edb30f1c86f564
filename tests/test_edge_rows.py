"""Eight made-up edge rows with hand-checked features, and absent columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.functions import is_approved, is_rejected
from creditlens.operators import cleaning, features, reports

SCHEMA = (
    "row_key int, loan_id string, customer_id string, loan_status string, current_loan_amount double, "
    "term string, credit_score double, years_in_current_job string, purpose string, monthly_debt double, "
    "dti double, issue_date date"
)


def _d(text):
    return dt.date.fromisoformat(text) if text else None


# Made-up loans that sit on every threshold of the rules.
ROWS = [
    (1, "L1", "C1", "Fully Paid", 7200.0, "36 months", 700.0, "10+ years", "car", 100.0, 40.0, _d("2021-01-15")),
    (2, "L2", "C1", "Charged Off", 6000.0, "60 months", 750.0, "< 1 year", "car", 200.0, 10.0, _d("2021-01-31")),
    (3, "L3", "C2", "Overdue", 99999999.0, "36 months", 580.0, "n/a", "home", 50.0, None, _d("2021-02-01")),
    (4, "L4", "C3", "Current", 0.0, "36 months", 579.0, "1.5 years", "home", 10.0, 20.0, _d("2021-02-10")),
    (5, None, "C5", "Late", 1000.0, "Short Term", None, "3 years", "car", 10.0, 5.0, _d("2021-02-11")),
    (6, "L6", None, None, 4000.0, "12 months", None, None, None, 100.0, None, None),
    (7, "L7", "C4", "Written Off", 2000.0, "Long Term", 720.0, "1 year", "home", 30.0, 41.0, _d("2021-03-01")),
    (8, None, None, None, None, None, None, None, None, None, None, None),
]

# row_key: years_num, branch, lat, lon, term_months, payment, rate, flag, segment, month
EXPECTED = {
    1: (10.0, "BR009", 19.3, 73.1, 36.0, 3600.0, 0.5, 0, "Low", "2021-01"),
    2: (0.5, "BR009", 19.3, 73.1, 60.0, 12000.0, 2.0, 1, "High", "2021-01"),
    3: (None, "BR002", 19.2, 73.0, 36.0, 1800.0, None, 0, "Medium", "2021-02"),
    4: (15.0, "BR001", 19.1, 72.9, 36.0, 360.0, None, 0, "High", "2021-02"),
    5: (3.0, "BR009", 19.3, 73.1, None, None, None, 1, "High", "2021-02"),
    6: (None, "BR000", 19.0, 72.8, 12.0, 1200.0, 0.3, 0, "Medium", None),
    7: (1.0, "BR015", 19.4, 73.2, None, None, None, 0, "High", "2021-03"),
    8: (None, "BR000", 19.0, 72.8, None, None, None, 0, "Low", None),
}

COLS = [
    "years_in_current_job_num",
    "branch_id",
    "branch_lat",
    "branch_lon",
    "term_months",
    "estimated_total_payment",
    "repayment_rate",
    "default_flag",
    "risk_segment",
    "issue_month",
]


@pytest.fixture(scope="module")
def feats(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    return features.loan_features(cleaning.clean_loans(raw)).cache()


def test_edge_row_features(feats):
    got = {r.row_key: tuple(r[c] for c in COLS) for r in feats.collect()}
    for key, want in EXPECTED.items():
        for name, g, w in zip(COLS, got[key], want):
            if isinstance(w, float):
                assert g == pytest.approx(w), (key, name)
            else:
                assert g == w, (key, name)


def test_edge_row_reports(feats):
    assert [r.loan_id for r in reports.customers_with_overdue(feats).collect()] == ["L3"]
    high = sorted(r.customer_id or "-" for r in reports.high_risk_customers(feats).collect())
    assert high == sorted(["C1", "C3", "C5", "C4"])
    totals = {r.branch_id: r.total_disbursed for r in reports.total_loans_by_branch(feats).collect()}
    assert totals == {"BR000": 4000.0, "BR001": 0.0, "BR002": 0.0, "BR009": 14200.0, "BR015": 2000.0}
    seg = {r.risk_segment: (r["count"], r.defaults, r.default_rate) for r in reports.risk_segment_summary(feats).collect()}
    assert seg["High"][:2] == (3, 2) and seg["High"][2] == pytest.approx(2 / 3)
    bi = {r.risk_segment: (r["count"], r.default_rate) for r in reports.bi_risk_summary(feats).collect()}
    assert bi["High"] == (3, 0.5)
    purpose = {r.purpose: (r.total_loans, r.avg_amount, r.default_rate) for r in reports.bi_purpose_summary(feats).collect()}
    assert purpose["car"][0] == 2 and purpose["car"][1] == pytest.approx(4733.3333, rel=1e-6)
    assert purpose["home"] == (3, 1000.0, 0.0)
    pivot = {(r.branch_id, r.loan_status): r.loans for r in reports.status_by_branch(feats).collect()}
    assert pivot[("BR009", "Late")] == 0 and ("BR000", "Late") in pivot
    trend = {(r.issue_month, r.loan_status): r.loans for r in reports.loan_trend_by_status(feats).collect()}
    assert trend[("2021-02", "Late")] == 1


def test_absent_columns(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    no_status = features.loan_features(cleaning.clean_loans(raw.drop("loan_status")))
    assert no_status.agg(F.max("default_flag")).first()[0] == 0
    assert reports.customers_with_overdue(no_status).count() == 0
    no_rules = features.loan_features(cleaning.clean_loans(raw.drop("credit_score", "dti")))
    got = reports.high_risk_customers(no_rules).collect()
    assert {(r.credit_score, r.dti) for r in got} == {(9999.0, -1.0)}
    assert sorted(r.default_flag for r in got) == [1, 1]
    no_term = features.loan_features(cleaning.clean_loans(raw.drop("term")))
    assert "term_months" not in no_term.columns and "repayment_rate" not in no_term.columns
    assert no_term.filter(F.col("risk_segment").isNull()).count() == 0


def test_approval_flags(spark):
    df = spark.createDataFrame([("Rejected",), (" REJECTED ",), ("Current",), (None,)], "s string")
    got = [(r[0], r[1]) for r in df.select(is_approved("s"), is_rejected("s")).collect()]
    assert got == [(False, True), (False, True), (True, False), (False, False)]
