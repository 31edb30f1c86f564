"""Reports over a few made-up loans, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.operators import quality, refresh, reports
from creditlens.sources.tables import STATUS_UPDATES_SCHEMA

FEATURES = (
    "loan_id string, customer_id string, branch_id string, purpose string, loan_status string, current_loan_amount double, "
    "risk_segment string, default_flag int, issue_month string, credit_score double, dti double, repayment_rate double"
)


@pytest.fixture(scope="module")
def loans(spark):
    rows = [
        ("L1", "C1", "B1", "car", "Current", 100.0, "Low", 0, "2024-01", 800.0, 5.0, 0.9),
        ("L2", "C1", "B1", "car", "Charged Off", 300.0, "High", 1, "2024-01", 600.0, 5.0, 0.9),
        ("L3", "C2", "B2", None, "Current", None, "Medium", 0, "2024-02", 650.0, 5.0, 0.9),
        (None, "C3", "B2", "home", "charged off", 200.0, "High", 1, None, 500.0, None, None),
    ]
    return spark.createDataFrame(rows, FEATURES)


@pytest.fixture(scope="module")
def updates(spark):
    t = dt.datetime
    rows = [
        (1, "L1", "Charged Off", t(2024, 1, 5), t(2024, 1, 5), "servicing"),
        (1, "L1", "Charged Off", t(2024, 1, 5), t(2024, 3, 5), "servicing"),
        (2, "L1", " Fully Paid ", t(2024, 4, 2), t(2024, 4, 2), "servicing"),
        (3, "L2", "Current", t(2024, 2, 1), t(2024, 2, 1), "servicing"),
        (4, "L3", "Late", t(2024, 3, 1), t(2024, 3, 1), "servicing"),
        (5, "L9", "Default", t(2024, 3, 1), t(2024, 3, 1), "servicing"),
        (6, "L2", None, t(2024, 5, 9), t(2024, 5, 9), "manual"),
    ]
    return spark.createDataFrame(rows, STATUS_UPDATES_SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cure_rate(loans, updates):
    both = loans.unionByName(loans.filter("loan_id = 'L1'").withColumn("branch_id", F.lit("B2")))
    assert _rows(refresh.cure_rate_by_branch(updates, both)) == [
        ("B1", "2024-01", 1, 0, 0.0),
        ("B1", "2024-02", 1, 0, 0.0),
        ("B1", "2024-03", 1, 1, 1.0),
        ("B2", "2024-01", 1, 0, 0.0),
        ("B2", "2024-02", 1, 0, 0.0),
        ("B2", "2024-03", 2, 1, 0.5),
        ("B2", "2024-04", 1, 0, 0.0),
    ]


def test_refreshed_rates_and_segments(loans, updates):
    latest = refresh.latest_status(updates)
    assert _rows(refresh.refreshed_default_rates(loans, latest)) == [("B1", 2, 1, 0, 0.0), ("B2", 2, 1, 2, 1.0)]
    assert _rows(refresh.segment_migration(loans, latest)) == [
        ("High", "High", 1),
        ("High", "Medium", 1),
        ("Low", "Low", 1),
        ("Medium", "High", 1),
    ]


def test_kpi_cube(loans):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reports.kpi_cube(loans).collect()}
    assert found[(None, None, None, 7)] == (3, 50.0, 200.0)
    assert found[("car", None, None, 3)] == (2, 50.0, 200.0)
    assert found[(None, None, None, 3)] == (1, 0.0, None)
    assert found[(None, "B2", "High", 4)] == (0, 100.0, 200.0)
    assert len(found) == 4 + 4 + 4 + 3 + 3 + 2 + 3 + 1


def test_status_reports_keep_exact_statuses(loans):
    grid = _rows(reports.status_by_branch(loans))
    assert grid == [
        ("B1", "Charged Off", 1),
        ("B1", "Current", 1),
        ("B1", "charged off", 0),
        ("B2", "Charged Off", 0),
        ("B2", "Current", 1),
        ("B2", "charged off", 0),
    ]
    pivot = reports.loan_trend_by_status_pivot(loans)
    assert pivot.columns == ["issue_month", "Charged Off", "Current", "charged off"]
    assert _rows(pivot) == [(None, 0, 0, 1), ("2024-01", 1, 1, 0), ("2024-02", 0, 1, 0)]


def test_duplicate_ids_count_versions(loans):
    changed = loans.filter("loan_id = 'L3'").withColumns({"purpose": F.lit("car"), "loan_status": F.lit(None).cast("string")})
    moved = loans.filter("loan_id = 'L3'").withColumns({"purpose": F.col("loan_status"), "loan_status": F.col("purpose")})
    rows = loans.union(loans.filter("loan_id = 'L1'")).union(changed).union(moved)
    assert sorted(_rows(quality.duplicate_loan_ids(rows))) == [("L1", 2, 1), ("L3", 3, 3)]
