"""Loan master, status and borrower history, outlook, purposes and input strength, by hand and against DuckDB."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from creditlens.operators import borrowers, history, master, outlook, purposes, stats
from creditlens.plans import master_jobs as jobs
from creditlens.plans.backtest import backtest_default_model
from creditlens.plans.inputs import feature_rows
from creditlens.sources.tables import LOAN_BOOK_SCHEMA, STATUS_UPDATES_SCHEMA
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "loan_master": (jobs.build_loan_master_job, master.LOAN_MASTER_SQL),
    "status_history": (jobs.build_status_history_job, history.STATUS_HISTORY_SQL),
    "borrower_history": (jobs.build_borrower_history_job, borrowers.BORROWER_HISTORY_SQL),
    "early_warnings": (jobs.build_early_warning_table_job, outlook.EARLY_WARNINGS_SQL),
    "status_forecast": (jobs.forecast_portfolio_status_job, outlook.STATUS_FORECAST_SQL),
    "information_value": (jobs.feature_information_value_job, stats.INFORMATION_VALUE_SQL),
}


def _at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def updates(spark):
    rows = [
        (1, "A", "Current", _at(1), _at(1), None),
        (2, "A", "Current", _at(2), _at(9), None),
        (3, "A", "Late", _at(3), _at(3), None),
        (4, "A", "current", _at(3), _at(3), None),
        (5, "A", None, _at(4), _at(4), None),
        (6, "A", "Current", _at(5), _at(5), None),
        (6, "A", "Current", _at(5), _at(8), None),
        (7, "B", "Default", _at(1), _at(1), None),
    ]
    return spark.createDataFrame(rows[::-1], STATUS_UPDATES_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables).toPandas(), duck(tables).execute(sql).df())


def test_status_periods(updates):
    assert _rows(history.status_history(updates)) == [
        ("A", _at(1), _at(3), "Current", 0),
        ("A", _at(3), _at(5), "current", 0),
        ("A", _at(5), None, "Current", 0),
        ("B", _at(1), None, "Default", 1),
    ]


def test_status_at_any_time(spark, updates):
    asked = [("A", _at(1)), ("A", _at(2, 23)), ("A", _at(3)), ("A", _at(9)), ("B", None), (None, _at(1)), ("C", _at(1)), ("B", dt.datetime(2023, 1, 1))]
    asked = spark.createDataFrame(asked * 2, "loan_id string, day timestamp")
    found = history.with_status_at(asked, history.status_history(updates), "day")
    assert found.columns == ["loan_id", "day", "status_at", "status_since"]
    expected = [
        ("A", _at(1), "Current", _at(1)),
        ("A", _at(2, 23), "Current", _at(1)),
        ("A", _at(3), "current", _at(3)),
        ("A", _at(9), "Current", _at(5)),
        ("B", None, None, None),
        (None, _at(1), None, None),
        ("C", _at(1), None, None),
        ("B", dt.datetime(2023, 1, 1), None, None),
    ]
    assert _rows(found) == sorted(expected * 2, key=str)


def test_loan_master(spark, updates):
    blank = dict.fromkeys(LOAN_BOOK_SCHEMA.names)
    loan = lambda **values: tuple({**blank, **values}.values())
    nan = float("nan")
    rows = [
        loan(loan_id="A", loan_status="Paid", dti=9.0, loaded_at=_at(1)),
        loan(loan_id="A", loan_status="Paid", dti=1.0, loaded_at=_at(2)),
        loan(loan_id="A", loan_status="Paid", dti=1.0, loaded_at=_at(2)),
        loan(loan_id="A", loan_status="Paid", dti=nan, loaded_at=_at(2)),
        loan(loan_id="Z", loan_status="Charged Off", purpose="car", loaded_at=_at(2)),
        loan(loan_id="Z", loan_status="Charged Off", loaded_at=_at(2)),
        loan(loan_status="Paid", loaded_at=_at(2)),
    ]
    loans = spark.createDataFrame(rows, LOAN_BOOK_SCHEMA)
    found = master.loan_master(loans, updates)
    a, z = sorted(found.collect(), key=lambda r: r.loan_id)
    assert (a.loan_status, str(a.dti), a.status_time, a.default_flag, a.versions) == ("Current", "nan", _at(5), 0, 3)
    assert (z.loan_status, z.purpose, z.status_time, z.default_flag, z.versions) == ("Charged Off", "car", None, 1, 2)
    assert master.loans_without_id(loans).count() == 1
    assert [r.loan_id for r in master.updates_without_loan(updates, found).collect()] == ["B"]
    repeated = master.loan_master(loans.union(loans), updates.union(updates))
    assert str(_rows(repeated)) == str(_rows(found))


def test_borrower_history(spark):
    day = lambda n: dt.date(2024, 1, n)
    loans = [
        ("A", "c", day(1), 100.0),
        ("B", "c", day(5), 99999999.0),
        ("C", "c", day(5), 50.0),
        ("D", "c", day(9), None),
        ("E", None, day(3), 10.0),
        ("F", "c", None, 10.0),
        ("G", "d", day(9), 10.0),
    ]
    loans = spark.createDataFrame(loans, "loan_id string, customer_id string, issue_date date, current_loan_amount double")
    updates = [
        (1, "A", "Late", _at(4), _at(5), None),
        (2, "A", "Charged Off", _at(2), _at(20), None),
        (3, "C", "Default", _at(1), _at(2), None),
        (4, "F", "Default", _at(1), _at(2), None),
    ]
    found = borrowers.borrower_history(loans, spark.createDataFrame(updates, STATUS_UPDATES_SCHEMA))
    assert _rows(found.drop("customer_id", "issue_date")) == [
        ("A", 0, 0.0, 0, None),
        ("B", 1, 100.0, 0, 4),
        ("C", 1, 100.0, 0, 4),
        ("D", 3, 150.0, 2, 4),
        ("E", None, None, None, None),
        ("F", None, None, None, None),
        ("G", 0, 0.0, 0, None),
    ]


def test_early_warnings(spark):
    at = lambda year, month, day: dt.datetime(year, month, day)
    rows = [
        (1, "A", "Current", at(2023, 1, 5), at(2023, 1, 5), None),
        (2, "A", "Overdue", at(2023, 1, 3), at(2023, 2, 1), None),
        (2, "A", "Overdue", at(2023, 1, 3), at(2023, 2, 1), None),
        (3, "A", "Default", at(2023, 4, 30), at(2023, 5, 1), None),
        (4, "A", "Current", at(2023, 6, 1), at(2023, 6, 1), None),
        (5, "B", "Late", at(2024, 4, 1), at(2024, 4, 1), None),
        (6, "C", None, at(2024, 4, 1), at(2024, 4, 1), None),
    ]
    assert _rows(outlook.early_warnings(spark.createDataFrame(rows, STATUS_UPDATES_SCHEMA))) == [
        ("A", "2023-01", "Current", 1, 1, 0, 26, 1),
        ("A", "2023-02", "Current", 2, 2, 1, 27, 1),
        ("A", "2023-03", "Current", 2, 2, 1, 58, 1),
        ("A", "2023-04", "Current", 2, 1, 1, 88, 1),
    ]


def test_status_forecast(spark):
    rows = [
        (1, "A", "Current", dt.datetime(2024, 1, 5), _at(5), None),
        (2, "A", " late ", dt.datetime(2024, 3, 5), _at(5), None),
        (3, "B", "current", dt.datetime(2024, 2, 5), _at(5), None),
        (4, "B", None, dt.datetime(2024, 3, 5), _at(5), None),
    ]
    # Of three month ends in "current", one is followed by "late", which has no case of its own.
    found = outlook.status_forecast(spark.createDataFrame(rows, STATUS_UPDATES_SCHEMA), months=2)
    assert [(m, s, round(n, 9)) for m, s, n in _rows(found)] == [
        ("2024-03", "current", 1.0),
        ("2024-03", "late", 1.0),
        ("2024-04", "current", round(2 / 3, 9)),
        ("2024-04", "late", round(4 / 3, 9)),
        ("2024-05", "current", round(4 / 9, 9)),
        ("2024-05", "late", round(14 / 9, 9)),
    ]


def test_purposes(spark):
    counts = {"Débt Consolidation ": 2, "debt_consolidation": 3, "DEBT  CONSOLIDATION": 3, "Home Improvement": 1, "Home Improvements": 1, None: 2, "": 1, "--": 1}
    loans = spark.createDataFrame([(text,) for text, n in counts.items() for _ in range(n)], "purpose string")
    found = purposes.purpose_spellings(loans)
    merged = {r.purpose: r.merged_purpose for r in found.collect()}
    debt = dict.fromkeys(["Débt Consolidation ", "debt_consolidation", "DEBT  CONSOLIDATION"], "DEBT  CONSOLIDATION")
    assert merged == {**debt, "Home Improvement": "Home Improvement", "Home Improvements": "Home Improvements", None: None, "": "", "--": ""}
    assert {r.purpose: r.rows for r in found.collect()} == counts
    assert purposes.with_merged_purpose(loans, found).filter("merged_purpose = 'DEBT  CONSOLIDATION'").count() == 8


def test_cuts_are_exact(spark):
    draw = random.Random(1)
    columns = {"a": [draw.random() for _ in range(997)], "b": [float(draw.randint(0, 12)) for _ in range(997)], "c": [None] * 990 + [3.0, 1.0, 1.0, 2.0, 5.0, 8.0, 9.0]}
    rows = spark.createDataFrame(list(zip(*columns.values())), "a double, b double, c double").repartition(4)
    expected = {}
    for name, values in columns.items():
        values = sorted(v for v in values if v is not None)
        expected[name] = [values[k * len(values) // 10] for k in range(1, 10)]
    assert stats.exact_cuts(rows, ["a", "b", "c"]) == expected


def test_backtest(spark):
    rows = feature_rows(spark, data_dir("sf0.001")).filter("year(issue_date) in (2020, 2021) or issue_date is null")
    (row,) = backtest_default_model(rows).collect()
    defaults = rows.filter("year(issue_date) = 2021 and default_flag = 1").count()
    assert (row.test_year, row.train_rows) == (2021, rows.filter("year(issue_date) = 2020").count())
    assert (row.test_rows, row.test_defaults) == (rows.filter("year(issue_date) = 2021").count(), defaults)
    assert 0.5 < row.roc_auc <= 1
    alike = rows.withColumn("default_flag", rows.default_flag * 0)
    assert [r.roc_auc for r in backtest_default_model(alike).collect()] == [None]
    assert backtest_default_model(rows.filter("issue_date is null")).count() == 0
