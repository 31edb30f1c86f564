"""Holdout CSV feed parsing on made-up lines with every oddity the feed allows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from creditlens.plans import stages
from creditlens.sources.tables import HOLDOUT_FEED_SCHEMA
from tests.conftest import data_dir

HEADER = '" LOAN ID",Customer ID,Annual  Income ($),PURPOSE,Issue-Date,Term,credit score'
# Made-up feed lines for the test.
LINES = [
    (1, HEADER),
    (2, 'L1,C1,50000,"Buy a Car, used",2024-01-09,36 months,700'),
    (3, 'L2,C2,NA,"Home ""DIY"" Improvements",2023-02-30,Short Term,#N/A'),
    (4, ""),
    (5, ",,,,,,"),
    (6, "L3,C3,123.0,other,2022-05-01"),
    (7, 'L4,C4,1,"never closed,2022-05-01,36,650'),
    (8, ',C5,None,<NA>,,60 Months ,n/a'),
    (9, "   "),
]


def _feed(spark, lines=LINES, name="loan_feed_a.csv"):
    return spark.createDataFrame([(name, n, t) for n, t in lines], HOLDOUT_FEED_SCHEMA)


def test_holdout_drift_against_pandas(spark):
    from creditlens.config import NUMERIC_INPUTS
    from creditlens.plans import model_jobs
    from creditlens.plans.inputs import clean_loan_rows

    tables = data_dir("sf0.001")
    got = {r.feature: r for r in model_jobs.holdout_vs_book_drift_job(spark, tables).collect()}
    book = clean_loan_rows(spark, tables).select(*NUMERIC_INPUTS).toPandas()
    hold = stages.ingest_holdout(spark, tables, tempfile.mkdtemp(prefix="run-", dir="/tmp")).select(*NUMERIC_INPUTS).toPandas()
    assert sorted(got) == sorted(NUMERIC_INPUTS)
    for c in NUMERIC_INPUTS:
        r = got[c]
        assert r.book_rows == len(book) and r.holdout_rows == len(hold)
        assert r.book_null_rate == pytest.approx(book[c].isna().mean())
        assert r.holdout_null_rate == pytest.approx(hold[c].isna().mean())
        if hold[c].notna().any() and book[c].notna().any():
            assert r.mean_shift == pytest.approx(hold[c].mean() - book[c].mean())
