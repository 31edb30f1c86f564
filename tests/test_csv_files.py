"""Reading loan CSV files with messy headers, quotes and missing-value tokens."""

from __future__ import annotations

import gzip
import os
import random
import tempfile

import pytest

from creditlens.operators import cleaning
from creditlens.sources.sinks import write_table

# Made-up loan rows for the test, with spaced headers and dirty values.
CSV = """Loan ID, Customer ID ,Current Loan Amount,Term,Credit Score,Purpose,Issue-Date,Monthly Debt
L1,C1,7200,36 months,700,"car, used",2021-01-15,100
L2,C2,NA,60 months,#N/A,"the ""best"" car",2021-01-31,200

,,,,,,,
L4,C4,1.#QNAN,Short Term,abc,\\N,2021-02-30,10
"""


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalize_columns(df)


def test_fill_issue_date_is_seeded_and_keeps_real_dates(spark):
    df = spark.createDataFrame([("L1",), ("L2",), ("L1",)], "loan_id string")
    a = [r.issue_date for r in cleaning.fill_issue_date(df, ["loan_id"]).collect()]
    b = [r.issue_date for r in cleaning.fill_issue_date(df.repartition(3), ["loan_id"]).orderBy("loan_id").collect()]
    assert a[0] == a[2] and sorted(a) == sorted(b)
    assert all(str(d) >= "2021-01-01" and str(d) <= "2021-12-31" for d in a)
    dated = spark.createDataFrame([("L1", None)], "loan_id string, issue_date date")
    assert cleaning.fill_issue_date(dated, ["loan_id"]).first().issue_date is None


def test_select_by_type(spark):
    df = spark.createDataFrame([(1.0, "a", 2)], "x double, s string, n int")
    assert cleaning.select_by_type(df, "numeric").columns == ["x", "n"]
    assert cleaning.select_by_type(df, "categorical").columns == ["s"]


def test_csv_reports_keep_every_value(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(" x ", 1.5), ('line\nbreak, "quoted"', None), (None, 2.0), ("", 3.0)]
    texts = write_table(spark.createDataFrame(rows, "k string, v double"), folder + "/texts", fmt="csv", single_file=True)
    assert sorted(map(tuple, texts.collect()), key=repr) == sorted(rows, key=repr)
    # Null is an empty field and empty text a pair of quotes.
    assert {",2.0", '"",3.0'} <= {r.value for r in spark.read.text(folder + "/texts").collect()}
    single = write_table(spark.createDataFrame([(None,)], "v double"), folder + "/single", fmt="csv")
    assert single.collect() == [(None,)]
