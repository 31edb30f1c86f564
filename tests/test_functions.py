"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlens.functions import (
    branch_id,
    default_flag,
    normalize_name,
    normalize_name_column,
    tenure_years,
    term_months,
)


def py_branch(customer_id, n=15):
    if customer_id is None:
        return "BR000"
    h = int(hashlib.sha256(customer_id.encode("utf-8")).hexdigest(), 16)
    return f"BR{h % n + 1:03d}"


def test_branch_small_cases(spark):
    ids = ["123", "123.0", "é", "Customer#000000000", None, " 123", "123 "]
    df = spark.createDataFrame([(i,) for i in ids], "c string")
    got = [r[0] for r in df.select(branch_id("c")).collect()]
    assert got == [py_branch(i) for i in ids]
    assert got[:5] == ["BR015", "BR002", "BR004", "BR008", "BR000"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30), st.sampled_from([1, 7, 15, 1000, 2**20 + 7]))
def test_branch_matches_hashlib(spark, texts, n):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(branch_id("c", n)).collect()]
    assert got == [f"BR{int(hashlib.sha256(t.encode()).hexdigest(), 16) % n + 1:03d}" for t in texts]


def test_tenure_and_term(spark):
    rows = [
        ("10+ years", 10.0),
        ("< 1 year", 0.5),
        ("<1 yr", 0.5),
        ("2-3 years", 23.0),
        ("1.5 years", 15.0),
        (" N/A ", None),
        ("none", None),
        ("na", None),
        ("years", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    assert [r[0] for r in df.select(tenure_years("t")).collect()] == [e for _, e in rows]
    terms = [("36 months", 36.0), (" 60 Months ", 60.0), ("36", 36.0), ("Short Term", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in terms], "t string")
    assert [r[0] for r in df.select(term_months("t")).collect()] == [e for _, e in terms]


def test_default_flag_keywords(spark):
    cases = {
        "In Collection": 1,
        "BAD debt": 1,
        "written_off": 1,
        "Escalated": 1,
        "No Default": 1,
        "CHARGED-OFF": 1,
        "Late (16-30 days)": 1,
        "Written Off": 0,
        "Overdue": 0,
        "Rejected": 0,
        None: 0,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert [r[0] for r in df.select(default_flag("s")).collect()] == list(cases.values())


def test_normalize_names(spark):
    cases = {
        "Loan ID": "loan_id",
        "Annual  Income ($)": "annual_income",
        "__a--b__": "a_b",
        " LOAN ID": "loan_id",
        "Issue-Date": "issue_date",
        "Tax  Liens": "tax_liens",
    }
    for raw, want in cases.items():
        assert normalize_name(raw) == want
        assert normalize_name(normalize_name(raw)) == want
    df = spark.createDataFrame([(k,) for k in cases], "n string")
    assert [r[0] for r in df.select(normalize_name_column("n")).collect()] == list(cases.values())


def test_branch_hashes_each_id_once(spark, capsys):
    spark.range(3).select(branch_id(F.col("id").cast("string"))).explain("codegen")
    assert capsys.readouterr().out.count("sha256Hex(") == 1
