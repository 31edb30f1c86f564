"""Stage two: repayment and risk features of each clean loan.

All features are per-row expressions over the clean table, fused by
Catalyst into a single projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditlens.config import DEFAULT_KEYWORDS, RISK_RULES, RiskRules
from creditlens.functions import default_flag, risk_segment, term_months


def loan_features(
    clean: DataFrame,
    keywords: tuple[str, ...] = DEFAULT_KEYWORDS,
    rules: RiskRules = RISK_RULES,
) -> DataFrame:
    """Add term_months, estimated_total_payment, repayment_rate, default_flag,
    risk_segment and issue_month.

    A derivation whose inputs are absent is skipped; a missing status
    gives default_flag 0 and missing score or dti never meet a rule.
    """
    cols = set(clean.columns)
    out = clean
    if "term" in cols:
        is_number = isinstance(clean.schema["term"].dataType, NumericType)
        out = out.withColumn("term_months", F.col("term").cast("double") if is_number else term_months("term"))
    if {"monthly_debt", "term_months", "current_loan_amount"} <= set(out.columns):
        payment = F.col("monthly_debt") * F.col("term_months")
        out = out.withColumns(
            {
                "estimated_total_payment": payment,
                "repayment_rate": F.try_divide(payment, F.col("current_loan_amount")),
            }
        )
    flag = default_flag("loan_status", keywords) if "loan_status" in cols else F.lit(0)
    out = out.withColumn("default_flag", flag.cast("int"))
    out = out.withColumn(
        "risk_segment",
        risk_segment(
            "default_flag",
            "credit_score" if "credit_score" in cols else None,
            "dti" if "dti" in cols else None,
            "repayment_rate" if "repayment_rate" in out.columns else None,
            rules,
        ),
    )
    if "issue_date" in cols:
        out = out.withColumn("issue_month", F.date_format(F.col("issue_date").cast("date"), "yyyy-MM"))
    return out


def _duckdb_default_flag(status: str = "loan_status") -> str:
    hits = " OR ".join(f"contains(lower({status}), '{k}')" for k in DEFAULT_KEYWORDS)
    return f"CASE WHEN {hits} THEN 1 ELSE 0 END"


def _features_sql() -> str:
    from creditlens.operators.cleaning import CLEAN_LOANS_SQL

    return f"""
clean AS ({CLEAN_LOANS_SQL}),
step1 AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(term, '[^0-9]', '', 'g'), '') AS DOUBLE) AS term_months,
         CAST({_duckdb_default_flag()} AS INTEGER) AS default_flag
  FROM clean
),
step2 AS (
  SELECT *, monthly_debt * term_months AS estimated_total_payment,
    CASE WHEN current_loan_amount = 0 THEN NULL
         ELSE monthly_debt * term_months / current_loan_amount END AS repayment_rate
  FROM step1
),
features AS (
  SELECT * EXCLUDE (default_flag, term_months, estimated_total_payment, repayment_rate),
    term_months, estimated_total_payment, repayment_rate, default_flag,
    CASE WHEN default_flag = 1 OR credit_score < 580 OR dti > 40 THEN 'High'
         WHEN credit_score < 700 OR repayment_rate < 0.5 THEN 'Medium'
         ELSE 'Low' END AS risk_segment,
    strftime(issue_date, '%Y-%m') AS issue_month
  FROM step2
)"""


# DuckDB common table expressions ``clean`` and ``features`` over a
# ``loan_book`` view; report SQL appends its own SELECT.
FEATURES_CTE = "WITH " + _features_sql().strip()

# DuckDB SQL of the whole feature table.
LOAN_FEATURES_SQL = FEATURES_CTE + "\nSELECT * FROM features"
