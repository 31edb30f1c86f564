"""Customer-grain reports.

Customers are many and skewed: one bulk account can hold a large share
of all rows. Every aggregate here is algebraic (sums, counts, max), so
the map side reduces the hot customer to one partial row per task before
the shuffle; nothing collects a customer's rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditlens.functions import branch_id, mentions_overdue
from creditlens.operators.cleaning import duckdb_branch_sql
from creditlens.operators.features import FEATURES_CTE as _CTE

# Severity order of the risk segments, for "worst segment" rollups.
SEGMENT_SEVERITY = {"Low": 1, "Medium": 2, "High": 3}


def customer_repayment_rate(features: DataFrame) -> DataFrame:
    """Per customer: loans with a repayment rate, their payment and amount
    totals, and total payment over total amount."""
    has_rate = F.col("repayment_rate").isNotNull()
    return (
        features.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(has_rate).alias("loans"),
            F.sum(F.when(has_rate, F.col("estimated_total_payment"))).alias("total_payment"),
            F.sum(F.when(has_rate, F.col("current_loan_amount"))).alias("total_amount"),
        )
        .withColumn("repayment_rate", F.try_divide(F.col("total_payment"), F.col("total_amount")))
    )


def customer_risk_profile(features: DataFrame) -> DataFrame:
    """Per customer: worst risk segment, rows, total amount and defaults."""
    severity = F.lit(SEGMENT_SEVERITY["Low"])
    for name in ("Medium", "High"):
        severity = F.when(F.col("risk_segment") == name, F.lit(SEGMENT_SEVERITY[name])).otherwise(severity)
    worst = F.max(severity)
    return (
        features.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            worst.alias("_worst"),
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("current_loan_amount"), F.lit(0.0)).alias("total_amount"),
            F.sum("default_flag").cast("long").alias("defaults"),
        )
        .select(
            "customer_id",
            F.when(F.col("_worst") == SEGMENT_SEVERITY["High"], "High")
            .when(F.col("_worst") == SEGMENT_SEVERITY["Medium"], "Medium")
            .otherwise("Low")
            .alias("worst_segment"),
            "loans",
            "total_amount",
            "defaults",
        )
    )


def repayment_history_risk(features: DataFrame, min_rate: float = 0.5) -> DataFrame:
    """Customers with any default, any overdue loan, or a repayment rate
    below ``min_rate``, computed in one pass over the customer's rows."""
    has_rate = F.col("repayment_rate").isNotNull()
    per_customer = (
        features.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.col("default_flag") == 1).alias("has_default"),
            F.bool_or(mentions_overdue("loan_status")).alias("has_overdue"),
            F.try_divide(
                F.sum(F.when(has_rate, F.col("estimated_total_payment"))),
                F.sum(F.when(has_rate, F.col("current_loan_amount"))),
            ).alias("repayment_rate"),
        )
        .withColumn("low_repayment", F.coalesce(F.col("repayment_rate") < min_rate, F.lit(False)))
    )
    return per_customer.filter(F.col("has_default") | F.col("has_overdue") | F.col("low_repayment"))


def top_customer_exposure(features: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the largest total amount and their portfolio share.

    The top k come from a per-partition top-k merge (no global sort); the
    portfolio total is a one-row aggregate joined on a constant key.
    """
    totals = (
        features.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("current_loan_amount"), F.lit(0.0)).alias("total_amount"),
        )
    )
    top = totals.orderBy(F.desc("total_amount"), "customer_id").limit(k)
    grand = features.agg(F.sum("current_loan_amount").alias("_portfolio")).withColumn("_one", F.lit(1))
    ranked = top.withColumn("_one", F.lit(1)).join(F.broadcast(grand), "_one")
    return ranked.select(
        F.row_number().over(_by_exposure()).cast("int").alias("position"),
        "customer_id",
        "loans",
        "total_amount",
        F.try_divide(F.col("total_amount"), F.col("_portfolio")).alias("share"),
    ).orderBy("position")


def _by_exposure() -> WindowSpec:
    # Runs on the k rows of the top list only.
    return Window.orderBy(F.desc("total_amount"), "customer_id")


def customer_branch_exposure(features: DataFrame) -> DataFrame:
    """Per customer and branch: rows, total amount and share of the branch's
    total amount, for concentration limits per branch.

    Branch totals are one row per branch (bounded), looked up by broadcast.
    """
    per_customer = (
        features.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "branch_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("current_loan_amount"), F.lit(0.0)).alias("total_amount"),
        )
    )
    branch_totals = features.groupBy("branch_id").agg(F.sum("current_loan_amount").alias("_branch_total"))
    return per_customer.join(F.broadcast(branch_totals), "branch_id").select(
        "customer_id",
        "branch_id",
        "loans",
        "total_amount",
        F.try_divide(F.col("total_amount"), F.col("_branch_total")).alias("branch_share"),
    )


def customer_branch_map(loans: DataFrame) -> DataFrame:
    """Every distinct customer id (null as one row) with its hashed branch
    and row count. The hash runs once per customer, after the aggregate."""
    return (
        loans.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("loans"))
        .select("customer_id", branch_id("customer_id").alias("branch_id"), "loans")
    )


# --- DuckDB statements, over a ``loan_book`` view, for tests. -------------

CUSTOMER_REPAYMENT_RATE_SQL = _CTE + """
SELECT customer_id, count(*) FILTER (WHERE repayment_rate IS NOT NULL) AS loans,
  sum(estimated_total_payment) FILTER (WHERE repayment_rate IS NOT NULL) AS total_payment,
  sum(current_loan_amount) FILTER (WHERE repayment_rate IS NOT NULL) AS total_amount,
  sum(estimated_total_payment) FILTER (WHERE repayment_rate IS NOT NULL)
    / sum(current_loan_amount) FILTER (WHERE repayment_rate IS NOT NULL) AS repayment_rate
FROM features WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_RISK_PROFILE_SQL = _CTE + """
SELECT customer_id,
  CASE max(CASE risk_segment WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 ELSE 1 END)
    WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS worst_segment,
  count(*) AS loans, COALESCE(sum(current_loan_amount), 0.0) AS total_amount,
  CAST(sum(default_flag) AS BIGINT) AS defaults
FROM features WHERE customer_id IS NOT NULL GROUP BY customer_id"""

REPAYMENT_HISTORY_RISK_SQL = _CTE + """
SELECT * FROM (
  SELECT customer_id, bool_or(default_flag = 1) AS has_default,
    COALESCE(bool_or(contains(lower(loan_status), 'overdue')), false) AS has_overdue,
    sum(estimated_total_payment) FILTER (WHERE repayment_rate IS NOT NULL)
      / sum(current_loan_amount) FILTER (WHERE repayment_rate IS NOT NULL) AS repayment_rate,
    COALESCE(sum(estimated_total_payment) FILTER (WHERE repayment_rate IS NOT NULL)
      / sum(current_loan_amount) FILTER (WHERE repayment_rate IS NOT NULL) < 0.5, false) AS low_repayment
  FROM features WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE has_default OR has_overdue OR low_repayment"""

TOP_CUSTOMER_EXPOSURE_SQL = _CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS position,
  customer_id, loans, total_amount,
  total_amount / (SELECT sum(current_loan_amount) FROM features) AS share
FROM (SELECT customer_id, count(*) AS loans, COALESCE(sum(current_loan_amount), 0.0) AS total_amount
      FROM features WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY total_amount DESC, customer_id LIMIT 20"""

CUSTOMER_BRANCH_MAP_SQL = f"""
SELECT customer_id, {duckdb_branch_sql()} AS branch_id, count(*) AS loans
FROM loan_book GROUP BY customer_id"""

CUSTOMER_BRANCH_EXPOSURE_SQL = _CTE + """,
c AS (SELECT customer_id, branch_id, count(*) AS loans, COALESCE(sum(current_loan_amount), 0.0) AS total_amount
      FROM features WHERE customer_id IS NOT NULL GROUP BY customer_id, branch_id),
b AS (SELECT branch_id, sum(current_loan_amount) AS branch_total FROM features GROUP BY branch_id)
SELECT c.customer_id, c.branch_id, c.loans, c.total_amount,
  CASE WHEN b.branch_total IS NULL OR b.branch_total = 0 THEN NULL ELSE c.total_amount / b.branch_total END AS branch_share
FROM c JOIN b USING (branch_id)"""
