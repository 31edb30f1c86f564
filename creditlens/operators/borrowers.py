"""What was known of a borrower when each of their loans was issued."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.config import PLACEHOLDER_VALUE
from creditlens.functions import default_flag
from creditlens.operators.master import TRUSTED_VERSIONS_SQL


def borrower_history(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """For every row of ``loans`` (one per loan id), its customer's loans with an earlier issue date.

    ``earlier_amount`` sums their amounts without nulls, NaN and the
    placeholder. ``earlier_defaults`` counts those whose default was
    received before the day the row's loan was issued, so neither later
    loans nor later updates change a row. ``days_since_last`` is null
    without earlier loans. All four are null for a loan without a customer
    or an issue date, and such a loan is nobody's earlier loan.

    Loans are added up per customer and day before anything is sorted, so
    a customer with very many loans has at most one row per day.
    """
    received = updates.filter(default_flag("loan_status") == 1).groupBy("loan_id").agg(F.to_date(F.min("received_at")).alias("_default_day"))
    amount = F.col("current_loan_amount")
    amount = F.when(~F.isnan(amount) & (amount != PLACEHOLDER_VALUE), amount).otherwise(0.0)
    dated = loans.filter(F.col("customer_id").isNotNull() & F.col("issue_date").isNotNull()).join(received, "loan_id", "left")
    # A default counts from the day it is known, but not before its own loan does.
    issued = F.struct(F.col("issue_date").alias("day"), F.lit(1).alias("loans"), amount.alias("amount"), F.lit(0).alias("defaults"))
    failed = F.struct(F.greatest("issue_date", "_default_day").alias("day"), F.lit(0).alias("loans"), F.lit(0.0).alias("amount"), F.lit(1).alias("defaults"))
    events = F.when(F.col("_default_day").isNull(), F.array(issued)).otherwise(F.array(issued, failed))
    days = dated.select("customer_id", F.inline(events)).groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in ("loans", "amount", "defaults")])
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        "customer_id",
        F.col("day").alias("issue_date"),
        F.coalesce(F.sum("loans").over(before), F.lit(0)).alias("earlier_loans"),
        F.coalesce(F.sum("amount").over(before), F.lit(0.0)).alias("earlier_amount"),
        F.coalesce(F.sum("defaults").over(before), F.lit(0)).alias("earlier_defaults"),
        F.date_diff("day", F.max(F.when(F.col("loans") > 0, F.col("day"))).over(before)).alias("days_since_last"),
    )
    return loans.select("loan_id", "customer_id", "issue_date").join(known, ["customer_id", "issue_date"], "left").select("loan_id", *known.columns)


# --- DuckDB statement, over ``loan_book`` and ``status_updates`` views, for tests. ---

BORROWER_HISTORY_SQL = f"""
WITH trusted AS ({TRUSTED_VERSIONS_SQL}),
failed AS (
  SELECT loan_id, min(received_at) AS known FROM status_updates
  WHERE regexp_matches(lower(loan_status), 'charged|default|collection|late|written_off|bad') GROUP BY loan_id),
loans AS (
  SELECT loan_id, customer_id, issue_date, known,
    CASE WHEN NOT isnan(current_loan_amount) AND current_loan_amount <> 99999999 THEN current_loan_amount ELSE 0 END AS amount
  FROM trusted LEFT JOIN failed USING (loan_id)),
pairs AS (
  SELECT a.loan_id, a.customer_id, a.issue_date, count(b.loan_id) AS n, coalesce(sum(b.amount), 0) AS amount,
    count(*) FILTER (b.known < a.issue_date) AS defaults, a.issue_date - max(b.issue_date) AS days
  FROM loans a LEFT JOIN loans b ON a.customer_id = b.customer_id AND b.issue_date < a.issue_date GROUP BY a.loan_id, a.customer_id, a.issue_date)
SELECT loan_id, customer_id, issue_date,
  CASE WHEN dated THEN n END AS earlier_loans, CASE WHEN dated THEN amount END AS earlier_amount,
  CASE WHEN dated THEN defaults END AS earlier_defaults, days AS days_since_last
FROM (SELECT *, customer_id IS NOT NULL AND issue_date IS NOT NULL AS dated FROM pairs)"""
