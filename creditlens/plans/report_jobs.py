"""Report jobs: one function per report, reading the raw tables folder.

Each job builds the feature rows lazily and applies one report operator;
nothing is written. The staged pipeline in ``plans.stages`` writes the
same reports from the stored feature table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import reports
from creditlens.plans.inputs import feature_rows


def total_loans_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount disbursed per branch."""
    return reports.total_loans_by_branch(feature_rows(spark, tables_dir))


def customers_with_overdue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows whose status mentions overdue."""
    return reports.customers_with_overdue(feature_rows(spark, tables_dir))


def avg_loan_by_purpose_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average loan amount per purpose."""
    return reports.avg_loan_by_purpose(feature_rows(spark, tables_dir))


def defaulted_loans_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaulted loan rows per risk segment."""
    return reports.defaulted_loans_by_segment(feature_rows(spark, tables_dir))


def rank_branches_by_defaulters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches ranked by defaulted loan rows."""
    return reports.rank_branches_by_defaulters(feature_rows(spark, tables_dir))


def status_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per branch and raw status, long form, zeros kept."""
    return reports.status_by_branch(feature_rows(spark, tables_dir))


def high_risk_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows meeting the high-risk rule."""
    return reports.high_risk_customers(feature_rows(spark, tables_dir))


def loan_trend_by_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows per issue month and raw status, long form, zeros kept."""
    return reports.loan_trend_by_status(feature_rows(spark, tables_dir))


def branch_geo_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default counts and rate per branch with coordinates."""
    return reports.branch_geo_summary(feature_rows(spark, tables_dir))


def purpose_default_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan count, defaults and default rate per purpose."""
    return reports.purpose_default_rate(feature_rows(spark, tables_dir))


def purpose_top10_default_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten purposes with the highest default rate."""
    return reports.purpose_top10_default_rate(feature_rows(spark, tables_dir))


def risk_segment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan count, defaults and default rate per risk segment."""
    return reports.risk_segment_summary(feature_rows(spark, tables_dir))


def branch_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average repayment rate, defaults, loan count and default rate per branch."""
    return reports.branch_performance(feature_rows(spark, tables_dir))


def top_branches_by_repayment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten branches with the highest average repayment rate."""
    return reports.top_branches_by_repayment(feature_rows(spark, tables_dir))


def bi_risk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan count and mean default flag per risk segment."""
    return reports.bi_risk_summary(feature_rows(spark, tables_dir))


def bi_purpose_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan count, average amount and mean default flag per purpose."""
    return reports.bi_purpose_summary(feature_rows(spark, tables_dir))


def approvals_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved and rejected loan counts per branch."""
    return reports.approvals_by_branch(feature_rows(spark, tables_dir))


def approval_default_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly approvals, rejections and defaults with their rates."""
    return reports.approval_default_trend(feature_rows(spark, tables_dir))


def portfolio_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline KPIs: total loans, default percentage, average amount."""
    return reports.portfolio_kpis(feature_rows(spark, tables_dir))


def kpi_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs for every slice of purpose, branch and risk segment."""
    return reports.kpi_cube(feature_rows(spark, tables_dir))


def monthly_portfolio_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows, amount, defaults, default rate and high-risk share."""
    return reports.monthly_portfolio_trend(feature_rows(spark, tables_dir))


def purpose_segment_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and defaults per purpose and risk segment."""
    return reports.purpose_segment_matrix(feature_rows(spark, tables_dir))


def branch_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard row per branch."""
    return reports.branch_scorecard(feature_rows(spark, tables_dir))


def approx_distinct_customers_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact loans and approximate distinct customers per branch."""
    return reports.approx_distinct_customers_by_branch(feature_rows(spark, tables_dir))
