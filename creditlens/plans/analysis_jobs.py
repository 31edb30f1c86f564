"""Jobs for customer, distribution and data-quality reports over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import cleaning, customers, quality, stats
from creditlens.operators.cleaning import with_branch
from creditlens.plans.inputs import feature_rows
from creditlens.sources.tables import read_loan_book


def customer_repayment_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repayment rate per customer over loans with a known rate."""
    return customers.customer_repayment_rate(feature_rows(spark, tables_dir))


def customer_risk_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst segment, loans, amount and defaults per customer."""
    return customers.customer_risk_profile(feature_rows(spark, tables_dir))


def repayment_history_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a default, an overdue loan or a low repayment rate."""
    return customers.repayment_history_risk(feature_rows(spark, tables_dir))


def top_customer_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest customers by total amount and their share."""
    return customers.top_customer_exposure(feature_rows(spark, tables_dir))


def customer_branch_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's amount and share of its branch's total amount."""
    return customers.customer_branch_exposure(feature_rows(spark, tables_dir))


def customer_branch_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer id with its hashed branch and row count."""
    return customers.customer_branch_map(read_loan_book(spark, tables_dir))


def branch_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed branches with synthetic coordinates and row counts."""
    return cleaning.branch_dimension(with_branch(read_loan_book(spark, tables_dir)))


def loan_amount_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan amounts in fifty equal-width bins."""
    return stats.loan_amount_histogram(feature_rows(spark, tables_dir))


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric feature columns."""
    return stats.correlation_matrix(feature_rows(spark, tables_dir))


def loan_amount_box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of loan amount per risk segment."""
    return stats.box_plot_stats(feature_rows(spark, tables_dir))


def approx_amount_quantiles_by_purpose_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quartiles and 95th percentile per purpose."""
    return stats.approx_amount_quantiles_by_purpose(feature_rows(spark, tables_dir))


def approx_numeric_medians_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians of the numeric model features."""
    return stats.approx_numeric_medians(feature_rows(spark, tables_dir))


def numeric_imputation_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact medians and standardization constants of the numeric features."""
    return stats.numeric_imputation_stats(feature_rows(spark, tables_dir))


def loan_book_quality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaNs, placeholders and distinct values per raw column."""
    return quality.loan_book_quality_profile(read_loan_book(spark, tables_dir))


def distinct_loan_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw records with their copy counts (not written)."""
    return quality.distinct_loan_rows(read_loan_book(spark, tables_dir))


def duplicate_loan_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan ids held by several rows: repeats or conflicting versions."""
    return quality.duplicate_loan_ids(read_loan_book(spark, tables_dir))


def tenure_parse_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct tenure text parses."""
    return quality.tenure_parse_map(read_loan_book(spark, tables_dir))


def term_parse_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct term text parses."""
    return quality.term_parse_map(read_loan_book(spark, tables_dir))


def status_default_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw status texts count as defaults."""
    return quality.status_default_map(read_loan_book(spark, tables_dir))
