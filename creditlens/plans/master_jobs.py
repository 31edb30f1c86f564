"""Jobs that build the shared loan tables, judge the model's inputs and look ahead from the status feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import borrowers, history, master, outlook, purposes, stats
from creditlens.plans.backtest import backtest_default_model
from creditlens.plans.inputs import feature_rows
from creditlens.plans.stages import new_run_dir, output_path
from creditlens.sources.sinks import write_table
from creditlens.sources.tables import read_loan_book, read_status_updates


def build_loan_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one trusted row per loan, and beside it the loan records and updates that match none; returns the loans."""
    out = new_run_dir(spark, tables_dir)
    loans, updates = read_loan_book(spark, tables_dir), read_status_updates(spark, tables_dir)
    found = write_table(master.loan_master(loans, updates), output_path(out, "loan_master"))
    write_table(master.loans_without_id(loans), output_path(out, "loans_without_id"))
    write_table(master.updates_without_loan(updates, found), output_path(out, "updates_without_loan"))
    return found


def build_status_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the periods in which each loan had one status."""
    found = history.status_history(read_status_updates(spark, tables_dir))
    return write_table(found, output_path(new_run_dir(spark, tables_dir), "status_history"))


def build_borrower_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns, for every loan, its borrower's earlier loans and defaults as known on the issue date."""
    loans = master.trusted_versions(read_loan_book(spark, tables_dir))
    found = borrowers.borrower_history(loans, read_status_updates(spark, tables_dir))
    return write_table(found, output_path(new_run_dir(spark, tables_dir), "borrower_history"))


def build_early_warning_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns, per loan and month end, what was known of it and whether it defaults within a year."""
    found = outlook.early_warnings(read_status_updates(spark, tables_dir))
    return write_table(found, output_path(new_run_dir(spark, tables_dir), "early_warnings"))


def forecast_portfolio_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many loans will be in each status at the next twelve month ends?"""
    return outlook.status_forecast(read_status_updates(spark, tables_dir))


def harmonize_purposes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the features with one spelling per purpose; returns which spelling stands for which."""
    out = new_run_dir(spark, tables_dir)
    found = write_table(purposes.purpose_spellings(read_loan_book(spark, tables_dir)), output_path(out, "purpose_spellings"))
    write_table(purposes.with_merged_purpose(feature_rows(spark, tables_dir), found), output_path(out, "loan_features_merged"))
    return found


def feature_information_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly does each model input separate defaults from other loans?"""
    return stats.information_value(feature_rows(spark, tables_dir))


def backtest_default_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well does a model of all earlier years rank the loans of each year?"""
    return backtest_default_model(feature_rows(spark, tables_dir))
