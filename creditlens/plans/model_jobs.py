"""Jobs for model inputs, rule metrics, the holdout feed and status refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import metrics, model, quality, refresh, stats
from creditlens.plans.inputs import clean_loan_rows, feature_rows
from creditlens.plans.stages import ingest_holdout, new_run_dir, output_path
from creditlens.sources import csv_feed
from creditlens.sources.sinks import write_table
from creditlens.sources.tables import read_holdout_feed, read_loan_book, read_status_updates


def stratified_validation_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (split, default_flag) of the seeded stratified split."""
    return model.split_summary(model.stratified_split(feature_rows(spark, tables_dir)))


def class_balance_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the default label."""
    return model.class_balance_weights(feature_rows(spark, tables_dir))


def category_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot levels of each categorical model feature."""
    return model.category_levels(feature_rows(spark, tables_dir))


def high_risk_rule_confusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of 'High segment predicts default'."""
    return metrics.confusion_matrix(metrics.high_risk_rule_scored(feature_rows(spark, tables_dir)))


def high_risk_rule_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification report of 'High segment predicts default'."""
    return metrics.classification_report(metrics.high_risk_rule_scored(feature_rows(spark, tables_dir)))


def credit_score_roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of a low credit score as a predictor of default."""
    return metrics.credit_score_roc_auc(feature_rows(spark, tables_dir))


def normalize_feed_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holdout header field with the column name it maps to."""
    return csv_feed.feed_headers(read_holdout_feed(spark, tables_dir))


def holdout_feed_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the quarantine of unparseable holdout lines."""
    out = new_run_dir(spark, tables_dir)
    return write_table(csv_feed.feed_rejects(read_holdout_feed(spark, tables_dir)), output_path(out, "holdout_rejects"))


def holdout_vs_book_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rates and means of each numeric input, book against holdout."""
    holdout = ingest_holdout(spark, tables_dir, new_run_dir(spark, tables_dir))
    return stats.holdout_vs_book_drift(clean_loan_rows(spark, tables_dir), holdout)


def distinct_loan_rows_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the deduplicated loan table with copy counts."""
    out = new_run_dir(spark, tables_dir)
    return write_table(quality.distinct_loan_rows(read_loan_book(spark, tables_dir)), output_path(out, "distinct_loans"))


def latest_loan_status_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest status per loan from the whole change feed, as a batch."""
    return refresh.latest_status(read_status_updates(spark, tables_dir))


def refreshed_default_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaults per branch before and after applying each loan's latest status."""
    latest = refresh.latest_status(read_status_updates(spark, tables_dir))
    return refresh.refreshed_default_rates(feature_rows(spark, tables_dir), latest)


def segment_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per risk segment before and after applying each loan's latest status."""
    latest = refresh.latest_status(read_status_updates(spark, tables_dir))
    return refresh.segment_migration(feature_rows(spark, tables_dir), latest)


def vintage_default_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative default rate of each issue-month cohort by months on book."""
    first = refresh.first_default_events(read_status_updates(spark, tables_dir))
    return refresh.vintage_default_curve(feature_rows(spark, tables_dir), first)


def roll_rate_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans moving between status buckets from one month end to the next."""
    return refresh.roll_rate_matrix(read_status_updates(spark, tables_dir))


def cure_rate_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many loans in default at a month's end are current or paid one month later, per branch?"""
    return refresh.cure_rate_by_branch(read_status_updates(spark, tables_dir), clean_loan_rows(spark, tables_dir))
