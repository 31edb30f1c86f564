"""The feature table as every report sees it, built lazily from raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators.cleaning import clean_loans
from creditlens.operators.features import loan_features
from creditlens.sources.tables import read_loan_book


def clean_loan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-one rows of every loan_book record (not written)."""
    return clean_loans(read_loan_book(spark, tables_dir))


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-two rows of every loan_book record (not written).

    Reports build on this lazy plan, so Catalyst prunes it to the columns
    each report reads; the branch dimension adds one narrow scan.
    """
    return loan_features(clean_loan_rows(spark, tables_dir))
