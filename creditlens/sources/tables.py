"""Schemas and readers of the three raw inputs.

Reads always name an explicit schema: no inference pass over the data,
and a file with a drifted schema fails at the scan instead of half-way
through a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlens.config import NUMERIC_INPUTS

_STRING_INPUTS = {
    "loan_id",
    "customer_id",
    "loan_status",
    "term",
    "years_in_current_job",
    "home_ownership",
    "purpose",
}

LOAN_BOOK_COLUMNS: tuple[str, ...] = (
    "loan_id",
    "customer_id",
    "loan_status",
    "current_loan_amount",
    "term",
    "credit_score",
    "annual_income",
    "years_in_current_job",
    "home_ownership",
    "purpose",
    "monthly_debt",
    "dti",
    "years_of_credit_history",
    "months_since_last_delinquent",
    "number_of_open_accounts",
    "number_of_credit_problems",
    "current_credit_balance",
    "maximum_open_credit",
    "bankruptcies",
    "tax_liens",
    "issue_date",
    "loaded_at",
)


def _loan_field(name: str) -> T.StructField:
    if name in _STRING_INPUTS:
        return T.StructField(name, T.StringType())
    if name in NUMERIC_INPUTS:
        return T.StructField(name, T.DoubleType())
    if name == "issue_date":
        return T.StructField(name, T.DateType())
    return T.StructField(name, T.TimestampType())


LOAN_BOOK_SCHEMA = T.StructType([_loan_field(c) for c in LOAN_BOOK_COLUMNS])

HOLDOUT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STATUS_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("loan_status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one raw table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_loan_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan book, one row per loan record (a bag: repeats are kept)."""
    return spark.read.schema(LOAN_BOOK_SCHEMA).parquet(table_path(tables_dir, "loan_book"))


def read_holdout_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the holdout CSV files with file name and line number."""
    return spark.read.schema(HOLDOUT_FEED_SCHEMA).parquet(table_path(tables_dir, "holdout_feed"))


def read_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan status change feed, as a batch table."""
    return spark.read.schema(STATUS_UPDATES_SCHEMA).parquet(table_path(tables_dir, "status_updates"))
