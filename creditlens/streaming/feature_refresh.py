"""Keep the loan feature table current as loan_book loads arrive.

Each micro-batch of newly loaded rows is cleaned and given its features
(everything but branch coordinates) and written to its own ``batch_id``
partition, idempotently. Coordinates depend on the set of all observed
branches, which a new branch changes for every row, so they are not
stored: the table view joins the rows with the branch dimension rebuilt
from the stored branch ids (a one-column scan and at most
``n_branches + 1`` rows, broadcast). The view therefore always equals a
full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.cleaning import attach_coordinates, branch_dimension, null_placeholders, with_branch, with_tenure_years
from creditlens.operators.features import loan_features
from creditlens.sources.tables import LOAN_BOOK_COLUMNS, LOAN_BOOK_SCHEMA
from creditlens.streaming.sinks import read_log, run_to_sink

FEATURE_COLUMNS: tuple[str, ...] = LOAN_BOOK_COLUMNS + (
    "years_in_current_job_num",
    "branch_id",
    "branch_lat",
    "branch_lon",
    "term_months",
    "estimated_total_payment",
    "repayment_rate",
    "default_flag",
    "risk_segment",
    "issue_month",
)

_STORED = (
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOAN_BOOK_SCHEMA.fields)
    + ", years_in_current_job_num double, branch_id string, term_months double,"
    " estimated_total_payment double, repayment_rate double, default_flag int,"
    " risk_segment string, issue_month string"
)


def loan_load_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Loan records as a stream over the Parquet load files under ``source``."""
    reader = spark.readStream.schema(LOAN_BOOK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def features_without_coordinates(loans: DataFrame) -> DataFrame:
    """Per-row cleaning and features; coordinates are added when reading."""
    return loan_features(with_branch(with_tenure_years(null_placeholders(loans))))


def run_incremental_features(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every load not yet processed, then return the feature table."""
    base = out_dir.rstrip("/")
    run_to_sink(
        features_without_coordinates(loan_load_stream(spark, source, max_files_per_trigger)),
        f"{base}/feature_rows",
        f"{base}/_checkpoints/feature_rows",
        "append",
    )
    return feature_table(spark, out_dir)


def feature_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current feature table: stored rows plus up-to-date coordinates."""
    rows = read_log(spark, f"{out_dir.rstrip('/')}/feature_rows", _STORED).drop("batch_id")
    with_coords = attach_coordinates(rows, branch_dimension(rows.select("branch_id")))
    return with_coords.select(*[F.col(c) for c in FEATURE_COLUMNS])
