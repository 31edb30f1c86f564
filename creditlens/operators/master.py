"""One trusted row per loan, and the records that can't be matched to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import default_flag
from creditlens.operators.refresh import latest_status
from creditlens.sources.tables import LOAN_BOOK_COLUMNS


def trusted_versions(loans: DataFrame) -> DataFrame:
    """One row per loan id: its last loaded version as stored, and ``versions``, the number of different rows of the id.

    Versions loaded at the same time are compared column by column, and
    the greatest row is taken whole: null is lowest, NaN highest, text goes
    by code point. Exact repeats collapse before anything is sorted or
    joined, on the map side too, so an id held by very many rows is no hot key.
    """
    cols = loans.columns
    distinct = loans.filter(F.col("loan_id").isNotNull()).groupBy(*cols).agg(F.lit(1).alias("_one"))
    newest = F.max(F.struct(F.col("loaded_at").alias("_loaded"), *[F.col(c) for c in cols])).alias("_row")
    return distinct.groupBy(F.col("loan_id").alias("_id")).agg(newest, F.count("*").alias("versions")).select("_row.*", "versions").drop("_loaded")


def loan_master(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per loan id: its last loaded version with its latest status, ``status_time``, ``default_flag`` and ``versions``.

    The version is that of ``trusted_versions``. A loan without updates
    keeps its stored status and has no ``status_time``.
    """
    latest = latest_status(updates).select("loan_id", F.col("loan_status").alias("_status"), F.col("event_time").alias("status_time"))
    status = F.coalesce("_status", "loan_status")
    kept = [status.alias(c) if c == "loan_status" else F.col(c) for c in loans.columns]
    return trusted_versions(loans).join(latest, "loan_id", "left").select(*kept, "status_time", default_flag(status).alias("default_flag"), "versions")


def loans_without_id(loans: DataFrame) -> DataFrame:
    """Loan records that belong to no loan."""
    return loans.filter(F.col("loan_id").isNull())


def updates_without_loan(updates: DataFrame, master: DataFrame) -> DataFrame:
    """Status updates of loans that the master table doesn't have."""
    return updates.join(master.select("loan_id"), "loan_id", "left_anti").select(*updates.columns)


# --- DuckDB statement, over ``loan_book`` and ``status_updates`` views, for tests. ---


def _versions_sql() -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("loaded_at", *LOAN_BOOK_COLUMNS))
    return f"""
SELECT *, count(*) OVER (PARTITION BY loan_id) AS versions FROM (SELECT DISTINCT * FROM loan_book WHERE loan_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY {order}) = 1"""


TRUSTED_VERSIONS_SQL = _versions_sql()


def _master_sql() -> str:
    cols = ", ".join("coalesce(s.loan_status, r.loan_status) AS loan_status" if c == "loan_status" else f"r.{c}" for c in LOAN_BOOK_COLUMNS)
    return f"""
WITH r AS ({TRUSTED_VERSIONS_SQL}),
s AS (SELECT * FROM status_updates WHERE loan_status IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, update_id DESC) = 1),
m AS (SELECT {cols}, s.event_time AS status_time, r.versions FROM r LEFT JOIN s USING (loan_id))
SELECT * EXCLUDE (versions),
  CAST(coalesce(regexp_matches(lower(loan_status), 'charged|default|collection|late|written_off|bad'), false) AS INTEGER) AS default_flag, versions
FROM m"""


LOAN_MASTER_SQL = _master_sql()
