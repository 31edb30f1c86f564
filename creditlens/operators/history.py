"""Status periods of each loan, and what a loan's status was at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import default_flag


def status_history(updates: DataFrame) -> DataFrame:
    """One row per loan and unbroken run of one status, from ``valid_from`` until ``valid_to``, null for the last.

    Updates without a status, a loan id or a time say nothing. Of updates
    with the same event time the one with the largest id counts, so
    redelivered copies and the order of arrival change nothing. Statuses
    are compared as written: case and spaces distinguish them.
    """
    known = updates.filter(F.col("loan_status").isNotNull() & F.col("loan_id").isNotNull() & F.col("event_time").isNotNull())
    # One row per loan and second is left, however often its updates were delivered.
    events = known.groupBy("loan_id", "event_time").agg(F.max_by("loan_status", "update_id").alias("loan_status"))
    in_time = Window.partitionBy("loan_id").orderBy("event_time")
    before = F.lag("loan_status").over(in_time)
    starts = events.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.col("loan_status")))
    return starts.select(
        "loan_id",
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(in_time).alias("valid_to"),
        "loan_status",
        default_flag("loan_status").alias("default_flag"),
    )


def with_status_at(rows: DataFrame, history: DataFrame, time: str, loan: str = "loan_id") -> DataFrame:
    """``rows`` with ``status_at`` and ``status_since``: the loan's status at the moment ``time``, and since when it has it.

    Both are null before a loan's first period, for loans without a
    history, and where the loan or the time is null. Periods and rows are
    sorted together by time, so a loan with many of both costs one sort
    and not a comparison of all pairs.
    """
    moments = rows.select(F.col(loan).alias("_loan"), F.col(time).cast("timestamp").alias("_time"), F.lit(1).alias("_asks"), F.struct("*").alias("_row"))
    period = F.struct("loan_status", "valid_from").alias("_period")
    periods = history.select(F.col("loan_id").alias("_loan"), F.col("valid_from").alias("_time"), F.lit(0).alias("_asks"), period)
    both = moments.filter("_loan is not null and _time is not null").unionByName(periods, allowMissingColumns=True)
    # A period that begins at the very moment comes before the row that asks.
    upto = Window.partitionBy("_loan").orderBy("_time", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_period", F.last("_period", ignorenulls=True).over(upto)).filter("_asks = 1")
    rest = moments.filter("_loan is null or _time is null")
    found = found.unionByName(rest, allowMissingColumns=True)
    return found.select("_row.*", F.col("_period.loan_status").alias("status_at"), F.col("_period.valid_from").alias("status_since"))


# --- DuckDB statement, over a ``status_updates`` view, for tests. ---------

STATUS_HISTORY_SQL = """
WITH events AS (
  SELECT loan_id, event_time, arg_max(loan_status, update_id) AS loan_status
  FROM status_updates WHERE loan_status IS NOT NULL AND loan_id IS NOT NULL GROUP BY ALL),
starts AS (
  SELECT * FROM events
  QUALIFY lag(loan_status) OVER (PARTITION BY loan_id ORDER BY event_time) IS DISTINCT FROM loan_status)
SELECT loan_id, event_time AS valid_from, lead(event_time) OVER (PARTITION BY loan_id ORDER BY event_time) AS valid_to, loan_status,
  CAST(regexp_matches(lower(loan_status), 'charged|default|collection|late|written_off|bad') AS INTEGER) AS default_flag
FROM starts"""
