"""Streaming jobs over the loan status change feed.

The feed is at-least-once: a redelivered update repeats its update_id and
values, at any later time. Every job therefore reduces each micro-batch on
its own and appends the result to a log (``streaming.sinks``); reading the
table merges the batches by event time or by distinct update id. Nothing
depends on how late an update arrives, no state grows with the loans, and
a restart resumes from the last committed batch without loss or double
counting.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import default_flag
from creditlens.sources.tables import STATUS_UPDATES_SCHEMA
from creditlens.streaming.sinks import compact_log, read_merged, run_to_sink

# How late a status update may arrive after its event and still count.
ACCEPTED_DELAY_DAYS = 35
# Received more than this after the event makes an update "late" in the audit.
LATE_AFTER = "1 hour"


class StatusJob(NamedTuple):
    """One job over the feed: its log, what a batch adds to it, and how the log becomes the table."""

    folder: str
    schema: str
    per_batch: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    table: Callable[[DataFrame], DataFrame]


def status_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream over the Parquet files under ``source``."""
    reader = spark.readStream.schema(STATUS_UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _one_per_loan(rows: DataFrame, pick: Callable[[Column, Column], Column]) -> DataFrame:
    values = [c for c in rows.columns if c != "loan_id"]
    best = pick(F.struct(*values), F.struct("event_time", "update_id")).alias("_row")
    return rows.groupBy("loan_id").agg(best).select("loan_id", *[F.col(f"_row.{c}").alias(c) for c in values])


def _latest(rows: DataFrame) -> DataFrame:
    """Per loan, the update with the latest event_time (ties: larger id)."""
    return _one_per_loan(rows, F.max_by)


def _earliest(rows: DataFrame) -> DataFrame:
    """Per loan, the update with the earliest event_time (ties: smaller id)."""
    return _one_per_loan(rows, F.min_by)


def _statuses(updates: DataFrame) -> DataFrame:
    known = updates.filter(F.col("loan_status").isNotNull())
    return known.select("loan_id", "update_id", "loan_status", "event_time", default_flag("loan_status").alias("default_flag"))


def _defaults(updates: DataFrame) -> DataFrame:
    return updates.filter(default_flag("loan_status") == 1).select(
        "loan_id", "update_id", "event_time", "received_at", "loan_status"
    )


def _updates_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Counts distinct updates per key; updates without an id count as one."""

    def table(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("updates"))

    return table


def _accepted_days(updates: DataFrame) -> DataFrame:
    """Event day and default flag of the updates received at most ``ACCEPTED_DELAY_DAYS`` after their event."""
    accepted = F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {ACCEPTED_DELAY_DAYS} DAYS")
    return updates.filter(accepted).select(
        F.to_date("event_time").alias("event_day"), default_flag("loan_status").alias("default_flag"), "update_id", "received_at"
    )


def _once_a_day(rows: DataFrame) -> DataFrame:
    """One row per update of an event day, with its last receipt."""
    return rows.groupBy("event_day", "default_flag", "update_id").agg(F.max("received_at").alias("received_at"))


def delivery_counts(updates: DataFrame) -> DataFrame:
    """Deliveries of each update id per receipt day within one micro-batch."""
    return updates.groupBy(F.to_date("received_at").alias("received_day"), "update_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_or(F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}")).alias("late"),
        F.bool_or(F.col("received_at") < F.col("event_time")).alias("skewed"),
    )


def _all_deliveries(rows: DataFrame) -> DataFrame:
    sums = F.sum("copies").alias("copies"), F.bool_or("late").alias("late"), F.bool_or("skewed").alias("skewed")
    return rows.groupBy("received_day", "update_id").agg(*sums)


def _audit(rows: DataFrame) -> DataFrame:
    """Per receipt day: deliveries, redeliveries, late and clock-skewed updates."""
    return (
        rows.groupBy("received_day")
        .agg(
            F.sum("copies").cast("long").alias("deliveries"),
            F.sum(F.col("copies") - 1).cast("long").alias("redeliveries"),
            F.count_if("late").alias("late"),
            F.count_if("skewed").alias("skewed"),
        )
        .orderBy("received_day")
    )


STATUS_JOBS = {
    "loan_status": StatusJob(
        "loan_status",
        "loan_id string, update_id long, loan_status string, event_time timestamp, default_flag int",
        lambda updates: _latest(_statuses(updates)),
        _latest,
        lambda rows: rows,
    ),
    "status_counts": StatusJob(
        "status_counts",
        "loan_status string, update_id long",
        lambda updates: updates.filter(F.col("loan_status").isNotNull()).select("loan_status", "update_id").distinct(),
        DataFrame.distinct,
        _updates_by("loan_status"),
    ),
    "daily_status_events": StatusJob(
        "daily_status_events",
        "event_day date, default_flag int, update_id long, received_at timestamp",
        lambda updates: _once_a_day(_accepted_days(updates)),
        _once_a_day,
        _updates_by("event_day", "default_flag"),
    ),
    "default_alerts": StatusJob(
        "default_alerts",
        "loan_id string, update_id long, event_time timestamp, received_at timestamp, loan_status string",
        lambda updates: _earliest(_defaults(updates)),
        _earliest,
        lambda rows: rows,
    ),
    "delivery_audit": StatusJob(
        "delivery_log",
        "received_day date, update_id long, copies long, late boolean, skewed boolean",
        delivery_counts,
        _all_deliveries,
        _audit,
    ),
}


def start_status_stream(
    spark: SparkSession,
    name: str,
    source: str,
    out_dir: str,
    processing_time: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
):
    """Start one of ``STATUS_JOBS`` and return its ``StreamingQuery``.

    Without a processing time it drains the feed and ends. Both ways share
    checkpoint and log, so they can take turns.
    """
    job, base = STATUS_JOBS[name], out_dir.rstrip("/")
    return run_to_sink(
        status_stream(spark, source, max_files_per_trigger),
        f"{base}/{job.folder}",
        f"{base}/_checkpoints/{job.folder}",
        "append",
        available_now=processing_time is None,
        processing_time=processing_time,
        per_batch=job.per_batch,
    )


def status_table(spark: SparkSession, name: str, out_dir: str) -> DataFrame:
    """The job's table as of the last batch."""
    job = STATUS_JOBS[name]
    return job.table(read_merged(spark, f"{out_dir.rstrip('/')}/{job.folder}", job.schema, job.merge))


def released_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The days of the ``daily_status_events`` table that are final, for reports that must not change later.

    The feed arrives in the order of receipt. Once it has reached the
    accepted delay after the end of a day, no update of that day counts
    any more.
    """
    job = STATUS_JOBS["daily_status_events"]
    rows = read_merged(spark, f"{out_dir.rstrip('/')}/{job.folder}", job.schema, job.merge)
    reached = rows.agg(F.max("received_at")).first()[0]
    closed = F.date_add("event_day", ACCEPTED_DELAY_DAYS + 1).cast("timestamp") <= F.lit(reached).cast("timestamp")
    return job.table(rows.filter(closed))


def compact(spark: SparkSession, name: str, out_dir: str) -> int | None:
    """Snapshot the job's log so that reads skip older batches."""
    job = STATUS_JOBS[name]
    return compact_log(spark, f"{out_dir.rstrip('/')}/{job.folder}", job.schema, job.merge)


def _drained(spark: SparkSession, name: str, source: str, out_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    start_status_stream(spark, name, source, out_dir, None, max_files_per_trigger)
    return status_table(spark, name, out_dir)


def run_latest_loan_status(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed; return the newest status of every loan."""
    return _drained(spark, "loan_status", source, out_dir, max_files_per_trigger)


def run_status_counts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed; return the number of distinct updates per raw status."""
    return _drained(spark, "status_counts", source, out_dir, max_files_per_trigger)


def run_daily_status_events(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed; return the accepted updates per event day and default flag."""
    return _drained(spark, "daily_status_events", source, out_dir, max_files_per_trigger)


def run_first_default_alerts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed; return each loan's first default."""
    return _drained(spark, "default_alerts", source, out_dir, max_files_per_trigger)


def run_late_update_audit(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed; return the delivery audit per receipt day."""
    return _drained(spark, "delivery_audit", source, out_dir, max_files_per_trigger)


# --- DuckDB statements of the final results, over a ``status_updates`` view.

_DEFAULT_SQL = (
    "CAST(CASE WHEN contains(lower(loan_status), 'charged') OR contains(lower(loan_status), 'default') "
    "OR contains(lower(loan_status), 'collection') OR contains(lower(loan_status), 'late') "
    "OR contains(lower(loan_status), 'written_off') OR contains(lower(loan_status), 'bad') THEN 1 ELSE 0 END AS INTEGER)"
)

LATEST_LOAN_STATUS_SQL = f"""
SELECT loan_id, update_id, loan_status, event_time, {_DEFAULT_SQL} AS default_flag
FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, update_id DESC) AS rn
      FROM status_updates WHERE loan_status IS NOT NULL)
WHERE rn = 1"""

STATUS_COUNTS_SQL = """
SELECT loan_status, count(DISTINCT update_id) AS updates
FROM status_updates WHERE loan_status IS NOT NULL GROUP BY loan_status"""

DAILY_STATUS_EVENTS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_day, {_DEFAULT_SQL} AS default_flag, count(DISTINCT update_id) AS updates
FROM status_updates WHERE received_at <= event_time + INTERVAL 35 DAYS
GROUP BY 1, 2"""

FIRST_DEFAULT_ALERTS_SQL = f"""
SELECT loan_id, update_id, event_time, received_at, loan_status
FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time, update_id) AS rn
      FROM status_updates WHERE {_DEFAULT_SQL} = 1)
WHERE rn = 1"""

LATE_UPDATE_AUDIT_SQL = """
SELECT received_day, CAST(sum(c) AS BIGINT) AS deliveries, CAST(sum(c - 1) AS BIGINT) AS redeliveries,
  count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE skewed) AS skewed
FROM (SELECT CAST(received_at AS DATE) AS received_day, update_id, count(*) AS c,
        bool_or(received_at > event_time + INTERVAL 1 HOUR) AS late, bool_or(received_at < event_time) AS skewed
      FROM status_updates GROUP BY 1, 2)
GROUP BY received_day"""
