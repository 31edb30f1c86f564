"""Looking ahead from the status change feed: early warnings per loan, and the portfolio's next months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import default_flag
from creditlens.sources.sinks import saved


def early_warnings(updates: DataFrame) -> DataFrame:
    """For every loan and month end without a known default, what was known then, and ``defaults_next_year``.

    An update is known once it was received; redelivered copies count once
    and updates without a status not at all. A loan has a row for each
    month from its first known update to the month before its default is
    known, or to the month of the feed's latest event. There
    ``defaults_next_year`` is null where the next twelve months aren't over.
    Updates received after a month change only this column of it.

    Updates are added up per loan and month before they are sorted, so a
    loan with very many updates has at most one row per month. The quiet
    months come last and are never sorted or held in memory.
    """
    last = updates.agg(F.max(F.trunc("event_time", "month"))).first()[0]
    known = updates.filter("loan_status is not null and loan_id is not null").groupBy("update_id", "loan_id", "loan_status", "event_time")
    known = known.agg(F.min("received_at").alias("received_at")).withColumn("month", F.trunc("received_at", "month"))
    months = known.groupBy("loan_id", "month").agg(
        F.max(F.struct("event_time", "update_id", "loan_status")).alias("newest"),
        F.count("*").alias("new"),
        F.count_if(F.lower("loan_status").contains("overdue")).alias("overdue"),
        F.max("received_at").alias("received"),
        F.max(default_flag("loan_status")).alias("failed"),
    )
    by_loan = Window.partitionBy("loan_id")
    upto = by_loan.orderBy("month")
    so_far = months.select(
        "loan_id",
        "month",
        "new",
        F.max("newest").over(upto).getField("loan_status").alias("loan_status"),
        F.sum("new").over(upto).alias("updates"),
        F.sum("overdue").over(upto).alias("overdue_updates"),
        F.to_date("received").alias("received_day"),
        F.min(F.when(F.col("failed") == 1, F.col("month"))).over(by_loan).alias("default_month"),
        F.lead("month").over(upto).alias("next_month"),
        *[F.lag(c, i).over(upto).alias(f"{c}_{i}") for i in (1, 2) for c in ("month", "new")],
    )
    # Each month with updates also speaks for the quiet months behind it.
    end = F.least(F.add_months("next_month", -1), F.lit(last))
    so_far = so_far.filter((F.col("month") <= F.lit(last)) & (F.col("default_month").isNull() | (F.col("month") < F.col("default_month"))))
    rows = so_far.withColumn("at", F.explode(F.sequence("month", end, F.expr("INTERVAL 1 MONTH"))))
    year_on = F.add_months("at", 12)
    # Of the months with updates, only the last three can be among the last three of all.
    recent = [F.when(F.col(month) >= F.add_months("at", -2), F.col(new)).otherwise(0) for month, new in (("month", "new"), ("month_1", "new_1"), ("month_2", "new_2"))]
    return rows.select(
        "loan_id",
        F.date_format("at", "yyyy-MM").alias("month"),
        "loan_status",
        "updates",
        sum(recent[1:], recent[0]).alias("recent_updates"),
        "overdue_updates",
        F.date_diff(F.last_day("at"), "received_day").alias("days_since_update"),
        F.when(year_on <= F.lit(last), F.coalesce(F.col("default_month") <= year_on, F.lit(False)).cast("int")).alias("defaults_next_year"),
    )


def status_forecast(updates: DataFrame, months: int = 12) -> DataFrame:
    """Loans per status at the end of the feed's last month, and those expected at each of the next ``months`` month ends.

    A loan's status is that of its latest update, compared in lower case
    without outer spaces. From one month end to the next, loans move
    between statuses in the shares seen over the whole feed; a status that
    no month before the last one had keeps its loans. Every month has the
    same total, and a row for every status, also without loans.

    Quiet months are counted from the time between a loan's updates, not by a row each.
    """
    last = updates.agg(F.max(F.trunc("event_time", "month"))).first()[0]
    events = updates.filter("loan_status is not null and loan_id is not null")
    status = F.max_by(F.lower(F.trim("loan_status")), F.struct("event_time", "update_id"))
    ends = events.groupBy("loan_id", F.trunc("event_time", "month").alias("month")).agg(status.alias("status"))
    by_loan = Window.partitionBy("loan_id").orderBy("month")
    ends = ends.select("status", "month", F.lead("month").over(by_loan).alias("next_month"), F.lead("status").over(by_loan).alias("next_status"))
    stayed = F.months_between(F.coalesce(F.add_months("next_month", -1), F.lit(last)), "month").cast("long")
    moves = F.array(
        F.struct(F.col("status").alias("to"), stayed.alias("cases"), F.col("next_month").isNull().cast("long").alias("standing")),
        F.struct(F.col("next_status").alias("to"), F.lit(1).cast("long").alias("cases"), F.lit(0).cast("long").alias("standing")),
    )
    # One row per pair of statuses is left, with one from each status to itself.
    pairs = ends.select("status", F.inline(moves)).filter("to is not null").groupBy("status", "to").agg(F.sum("cases").alias("cases"), F.sum("standing").alias("standing"))
    pairs = saved(pairs, "status_moves")
    total = F.sum("cases").over(Window.partitionBy("status"))
    shares = pairs.select("status", "to", F.when(total == 0, 1.0).otherwise(F.col("cases") / total).alias("share"))
    month = lambda ahead: F.date_format(F.add_months(F.lit(last), ahead), "yyyy-MM").alias("month")
    now = pairs.filter("status = to").select(month(0), F.col("status").alias("loan_status"), F.col("standing").cast("double").alias("loans"))
    found = now
    for ahead in range(1, months + 1):
        moved = now.join(shares, F.col("loan_status") == F.col("status")).groupBy("to").agg(F.sum(F.col("loans") * F.col("share")).alias("loans"))
        now = saved(moved.select(month(ahead), F.col("to").alias("loan_status"), "loans"), "status_forecast")
        found = found.unionByName(now)
    return found


# --- DuckDB statements, over a ``status_updates`` view, for tests. --------

EARLY_WARNINGS_SQL = """
WITH known AS (
  SELECT DISTINCT update_id, loan_id, loan_status, event_time, received_at,
    regexp_matches(lower(loan_status), 'charged|default|collection|late|written_off|bad') AS bad
  FROM status_updates WHERE loan_status IS NOT NULL),
span AS (SELECT date_trunc('month', min(received_at)) AS a, (SELECT date_trunc('month', max(event_time)) FROM status_updates) AS b FROM known),
months AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS m, b FROM span),
found AS (
  SELECT loan_id, m, b, arg_max(loan_status, (event_time, update_id)) AS loan_status, count(*) AS updates,
    count(*) FILTER (received_at >= m - INTERVAL 2 MONTH) AS recent_updates,
    count(*) FILTER (contains(lower(loan_status), 'overdue')) AS overdue_updates,
    date_diff('day', CAST(max(received_at) AS DATE), last_day(m)) AS days_since_update
  FROM months JOIN known ON received_at < m + INTERVAL 1 MONTH GROUP BY loan_id, m, b HAVING NOT bool_or(bad)),
defaults AS (SELECT loan_id, min(received_at) AS first_default FROM known WHERE bad GROUP BY loan_id)
SELECT loan_id, strftime(m, '%Y-%m') AS month, loan_status, updates, recent_updates, overdue_updates, days_since_update,
  CASE WHEN m + INTERVAL 12 MONTH <= b THEN CAST(coalesce(first_default < m + INTERVAL 13 MONTH, false) AS INTEGER) END AS defaults_next_year
FROM found LEFT JOIN defaults USING (loan_id)"""

STATUS_FORECAST_SQL = """
WITH RECURSIVE events AS (
  SELECT loan_id, lower(trim(loan_status)) AS status, event_time, update_id FROM status_updates WHERE loan_status IS NOT NULL),
span AS (SELECT date_trunc('month', min(event_time)) AS a, date_trunc('month', max(event_time)) AS b FROM status_updates),
months AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS m FROM span),
ends AS (
  SELECT loan_id, m, arg_max(status, (event_time, update_id)) AS status
  FROM months JOIN events ON event_time < m + INTERVAL 1 MONTH GROUP BY ALL),
statuses AS (SELECT DISTINCT status FROM ends),
moves AS (
  SELECT x.status AS a, y.status AS b, count(*) / sum(count(*)) OVER (PARTITION BY x.status) AS share
  FROM ends x JOIN ends y ON x.loan_id = y.loan_id AND y.m = x.m + INTERVAL 1 MONTH GROUP BY x.status, y.status),
shares AS (SELECT * FROM moves UNION ALL SELECT status, status, 1 FROM statuses WHERE status NOT IN (SELECT a FROM moves)),
filled AS (SELECT s.status AS a, t.status AS b, coalesce(share, 0) AS share FROM statuses s CROSS JOIN statuses t LEFT JOIN shares ON a = s.status AND b = t.status),
forecast AS (
  SELECT 0 AS ahead, s.status, CAST(count(e.loan_id) AS DOUBLE) AS loans
  FROM statuses s LEFT JOIN (SELECT * FROM ends WHERE m = (SELECT b FROM span)) e USING (status) GROUP BY ALL
  UNION ALL
  SELECT ahead + 1, b, sum(loans * share) FROM forecast JOIN filled ON a = status WHERE ahead < 12 GROUP BY ahead, b)
SELECT strftime((SELECT b FROM span) + to_months(CAST(ahead AS INTEGER)), '%Y-%m') AS month, status AS loan_status, loans FROM forecast"""
