"""Apply the latest status of each loan from the change feed to the loan book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import default_flag


def latest_status(updates: DataFrame) -> DataFrame:
    """Latest non-null status per loan_id: the update with the latest
    event_time, ties to the larger update_id. Redelivered copies cannot
    change a maximum, so they need no dedup here; the aggregate is
    algebraic and combines map-side.
    """
    best = F.max_by(
        F.struct("update_id", "loan_status", "event_time"),
        F.struct("event_time", "update_id"),
    )
    return (
        updates.filter(F.col("loan_status").isNotNull() & F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(best.alias("u"))
        .select(
            "loan_id",
            F.col("u.update_id").alias("update_id"),
            F.col("u.loan_status").alias("loan_status"),
            F.col("u.event_time").alias("event_time"),
            default_flag(F.col("u.loan_status")).alias("default_flag"),
        )
    )


def refreshed_default_rates(features: DataFrame, latest: DataFrame) -> DataFrame:
    """Per branch: rows, defaults before and after applying the latest
    status of each loan id, and the refreshed default rate.

    Loan rows are first pre-aggregated to (loan_id, branch, status) counts,
    so a loan id held by very many rows, or the mass of rows without an
    id, is one partial row per task before the join; after it the null
    ids are at most branches x statuses rows and cannot skew the join.
    """
    lookup = latest.select("loan_id", F.col("loan_status").alias("_new_status"))
    rows = (
        features.groupBy("loan_id", "branch_id", "loan_status")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("default_flag").alias("_before"))
        .join(lookup, "loan_id", "left")
    )
    status = F.coalesce(F.col("_new_status"), F.col("loan_status"))
    return (
        rows.groupBy("branch_id")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.sum("_before").cast("long").alias("defaults_before"),
            F.sum(default_flag(status) * F.col("_rows")).cast("long").alias("defaults_after"),
        )
        .withColumn("default_rate_after", F.col("defaults_after") / F.col("rows"))
        .orderBy("branch_id")
    )


def first_default_events(updates: DataFrame) -> DataFrame:
    """Earliest event time of a default status per loan_id (copies change nothing)."""
    return (
        updates.filter(default_flag("loan_status") == 1)
        .groupBy("loan_id")
        .agg(F.min("event_time").alias("first_default_at"))
    )


def vintage_default_curve(features: DataFrame, first_defaults: DataFrame) -> DataFrame:
    """Cumulative default rate of each issue-month cohort by months on book.

    Cohort: loan rows with an id and an issue month. A row defaults in month
    ``months_on_book`` = whole months from its issue date to the first
    default event of its loan id (0 when the event precedes the issue date).
    Per cohort and month: new defaults, cumulative defaults, cohort size and
    the cumulative rate. Rows are pre-aggregated per loan before the join,
    and the running sum covers at most the months of one cohort.
    """
    loans = (
        features.filter(F.col("loan_id").isNotNull() & F.col("issue_month").isNotNull())
        .groupBy("loan_id", "issue_month", "issue_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    cohorts = loans.groupBy("issue_month").agg(F.sum("_rows").cast("long").alias("cohort_loans"))
    mob = F.greatest(F.lit(0), F.floor(F.months_between(F.to_date("first_default_at"), F.col("issue_date"))).cast("int"))
    defaults = (
        loans.join(first_defaults, "loan_id")
        .groupBy("issue_month", mob.alias("months_on_book"))
        .agg(F.sum("_rows").cast("long").alias("defaults"))
    )
    running = Window.partitionBy("issue_month").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    return (
        defaults.join(cohorts, "issue_month")
        .withColumn("cumulative_defaults", F.sum("defaults").over(running))
        .select(
            "issue_month",
            "months_on_book",
            "defaults",
            "cumulative_defaults",
            "cohort_loans",
            (F.col("cumulative_defaults") / F.col("cohort_loans")).alias("cumulative_default_rate"),
        )
        .orderBy("issue_month", "months_on_book")
    )


def status_bucket(status):
    """Coarse bucket of a raw status: default (the keyword rule), paid,
    overdue, rejected, current (including grace periods) or other."""
    text = F.lower(F.trim(status))
    return (
        F.when(default_flag(status) == 1, F.lit("default"))
        .when(text.contains("paid"), F.lit("paid"))
        .when(text.contains("overdue"), F.lit("overdue"))
        .when(text.contains("reject"), F.lit("rejected"))
        .when(text.contains("current") | text.contains("grace"), F.lit("current"))
        .otherwise(F.lit("other"))
    )


def _month_ends(updates: DataFrame) -> DataFrame:
    """One row per loan and month with updates: its status at the month's end, and the next such month and status."""
    events = updates.filter(F.col("loan_status").isNotNull() & F.col("event_time").isNotNull())
    ends = events.groupBy("loan_id", F.trunc(F.to_date("event_time"), "month").alias("month")).agg(
        F.max_by("loan_status", F.struct("event_time", "update_id")).alias("status")
    )
    by_loan = Window.partitionBy("loan_id").orderBy("month")
    return ends.withColumns({"next_month": F.lead("month").over(by_loan), "next_status": F.lead("status").over(by_loan)})


def _standing(periods: DataFrame, keys: list[str], last: date) -> DataFrame:
    """For every month up to ``last``, how many ``periods`` run in it, by ``keys``.

    A period runs from ``month`` up to, but without, ``stop``; without a
    stop it goes on. Each one only adds a start and an end to its months,
    and the running sum of these covers the months in between.
    """
    change = F.array(
        F.struct(F.col("month").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))
    )
    changes = periods.select(*keys, F.inline(change)).filter(F.col("at") <= F.lit(last))
    changes = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    by_key = Window.partitionBy(*keys).orderBy("at")
    runs = changes.withColumn("loans", F.sum("change").over(by_key)).withColumn("until", F.lead("at").over(by_key))
    until = F.coalesce(F.add_months("until", -1), F.lit(last))
    months = F.explode(F.sequence("at", until, F.expr("INTERVAL 1 MONTH"))).alias("month")
    return runs.filter("loans > 0").select(*keys, months, "loans")


def roll_rate_matrix(updates: DataFrame) -> DataFrame:
    """Loans moving between status buckets from one month end to the next.

    A loan's status at a month end is its newest update (latest event time,
    ties to the larger id) in or before that month, from its first update's
    month to the feed's last month. Months without an update of a loan are
    counted by running sums, not by a row each.
    """
    ends = _month_ends(updates).withColumns({"from_bucket": status_bucket(F.col("status")), "to_bucket": status_bucket(F.col("next_status"))})
    last = ends.agg(F.max("month")).first()[0]
    moved = ends.filter(F.col("next_month").isNotNull())
    moved = moved.groupBy(F.col("next_month").alias("month"), "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    quiet = ends.select("from_bucket", F.add_months("month", 1).alias("month"), F.col("next_month").alias("stop"))
    stayed = _standing(quiet, ["from_bucket"], last).select("month", "from_bucket", F.col("from_bucket").alias("to_bucket"), "loans")
    return (
        moved.unionByName(stayed)
        .groupBy(F.date_format("month", "yyyy-MM").alias("month"), "from_bucket", "to_bucket")
        .agg(F.sum("loans").alias("loans"))
        .orderBy("month", "from_bucket", "to_bucket")
    )


def cure_rate_by_branch(updates: DataFrame, branched: DataFrame) -> DataFrame:
    """Per branch and month, the loans in default at its end, and those of them current or paid one month later.

    ``branched`` gives the branch of each loan row; a loan counts once in
    each of its branches, and nowhere without one. The month of the feed's
    newest event has no successor yet and is left out.
    """
    latest = updates.agg(F.max(F.trunc(F.to_date("event_time"), "month"))).first()[0]
    bad = _month_ends(updates).filter(default_flag("status") == 1).withColumn("stop", F.col("next_month"))
    cures = F.lower(F.trim("next_status")).isin("current", "fully paid", "paid off") & (default_flag("next_status") == 0)
    branches = branched.filter(F.col("loan_id").isNotNull()).select("loan_id", "branch_id").distinct()
    placed = bad.select("loan_id", "month", "stop", F.coalesce(cures, F.lit(False)).alias("cured")).join(branches, "loan_id")
    before = F.add_months(F.lit(latest), -1)
    standing = _standing(placed, ["branch_id"], latest).filter(F.col("month") <= before)
    cured = placed.filter("cured").groupBy("branch_id", F.add_months("stop", -1).alias("month")).agg(F.count(F.lit(1)).alias("cured"))
    return (
        standing.join(cured, ["branch_id", "month"], "left")
        .select(
            "branch_id",
            F.date_format("month", "yyyy-MM").alias("month"),
            F.col("loans").alias("in_default"),
            F.coalesce("cured", F.lit(0)).alias("cured"),
        )
        .withColumn("cure_rate", F.col("cured") / F.col("in_default"))
        .orderBy("branch_id", "month")
    )


def segment_migration(features: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows per (risk segment now, risk segment after the latest status).

    The refreshed segment applies the same rules to the row's own score,
    dti and repayment rate with the default flag of the latest status. Rows
    are pre-aggregated per (loan, status, segment inputs) before the join,
    as in ``refreshed_default_rates``.
    """
    from creditlens.functions import risk_segment

    lookup = latest.select("loan_id", F.col("loan_status").alias("_new_status"))
    inputs = ["loan_id", "loan_status", "risk_segment", "credit_score", "dti", "repayment_rate"]
    rows = features.select(*inputs).groupBy(*inputs).agg(F.count(F.lit(1)).alias("_rows")).join(lookup, "loan_id", "left")
    status = F.coalesce(F.col("_new_status"), F.col("loan_status"))
    after = risk_segment(default_flag(status), "credit_score", "dti", "repayment_rate")
    return (
        rows.groupBy(F.col("risk_segment").alias("segment_before"), after.alias("segment_after"))
        .agg(F.sum("_rows").cast("long").alias("rows"))
        .orderBy("segment_before", "segment_after")
    )


def _refreshed_sql() -> str:
    from creditlens.operators.features import FEATURES_CTE

    flag = (
        "CASE WHEN contains(lower({s}), 'charged') OR contains(lower({s}), 'default') "
        "OR contains(lower({s}), 'collection') OR contains(lower({s}), 'late') "
        "OR contains(lower({s}), 'written_off') OR contains(lower({s}), 'bad') THEN 1 ELSE 0 END"
    )
    return FEATURES_CTE + f""",
latest AS (
  SELECT loan_id, loan_status AS new_status
  FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, update_id DESC) AS rn
        FROM status_updates WHERE loan_status IS NOT NULL)
  WHERE rn = 1)
SELECT branch_id, count(*) AS rows, CAST(sum(default_flag) AS BIGINT) AS defaults_before,
  CAST(sum({flag.format(s="COALESCE(l.new_status, f.loan_status)")}) AS BIGINT) AS defaults_after,
  sum({flag.format(s="COALESCE(l.new_status, f.loan_status)")}) / count(*) AS default_rate_after
FROM features f LEFT JOIN latest l ON f.loan_id = l.loan_id
GROUP BY branch_id"""


# DuckDB statement of the refreshed default rates, over ``loan_book`` and
# ``status_updates`` views.
REFRESHED_DEFAULT_RATES_SQL = _refreshed_sql()


def _migration_sql() -> str:
    from creditlens.operators.features import FEATURES_CTE

    flag = (
        "CASE WHEN contains(lower(s), 'charged') OR contains(lower(s), 'default') "
        "OR contains(lower(s), 'collection') OR contains(lower(s), 'late') "
        "OR contains(lower(s), 'written_off') OR contains(lower(s), 'bad') THEN 1 ELSE 0 END"
    )
    return FEATURES_CTE + f""",
latest AS (
  SELECT loan_id, loan_status AS new_status
  FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, update_id DESC) AS rn
        FROM status_updates WHERE loan_status IS NOT NULL)
  WHERE rn = 1),
moved AS (
  SELECT f.*, {flag.replace("(s)", "(COALESCE(l.new_status, f.loan_status))")} AS new_flag
  FROM features f LEFT JOIN latest l ON f.loan_id = l.loan_id)
SELECT risk_segment AS segment_before,
  CASE WHEN new_flag = 1 OR credit_score < 580 OR dti > 40 THEN 'High'
       WHEN credit_score < 700 OR repayment_rate < 0.5 THEN 'Medium' ELSE 'Low' END AS segment_after,
  count(*) AS rows
FROM moved GROUP BY 1, 2"""


# DuckDB statement of the segment migration matrix.
SEGMENT_MIGRATION_SQL = _migration_sql()


def _vintage_sql() -> str:
    from creditlens.operators.features import FEATURES_CTE

    flag = " OR ".join(
        f"contains(lower(loan_status), '{k}')" for k in ("charged", "default", "collection", "late", "written_off", "bad")
    )
    return FEATURES_CTE + f""",
fd AS (SELECT loan_id, min(event_time) AS first_default_at FROM status_updates WHERE {flag} GROUP BY loan_id),
loans AS (SELECT loan_id, issue_month, issue_date, count(*) AS n FROM features
          WHERE loan_id IS NOT NULL AND issue_month IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT issue_month, CAST(sum(n) AS BIGINT) AS cohort_loans FROM loans GROUP BY issue_month),
d AS (SELECT issue_month,
        greatest(0, CAST(floor(
          (year(CAST(first_default_at AS DATE)) - year(issue_date)) * 12
          + month(CAST(first_default_at AS DATE)) - month(issue_date)
          + CASE WHEN day(CAST(first_default_at AS DATE)) >= day(issue_date)
                   OR day(CAST(first_default_at AS DATE)) = day(last_day(CAST(first_default_at AS DATE)))
                      AND day(issue_date) = day(last_day(issue_date))
                 THEN 0 ELSE -1 END) AS INTEGER)) AS months_on_book,
        n
      FROM loans JOIN fd USING (loan_id))
SELECT issue_month, months_on_book, CAST(sum(n) AS BIGINT) AS defaults,
  CAST(sum(sum(n)) OVER (PARTITION BY issue_month ORDER BY months_on_book) AS BIGINT) AS cumulative_defaults,
  cohort_loans,
  sum(sum(n)) OVER (PARTITION BY issue_month ORDER BY months_on_book) / cohort_loans AS cumulative_default_rate
FROM d JOIN cohorts USING (issue_month)
GROUP BY issue_month, months_on_book, cohort_loans"""


# DuckDB statement of the vintage curve, over ``loan_book`` and ``status_updates``.
VINTAGE_DEFAULT_CURVE_SQL = _vintage_sql()


def _roll_rate_sql() -> str:
    flag = " OR ".join(
        f"contains(lower(s), '{k}')" for k in ("charged", "default", "collection", "late", "written_off", "bad")
    )
    bucket = (
        f"CASE WHEN {flag} THEN 'default' WHEN contains(lower(trim(s)), 'paid') THEN 'paid' "
        "WHEN contains(lower(trim(s)), 'overdue') THEN 'overdue' WHEN contains(lower(trim(s)), 'reject') THEN 'rejected' "
        "WHEN contains(lower(trim(s)), 'current') OR contains(lower(trim(s)), 'grace') THEN 'current' ELSE 'other' END"
    )
    return f"""
WITH ev AS (SELECT *, CAST(date_trunc('month', event_time) AS DATE) AS month FROM status_updates WHERE loan_status IS NOT NULL),
pm AS (SELECT loan_id, month, arg_max(loan_status, (event_time, update_id)) AS status FROM ev GROUP BY loan_id, month),
lastm AS (SELECT max(month) AS last_month FROM pm),
spans AS (SELECT loan_id, CAST(unnest(generate_series(min(month), (SELECT last_month FROM lastm), INTERVAL 1 MONTH)) AS DATE) AS month
          FROM pm GROUP BY loan_id),
filled AS (SELECT s.loan_id, s.month,
             last_value(p.status IGNORE NULLS) OVER (PARTITION BY s.loan_id ORDER BY s.month
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
           FROM spans s LEFT JOIN pm p ON p.loan_id = s.loan_id AND p.month = s.month),
b AS (SELECT loan_id, month, {bucket} AS bucket FROM filled),
t AS (SELECT month, lag(bucket) OVER (PARTITION BY loan_id ORDER BY month) AS from_bucket, bucket AS to_bucket FROM b)
SELECT strftime(month, '%Y-%m') AS month, from_bucket, to_bucket, count(*) AS loans
FROM t WHERE from_bucket IS NOT NULL GROUP BY 1, 2, 3"""


# DuckDB statement of the monthly roll-rate matrix, over a ``status_updates`` view.
ROLL_RATE_MATRIX_SQL = _roll_rate_sql()
