"""Grouped portfolio reports over the feature table.

Shared rules: a null group key is left out (except where a report says
otherwise); ``total``/``count`` counts rows with a non-null loan_id (not
distinct) while ``rows`` counts all rows; sums of an all-null group are 0.
Each report is one partial + final aggregate: the map side collapses
every group before the shuffle, so a hot branch or purpose costs no more
than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import is_approved, is_rejected, mentions_overdue
from creditlens.operators.features import FEATURES_CTE as _CTE


def _defaults() -> Column:
    return F.sum("default_flag").cast("long")


def _loans() -> Column:
    return F.count("loan_id")


def _amount_total() -> Column:
    return F.coalesce(F.sum("current_loan_amount"), F.lit(0.0))


def total_loans_by_branch(features: DataFrame) -> DataFrame:
    """Total amount disbursed per branch (0 when all amounts are null)."""
    return features.groupBy("branch_id").agg(_amount_total().alias("total_disbursed")).orderBy("branch_id")


def customers_with_overdue(features: DataFrame) -> DataFrame:
    """Loan rows whose status mentions 'overdue' in any case; repeats stay."""
    if "loan_status" not in features.columns:
        return features.sparkSession.createDataFrame([], "customer_id string, loan_id string, loan_status string")
    return features.filter(mentions_overdue("loan_status")).select("customer_id", "loan_id", "loan_status")


def avg_loan_by_purpose(features: DataFrame) -> DataFrame:
    """Mean non-null loan amount per exact purpose text."""
    return (
        features.filter(F.col("purpose").isNotNull())
        .groupBy("purpose")
        .agg(F.avg("current_loan_amount").alias("avg_amount"))
        .orderBy("purpose")
    )


def defaulted_loans(features: DataFrame) -> DataFrame:
    """Rows whose default flag is 1."""
    return features.filter(F.col("default_flag") == 1)


def defaulted_loans_by_segment(features: DataFrame) -> DataFrame:
    """Number of defaulted rows per risk segment."""
    return (
        defaulted_loans(features)
        .groupBy("risk_segment")
        .agg(F.count(F.lit(1)).alias("default_count"))
        .orderBy("risk_segment")
    )


def rank_branches_by_defaulters(features: DataFrame) -> DataFrame:
    """Branches by number of defaulted rows, most first, ties by id."""
    return (
        defaulted_loans(features)
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("defaulters"))
        .orderBy(F.desc("defaulters"), "branch_id")
    )


def with_default_columns(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Add absent rule inputs as constants (score 9999, dti -1, flag 0)."""
    defaults = defaults or {"credit_score": 9999.0, "dti": -1.0, "default_flag": 0}
    missing = {k: F.lit(v) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def high_risk_customers(features: DataFrame) -> DataFrame:
    """Loan rows meeting the high-risk rule, with the fields that decide it."""
    df = with_default_columns(features)
    rule = (F.col("credit_score") < 580) | (F.col("dti") > 40) | (F.col("default_flag") == 1)
    return df.filter(rule).select(
        "customer_id",
        F.col("credit_score").cast("double").alias("credit_score"),
        F.col("dti").cast("double").alias("dti"),
        F.col("default_flag").cast("int").alias("default_flag"),
    )


def _rate_report(features: DataFrame, key: str, count_name: str) -> DataFrame:
    return (
        features.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_loans().alias(count_name), _defaults().alias("defaults"))
        .withColumn("default_rate", F.try_divide(F.col("defaults"), F.col(count_name)))
    )


def purpose_default_rate(features: DataFrame) -> DataFrame:
    """Rows with an id, defaults and their ratio per purpose (can exceed 1)."""
    return _rate_report(features, "purpose", "total").select("purpose", "total", "defaults", "default_rate").orderBy(
        "purpose"
    )


def purpose_top10_default_rate(features: DataFrame, k: int = 10) -> DataFrame:
    """The k purposes with the highest default rate, ties by purpose text."""
    return purpose_default_rate(features).orderBy(F.desc_nulls_last("default_rate"), "purpose").limit(k)


def risk_segment_summary(features: DataFrame) -> DataFrame:
    """Rows with an id, defaults and their ratio per risk segment."""
    return _rate_report(features, "risk_segment", "count").select(
        "risk_segment", "count", "defaults", "default_rate"
    ).orderBy("risk_segment")


def branch_performance(features: DataFrame) -> DataFrame:
    """Average repayment rate, defaults, rows with an id and default rate per branch."""
    return (
        features.groupBy("branch_id")
        .agg(
            F.avg("repayment_rate").alias("avg_repayment_rate"),
            _defaults().alias("defaults"),
            _loans().alias("total"),
        )
        .withColumn("default_rate", F.try_divide(F.col("defaults"), F.col("total")))
        .orderBy("branch_id")
    )


def top_branches_by_repayment(features: DataFrame, k: int = 10) -> DataFrame:
    """The k branches with the highest average repayment rate."""
    return branch_performance(features).orderBy(F.desc_nulls_last("avg_repayment_rate"), "branch_id").limit(k)


def bi_risk_summary(features: DataFrame) -> DataFrame:
    """Rows with an id and mean default flag (over all rows) per segment."""
    return (
        features.filter(F.col("risk_segment").isNotNull())
        .groupBy("risk_segment")
        .agg(_loans().alias("count"), F.avg("default_flag").alias("default_rate"))
        .orderBy("risk_segment")
    )


def bi_purpose_summary(features: DataFrame) -> DataFrame:
    """Rows with an id, mean amount and mean default flag per purpose."""
    return (
        features.filter(F.col("purpose").isNotNull())
        .groupBy("purpose")
        .agg(
            _loans().alias("total_loans"),
            F.avg("current_loan_amount").alias("avg_amount"),
            F.avg("default_flag").alias("default_rate"),
        )
        .orderBy("purpose")
    )


def branch_geo_summary(features: DataFrame) -> DataFrame:
    """Defaults, rows with an id and default rate per branch, with coordinates.

    Coordinates depend only on the branch, so they are carried through the
    same aggregate instead of joining a deduplicated coordinate table.
    """
    return (
        features.groupBy("branch_id")
        .agg(
            _defaults().alias("defaults"),
            _loans().alias("total"),
            F.max("branch_lat").alias("branch_lat"),
            F.max("branch_lon").alias("branch_lon"),
        )
        .select(
            "branch_id",
            "defaults",
            "total",
            F.try_divide(F.col("defaults"), F.col("total")).alias("default_rate"),
            "branch_lat",
            "branch_lon",
        )
        .orderBy("branch_id")
    )


def distinct_branch_coordinates(features: DataFrame) -> DataFrame:
    """One (branch_id, branch_lat, branch_lon) row per branch."""
    return (
        features.groupBy("branch_id")
        .agg(F.max("branch_lat").alias("branch_lat"), F.max("branch_lon").alias("branch_lon"))
        .orderBy("branch_id")
    )


def approvals_by_branch(features: DataFrame) -> DataFrame:
    """Approved and rejected rows per branch and the approval rate."""
    return (
        features.groupBy("branch_id")
        .agg(
            F.count_if(is_approved("loan_status")).alias("approved"),
            F.count_if(is_rejected("loan_status")).alias("rejected"),
        )
        .withColumn("approval_rate", F.try_divide(F.col("approved"), F.col("approved") + F.col("rejected")))
        .orderBy("branch_id")
    )


def approval_default_trend(features: DataFrame) -> DataFrame:
    """Monthly approvals, rejections, defaults and their rates."""
    return (
        features.filter(F.col("issue_month").isNotNull())
        .groupBy("issue_month")
        .agg(
            F.count_if(is_approved("loan_status")).alias("approved"),
            F.count_if(is_rejected("loan_status")).alias("rejected"),
            F.count_if(F.col("default_flag") == 1).alias("defaults"),
        )
        .select(
            "issue_month",
            "approved",
            "rejected",
            F.try_divide(F.col("approved"), F.col("approved") + F.col("rejected")).alias("approval_rate"),
            "defaults",
            F.try_divide(F.col("defaults"), F.col("approved")).alias("default_rate"),
        )
        .orderBy("issue_month")
    )


def _kpis() -> list[Column]:
    return [
        _loans().alias("total_loans"),
        (F.avg("default_flag") * 100.0).alias("default_pct"),
        F.avg("current_loan_amount").alias("avg_amount"),
    ]


def portfolio_kpis(features: DataFrame) -> DataFrame:
    """One row: rows with an id, default percentage and mean amount."""
    return features.agg(*_kpis())


def kpi_cube(features: DataFrame) -> DataFrame:
    """The KPIs for all eight groupings of purpose, branch and segment.

    ``grouping_level`` is Spark's grouping id: 4 when purpose is rolled up,
    plus 2 for branch_id, plus 1 for risk_segment. It tells a rolled-up
    null from a real null purpose.
    """
    keys = ["purpose", "branch_id", "risk_segment"]
    # Loans are summed up once; only the sums are copied into the eight groupings.
    sums = features.groupBy(*keys).agg(
        _loans().alias("ids"),
        F.count("default_flag").alias("flags"),
        F.sum("default_flag").alias("defaults"),
        F.count("current_loan_amount").alias("amounts"),
        F.sum("current_loan_amount").alias("amount"),
    )
    return (
        sums.cube(*keys)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("ids").alias("total_loans"),
            (F.try_divide(F.sum("defaults"), F.sum("flags")) * 100.0).alias("default_pct"),
            F.try_divide(F.sum("amount"), F.sum("amounts")).alias("avg_amount"),
        )
        .select(*keys, "grouping_level", "total_loans", "default_pct", "avg_amount")
    )


def monthly_portfolio_trend(features: DataFrame) -> DataFrame:
    """Rows, amount, defaults, default rate and high-risk share per month."""
    return (
        features.filter(F.col("issue_month").isNotNull())
        .groupBy("issue_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _amount_total().alias("total_amount"),
            _defaults().alias("defaults"),
            F.avg("default_flag").alias("default_rate"),
            F.avg((F.col("risk_segment") == "High").cast("double")).alias("high_risk_share"),
        )
        .orderBy("issue_month")
    )


def purpose_segment_matrix(features: DataFrame) -> DataFrame:
    """Rows and defaults for each (purpose, risk segment) pair present."""
    return (
        features.filter(F.col("purpose").isNotNull())
        .groupBy("purpose", "risk_segment")
        .agg(F.count(F.lit(1)).alias("rows"), _defaults().alias("defaults"))
        .withColumn("default_rate", F.try_divide(F.col("defaults"), F.col("rows")))
        .orderBy("purpose", "risk_segment")
    )


def branch_scorecard(features: DataFrame) -> DataFrame:
    """One row per branch: disbursement, repayment, defaults, approvals,
    distinct customers and coordinates, from a single aggregate."""
    return (
        features.groupBy("branch_id")
        .agg(
            _loans().alias("loans"),
            _amount_total().alias("total_disbursed"),
            F.avg("repayment_rate").alias("avg_repayment_rate"),
            _defaults().alias("defaults"),
            F.count_if(is_approved("loan_status")).alias("approved"),
            F.count_if(is_rejected("loan_status")).alias("rejected"),
            F.count_distinct("customer_id").alias("customers"),
            F.max("branch_lat").alias("branch_lat"),
            F.max("branch_lon").alias("branch_lon"),
        )
        .select(
            "branch_id",
            "loans",
            "total_disbursed",
            "avg_repayment_rate",
            "defaults",
            F.try_divide(F.col("defaults"), F.col("loans")).alias("default_rate"),
            "approved",
            "rejected",
            "customers",
            "branch_lat",
            "branch_lon",
        )
        .orderBy("branch_id")
    )


def approx_distinct_customers_by_branch(features: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct customers per branch.

    The sketch has a fixed size per group, so memory does not grow with
    the number of customers; ``rsd`` 0.005 keeps the estimate well inside
    a 2% relative error.
    """
    return (
        features.groupBy("branch_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.approx_count_distinct("customer_id", rsd).alias("customers"),
        )
        .orderBy("branch_id")
    )


def observed_statuses(features: DataFrame) -> list[str]:
    """Sorted distinct non-null raw statuses: the columns of the status pivots."""
    return sorted(r[0] for r in features.filter(F.col("loan_status").isNotNull()).select("loan_status").distinct().collect())


def _status_grid(features: DataFrame, key: str, counted: Column) -> DataFrame:
    """Counts for every pair of a key and a status, also for pairs without rows."""
    counts = features.groupBy(key, "loan_status").agg(F.count(counted).alias("loans"))
    keys = counts.select(F.col(key).alias("_key"), F.lit(1).alias("_all")).distinct()
    statuses = counts.filter(F.col("loan_status").isNotNull()).select(F.col("loan_status").alias("_status"), F.lit(1).alias("_all")).distinct()
    same = F.col("_key").eqNullSafe(F.col(key)) & (F.col("_status") == F.col("loan_status"))
    return (
        keys.join(statuses, "_all")
        .join(counts, same, "left")
        .select(F.col("_key").alias(key), F.col("_status").alias("loan_status"), F.coalesce("loans", F.lit(0)).alias("loans"))
        .orderBy(key, "loan_status")
    )


def _status_pivot(features: DataFrame, key: str, counted: Column, statuses: list[str]) -> DataFrame:
    """One row per key and one count column per status, named exactly like it."""
    aggs = [F.count(F.when(F.col("loan_status") == s, counted)).alias(s) for s in statuses]
    rows = features.groupBy(key).agg(*aggs) if aggs else features.select(key).distinct()
    return rows.orderBy(rows[key])


def status_by_branch(features: DataFrame) -> DataFrame:
    """Rows with an id per (branch, raw status), every pair present, zeros kept."""
    return _status_grid(features, "branch_id", F.col("loan_id"))


def status_by_branch_pivot(features: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """The same counts as a pivot: a row per branch, a column per status."""
    return _status_pivot(features, "branch_id", F.col("loan_id"), observed_statuses(features) if statuses is None else statuses)


def loan_trend_by_status(features: DataFrame) -> DataFrame:
    """All rows per (issue month, raw status), null month kept, zeros kept."""
    return _status_grid(features, "issue_month", F.lit(1))


def loan_trend_by_status_pivot(features: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """The same counts as a pivot: a row per month, a column per status."""
    return _status_pivot(features, "issue_month", F.lit(1), observed_statuses(features) if statuses is None else statuses)


# --- DuckDB statements of the reports, over a ``loan_book`` view. ---------
# They restate each report independently of the Spark code, for tests.

TOTAL_LOANS_BY_BRANCH_SQL = _CTE + """
SELECT branch_id, COALESCE(sum(current_loan_amount), 0.0) AS total_disbursed
FROM features GROUP BY branch_id"""

CUSTOMERS_WITH_OVERDUE_SQL = _CTE + """
SELECT customer_id, loan_id, loan_status FROM features
WHERE contains(lower(loan_status), 'overdue')"""

AVG_LOAN_BY_PURPOSE_SQL = _CTE + """
SELECT purpose, avg(current_loan_amount) AS avg_amount
FROM features WHERE purpose IS NOT NULL GROUP BY purpose"""

DEFAULTED_LOANS_BY_SEGMENT_SQL = _CTE + """
SELECT risk_segment, count(*) AS default_count
FROM features WHERE default_flag = 1 GROUP BY risk_segment"""

RANK_BRANCHES_BY_DEFAULTERS_SQL = _CTE + """
SELECT branch_id, count(*) AS defaulters
FROM features WHERE default_flag = 1 GROUP BY branch_id
ORDER BY defaulters DESC, branch_id"""

HIGH_RISK_CUSTOMERS_SQL = _CTE + """
SELECT customer_id, credit_score, dti, default_flag FROM features
WHERE credit_score < 580 OR dti > 40 OR default_flag = 1"""

PURPOSE_DEFAULT_RATE_SQL = _CTE + """
SELECT purpose, count(loan_id) AS total, CAST(sum(default_flag) AS BIGINT) AS defaults,
  CASE WHEN count(loan_id) = 0 THEN NULL ELSE sum(default_flag) / count(loan_id) END AS default_rate
FROM features WHERE purpose IS NOT NULL GROUP BY purpose"""

PURPOSE_TOP10_DEFAULT_RATE_SQL = _CTE + """
SELECT purpose, count(loan_id) AS total, CAST(sum(default_flag) AS BIGINT) AS defaults,
  CASE WHEN count(loan_id) = 0 THEN NULL ELSE sum(default_flag) / count(loan_id) END AS default_rate
FROM features WHERE purpose IS NOT NULL GROUP BY purpose
ORDER BY default_rate DESC NULLS LAST, purpose LIMIT 10"""

RISK_SEGMENT_SUMMARY_SQL = _CTE + """
SELECT risk_segment, count(loan_id) AS count, CAST(sum(default_flag) AS BIGINT) AS defaults,
  CASE WHEN count(loan_id) = 0 THEN NULL ELSE sum(default_flag) / count(loan_id) END AS default_rate
FROM features GROUP BY risk_segment"""

BRANCH_PERFORMANCE_SQL = _CTE + """
SELECT branch_id, avg(repayment_rate) AS avg_repayment_rate, CAST(sum(default_flag) AS BIGINT) AS defaults,
  count(loan_id) AS total,
  CASE WHEN count(loan_id) = 0 THEN NULL ELSE sum(default_flag) / count(loan_id) END AS default_rate
FROM features GROUP BY branch_id"""

TOP_BRANCHES_BY_REPAYMENT_SQL = BRANCH_PERFORMANCE_SQL + """
ORDER BY avg_repayment_rate DESC NULLS LAST, branch_id LIMIT 10"""

BI_RISK_SUMMARY_SQL = _CTE + """
SELECT risk_segment, count(loan_id) AS count, avg(default_flag) AS default_rate
FROM features GROUP BY risk_segment"""

BI_PURPOSE_SUMMARY_SQL = _CTE + """
SELECT purpose, count(loan_id) AS total_loans, avg(current_loan_amount) AS avg_amount,
  avg(default_flag) AS default_rate
FROM features WHERE purpose IS NOT NULL GROUP BY purpose"""

BRANCH_GEO_SUMMARY_SQL = _CTE + """
SELECT branch_id, CAST(sum(default_flag) AS BIGINT) AS defaults, count(loan_id) AS total,
  CASE WHEN count(loan_id) = 0 THEN NULL ELSE sum(default_flag) / count(loan_id) END AS default_rate,
  max(branch_lat) AS branch_lat, max(branch_lon) AS branch_lon
FROM features GROUP BY branch_id"""

_APPROVAL_COLUMNS = """
  count(*) FILTER (WHERE loan_status IS NOT NULL AND lower(trim(loan_status)) <> 'rejected') AS approved,
  count(*) FILTER (WHERE lower(trim(loan_status)) = 'rejected') AS rejected"""

APPROVALS_BY_BRANCH_SQL = _CTE + f"""
SELECT branch_id, approved, rejected,
  CASE WHEN approved + rejected = 0 THEN NULL ELSE approved / (approved + rejected) END AS approval_rate
FROM (SELECT branch_id, {_APPROVAL_COLUMNS} FROM features GROUP BY branch_id)"""

APPROVAL_DEFAULT_TREND_SQL = _CTE + f"""
SELECT issue_month, approved, rejected,
  CASE WHEN approved + rejected = 0 THEN NULL ELSE approved / (approved + rejected) END AS approval_rate,
  defaults,
  CASE WHEN approved = 0 THEN NULL ELSE defaults / approved END AS default_rate
FROM (SELECT issue_month, {_APPROVAL_COLUMNS}, count(*) FILTER (WHERE default_flag = 1) AS defaults
      FROM features WHERE issue_month IS NOT NULL GROUP BY issue_month)"""

PORTFOLIO_KPIS_SQL = _CTE + """
SELECT count(loan_id) AS total_loans, 100.0 * avg(default_flag) AS default_pct,
  avg(current_loan_amount) AS avg_amount
FROM features"""

KPI_CUBE_SQL = _CTE + """
SELECT purpose, branch_id, risk_segment,
  CAST(grouping(purpose, branch_id, risk_segment) AS INTEGER) AS grouping_level,
  count(loan_id) AS total_loans, 100.0 * avg(default_flag) AS default_pct,
  avg(current_loan_amount) AS avg_amount
FROM features GROUP BY CUBE (purpose, branch_id, risk_segment)"""

MONTHLY_PORTFOLIO_TREND_SQL = _CTE + """
SELECT issue_month, count(*) AS rows, COALESCE(sum(current_loan_amount), 0.0) AS total_amount,
  CAST(sum(default_flag) AS BIGINT) AS defaults, avg(default_flag) AS default_rate,
  avg(CASE WHEN risk_segment = 'High' THEN 1.0 ELSE 0.0 END) AS high_risk_share
FROM features WHERE issue_month IS NOT NULL GROUP BY issue_month"""

PURPOSE_SEGMENT_MATRIX_SQL = _CTE + """
SELECT purpose, risk_segment, count(*) AS rows, CAST(sum(default_flag) AS BIGINT) AS defaults,
  sum(default_flag) / count(*) AS default_rate
FROM features WHERE purpose IS NOT NULL GROUP BY purpose, risk_segment"""

BRANCH_SCORECARD_SQL = _CTE + f"""
SELECT branch_id, count(loan_id) AS loans, COALESCE(sum(current_loan_amount), 0.0) AS total_disbursed,
  avg(repayment_rate) AS avg_repayment_rate, CAST(sum(default_flag) AS BIGINT) AS defaults,
  CASE WHEN count(loan_id) = 0 THEN NULL ELSE sum(default_flag) / count(loan_id) END AS default_rate,
  {_APPROVAL_COLUMNS},
  count(DISTINCT customer_id) AS customers, max(branch_lat) AS branch_lat, max(branch_lon) AS branch_lon
FROM features GROUP BY branch_id"""

STATUS_BY_BRANCH_SQL = _CTE + """
SELECT b.branch_id, s.loan_status,
  (SELECT count(f.loan_id) FROM features f
   WHERE f.branch_id = b.branch_id AND f.loan_status = s.loan_status) AS loans
FROM (SELECT DISTINCT branch_id FROM features) b,
     (SELECT DISTINCT loan_status FROM features WHERE loan_status IS NOT NULL) s"""

LOAN_TREND_BY_STATUS_SQL = _CTE + """
SELECT m.issue_month, s.loan_status,
  (SELECT count(*) FROM features f
   WHERE f.issue_month IS NOT DISTINCT FROM m.issue_month AND f.loan_status = s.loan_status) AS loans
FROM (SELECT DISTINCT issue_month FROM features) m,
     (SELECT DISTINCT loan_status FROM features WHERE loan_status IS NOT NULL) s"""
