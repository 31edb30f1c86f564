"""Each report job against its DuckDB statement, on small and on odd tables."""

from __future__ import annotations

import pytest

from creditlens.operators import cleaning, features, reports
from creditlens.plans import inputs, report_jobs
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "clean_loan_book": (inputs.clean_loan_rows, cleaning.CLEAN_LOANS_SQL),
    "build_loan_features": (inputs.feature_rows, features.LOAN_FEATURES_SQL),
    "total_loans_by_branch": (report_jobs.total_loans_by_branch_job, reports.TOTAL_LOANS_BY_BRANCH_SQL),
    "customers_with_overdue": (report_jobs.customers_with_overdue_job, reports.CUSTOMERS_WITH_OVERDUE_SQL),
    "avg_loan_by_purpose": (report_jobs.avg_loan_by_purpose_job, reports.AVG_LOAN_BY_PURPOSE_SQL),
    "defaulted_loans_by_segment": (
        report_jobs.defaulted_loans_by_segment_job,
        reports.DEFAULTED_LOANS_BY_SEGMENT_SQL,
    ),
    "high_risk_customers": (report_jobs.high_risk_customers_job, reports.HIGH_RISK_CUSTOMERS_SQL),
    "purpose_default_rate": (report_jobs.purpose_default_rate_job, reports.PURPOSE_DEFAULT_RATE_SQL),
    "risk_segment_summary": (report_jobs.risk_segment_summary_job, reports.RISK_SEGMENT_SUMMARY_SQL),
    "branch_performance": (report_jobs.branch_performance_job, reports.BRANCH_PERFORMANCE_SQL),
    "bi_risk_summary": (report_jobs.bi_risk_summary_job, reports.BI_RISK_SUMMARY_SQL),
    "bi_purpose_summary": (report_jobs.bi_purpose_summary_job, reports.BI_PURPOSE_SUMMARY_SQL),
    "branch_geo_summary": (report_jobs.branch_geo_summary_job, reports.BRANCH_GEO_SUMMARY_SQL),
    "approvals_by_branch": (report_jobs.approvals_by_branch_job, reports.APPROVALS_BY_BRANCH_SQL),
    "approval_default_trend": (report_jobs.approval_default_trend_job, reports.APPROVAL_DEFAULT_TREND_SQL),
    "portfolio_kpis": (report_jobs.portfolio_kpis_job, reports.PORTFOLIO_KPIS_SQL),
    "kpi_cube": (report_jobs.kpi_cube_job, reports.KPI_CUBE_SQL),
    "monthly_portfolio_trend": (report_jobs.monthly_portfolio_trend_job, reports.MONTHLY_PORTFOLIO_TREND_SQL),
    "purpose_segment_matrix": (report_jobs.purpose_segment_matrix_job, reports.PURPOSE_SEGMENT_MATRIX_SQL),
    "branch_scorecard": (report_jobs.branch_scorecard_job, reports.BRANCH_SCORECARD_SQL),
    "status_by_branch": (report_jobs.status_by_branch_job, reports.STATUS_BY_BRANCH_SQL),
    "loan_trend_by_status": (report_jobs.loan_trend_by_status_job, reports.LOAN_TREND_BY_STATUS_SQL),
}

ORDERED = {
    "rank_branches_by_defaulters": (
        report_jobs.rank_branches_by_defaulters_job,
        reports.RANK_BRANCHES_BY_DEFAULTERS_SQL,
    ),
    "purpose_top10_default_rate": (
        report_jobs.purpose_top10_default_rate_job,
        reports.PURPOSE_TOP10_DEFAULT_RATE_SQL,
    ),
    "top_branches_by_repayment": (
        report_jobs.top_branches_by_repayment_job,
        reports.TOP_BRANCHES_BY_REPAYMENT_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    tables = data_dir(folder)
    actual = job(spark, tables).toPandas()
    expected = duck(tables).execute(sql).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_report_matches_sql(spark, name, folder):
    job, sql = ORDERED[name]
    tables = data_dir(folder)
    actual = job(spark, tables).toPandas()
    expected = duck(tables).execute(sql).df()
    assert_same_rows(actual, expected, ordered=True)
