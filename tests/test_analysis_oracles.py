"""Customer, distribution and quality jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from creditlens.operators import cleaning, customers, quality, stats
from creditlens.plans import analysis_jobs as jobs
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "customer_repayment_rate": (jobs.customer_repayment_rate_job, customers.CUSTOMER_REPAYMENT_RATE_SQL),
    "customer_risk_profile": (jobs.customer_risk_profile_job, customers.CUSTOMER_RISK_PROFILE_SQL),
    "repayment_history_risk": (jobs.repayment_history_risk_job, customers.REPAYMENT_HISTORY_RISK_SQL),
    "customer_branch_map": (jobs.customer_branch_map_job, customers.CUSTOMER_BRANCH_MAP_SQL),
    "customer_branch_exposure": (jobs.customer_branch_exposure_job, customers.CUSTOMER_BRANCH_EXPOSURE_SQL),
    "branch_dimension": (jobs.branch_dimension_job, cleaning.BRANCH_DIMENSION_SQL),
    "loan_amount_histogram": (jobs.loan_amount_histogram_job, stats.LOAN_AMOUNT_HISTOGRAM_SQL),
    "correlation_matrix": (jobs.correlation_matrix_job, stats.CORRELATION_MATRIX_SQL),
    "loan_amount_box_stats": (jobs.loan_amount_box_stats_job, stats.LOAN_AMOUNT_BOX_STATS_SQL),
    "numeric_imputation_stats": (jobs.numeric_imputation_stats_job, stats.NUMERIC_IMPUTATION_STATS_SQL),
    "loan_book_quality_profile": (jobs.loan_book_quality_profile_job, quality.LOAN_BOOK_QUALITY_PROFILE_SQL),
    "distinct_loan_rows": (jobs.distinct_loan_rows_job, quality.DISTINCT_LOAN_ROWS_SQL),
    "duplicate_loan_ids": (jobs.duplicate_loan_ids_job, quality.DUPLICATE_LOAN_IDS_SQL),
    "tenure_parse_map": (jobs.tenure_parse_map_job, quality.TENURE_PARSE_MAP_SQL),
    "term_parse_map": (jobs.term_parse_map_job, quality.TERM_PARSE_MAP_SQL),
    "status_default_map": (jobs.status_default_map_job, quality.STATUS_DEFAULT_MAP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    tables = data_dir(folder)
    actual = job(spark, tables).toPandas()
    expected = duck(tables).execute(sql).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top_customer_exposure(spark, folder):
    tables = data_dir(folder)
    actual = jobs.top_customer_exposure_job(spark, tables).toPandas()
    expected = duck(tables).execute(customers.TOP_CUSTOMER_EXPOSURE_SQL).df()
    assert_same_rows(actual, expected, ordered=True)
