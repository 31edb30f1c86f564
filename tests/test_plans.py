"""Physical plans of the reports: no Python in the hot path, pruned scans."""

from __future__ import annotations

import re

import pytest

from creditlens.plans import analysis_jobs, report_jobs
from tests.conftest import data_dir

JOBS = [
    report_jobs.branch_performance_job,
    report_jobs.branch_scorecard_job,
    report_jobs.kpi_cube_job,
    report_jobs.status_by_branch_job,
    report_jobs.purpose_default_rate_job,
    analysis_jobs.customer_risk_profile_job,
    analysis_jobs.loan_amount_box_stats_job,
    analysis_jobs.duplicate_loan_ids_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(report_jobs.purpose_default_rate_job(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        cols = {field.split(":")[0] for field in schema.split(",")}
        assert "annual_income" not in cols and "loaded_at" not in cols and "tax_liens" not in cols


def test_branch_dimension_join_is_broadcast(spark):
    from creditlens.plans.inputs import clean_loan_rows

    plan = _plan(clean_loan_rows(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
