"""The staged batch run: outputs, rerun safety and failure reporting."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from creditlens.plans import stages
from creditlens.plans.inputs import feature_rows
from creditlens.sources.tables import read_loan_book
from tests.conftest import data_dir


def test_full_run_writes_every_output_and_reruns(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = data_dir("sf0.001")
    first = {r.report: r.rows for r in stages.full_refresh_run(spark, tables, out).collect()}
    loans = spark.read.parquet(os.path.join(tables, "loan_book.parquet")).count()
    assert first["clean_loans"] == first["loan_features"] == first["bi_loan_dataset"] == loans
    assert first["classification_report"] == 5 and first["metrics_summary"] == 1 and first["confusion_matrix"] == 4
    assert first["correlation_matrix"] == 400 and first["loan_amount_histogram"] == 50
    assert "model" in first and first["model"] is None
    run1 = stages.latest_run(spark, out)
    pivot = spark.read.option("header", True).csv(f"{run1}/reports/status_by_branch")
    statuses = [r[0] for r in spark.read.parquet(os.path.join(tables, "loan_book.parquet")).select("loan_status").distinct().collect() if r[0] is not None]
    assert pivot.columns[0] == "branch_id" and len(pivot.columns) == 1 + len(statuses)
    scored = spark.read.parquet(f"{run1}/bi_loan_dataset")
    assert "default_probability" in scored.columns
    probs = scored.groupBy("default_flag").avg("default_probability").collect()
    means = {r[0]: r[1] for r in probs}
    assert means[1] > means[0]
    second = {r.report: r.rows for r in stages.full_refresh_run(spark, tables, out).collect()}
    assert second == first
    assert stages.latest_run(spark, out) != run1


def test_failure_names_the_stage(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(data_dir("sf0.001"), "loan_book.parquet"), tables)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(stages.StageFailed) as err:
        stages.full_refresh_run(spark, tables, out)
    assert err.value.stage == "clean"
    assert not os.path.exists(os.path.join(out, "latest_run"))


def test_export_without_model_leaves_rows_unchanged(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stages.run_stages(spark, data_dir("sf0.001"), out, last="features")
    written = dict(stages.export_stage(spark, out))
    dataset = spark.read.parquet(os.path.join(out, "bi_loan_dataset"))
    assert "default_probability" not in dataset.columns
    assert written["bi_loan_dataset"] == spark.read.parquet(os.path.join(out, "loan_features")).count()


def test_month_partitioned_features_prune(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stages.run_stages(spark, data_dir("sf0.001"), out, last="clean")
    stages.features_stage(spark, out, partition_by_month=True)
    feats = spark.read.parquet(os.path.join(out, "loan_features"))
    one = feats.filter("issue_month = '2022-03'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(issue_month" in plan and "2022-03" in plan
    flat = spark.read.parquet(os.path.join(out, "clean_loans"))
    assert one.count() == flat.filter("date_format(issue_date, 'yyyy-MM') = '2022-03'").count()
    assert feats.columns[-1] == "issue_month"


def test_a_grown_loan_book_is_scored_whole_and_earlier_tables_still_read(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    book = read_loan_book(spark, data_dir("sf0.001"))
    book.limit(300).write.parquet(f"{tables}/loan_book.parquet")
    clean = stages.clean_loan_book_job(spark, tables)
    first = stages.score_portfolio_job(spark, tables)
    assert first.count() == 300
    path = stages.current_model(spark, tables)
    assert stages.current_model(spark, tables) == path
    book.limit(500).write.mode("append").parquet(f"{tables}/loan_book.parquet")
    spark.catalog.refreshByPath(tables)
    assert stages.clean_loan_book_job(spark, tables).count() == stages.score_portfolio_job(spark, tables).count() == 800
    assert stages.current_model(spark, tables) != path
    assert clean.count() == first.count() == 300


def test_validation_scores_are_computed_once(spark):
    scores = stages.validation_scores(spark, data_dir("sf0.001"), ["purpose"])
    assert scores.columns == ["purpose", "label", "prediction", "probability"]
    assert scores.inputFiles() and all("/validation-scores-" in f for f in scores.inputFiles())


def test_scoring_after_training_uses_the_features_just_written(spark, monkeypatch):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_loan_book(spark, data_dir("sf0.001")).limit(300).write.parquet(f"{tables}/loan_book.parquet")
    built = []
    monkeypatch.setattr(stages, "feature_rows", lambda *args: built.append(args) or feature_rows(*args))
    first = stages.score_portfolio_job(spark, tables)
    assert not built
    second = stages.score_portfolio_job(spark, tables)
    assert len(built) == 1 and first.columns == second.columns
    assert first.count() == 300 and first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_the_clean_stage_takes_branches_from_the_loans_it_wrote(spark, monkeypatch):
    monkeypatch.setattr(stages, "with_branch", lambda *args: pytest.fail("customer ids are hashed again"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert dict(stages.clean_stage(spark, data_dir("sf0.001"), out))["clean_holdout"] > 0
