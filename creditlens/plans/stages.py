"""The six batch stages, from raw tables to BI exports, and the full run.

Each stage reads only what the previous stages wrote under an output
folder and writes its own tables there (Parquet for loan-grain tables,
single CSV files for bounded reports a BI tool opens). Writing each stage
cuts the lineage, so a lost executor recomputes at most one stage.

Every run writes into a fresh folder, so a table that an earlier run
returned stays readable. ``full_refresh_run`` adds its folder to the
``latest_run`` log only after all stages succeeded, so readers never see a
partial, stale or mixed set of outputs, and a rerun simply starts over.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.config import MODEL_CATEGORICAL, MODEL_NUMERIC
from creditlens.operators import metrics, model, reports, stats
from creditlens.operators.cleaning import branch_dimension, clean_holdout, clean_loans, with_branch
from creditlens.operators.features import loan_features
from creditlens.plans.inputs import feature_rows
from creditlens.session import default_output_dir
from creditlens.sources import csv_feed
from creditlens.sources.sinks import read_report, saved, write_table
from creditlens.sources.tables import read_holdout_feed, read_loan_book, table_path


class StageFailed(RuntimeError):
    """A stage of the batch run failed; ``stage`` names it."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def output_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _write_report(df: DataFrame, out_dir: str, name: str, bounded: bool = False) -> tuple[str, int]:
    written = write_table(df, output_path(out_dir, f"reports/{name}"), fmt="csv", single_file=bounded)
    return name, written.count()


def _outputs(spark: SparkSession, rows: list[tuple[str, int | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "report string, rows long")


# --- stage 1 ----------------------------------------------------------------


def clean_stage(spark: SparkSession, tables_dir: str, out_dir: str) -> list[tuple[str, int]]:
    """Clean loan_book and the holdout feed; write clean_loans, clean_holdout
    and the holdout quarantine."""
    raw = read_loan_book(spark, tables_dir)
    clean = write_table(clean_loans(raw), output_path(out_dir, "clean_loans"))
    holdout = ingest_holdout(spark, tables_dir, out_dir, clean)
    return [("clean_loans", clean.count()), ("clean_holdout", holdout.count())]


def ingest_holdout(spark: SparkSession, tables_dir: str, out_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Parse, quarantine, clean and write the holdout feed; return the clean rows.

    The branches are those of the loan book. ``clean``, its clean loans if
    they are written already, saves hashing every customer id again.
    """
    feed = read_holdout_feed(spark, tables_dir)
    bad = csv_feed.colliding_files(feed).collect()
    if bad:
        raise ValueError("holdout header names collide after normalization in: " + ", ".join(sorted(r[0] for r in bad)))
    write_table(csv_feed.feed_rejects(feed), output_path(out_dir, "holdout_rejects"))
    dim = branch_dimension(with_branch(read_loan_book(spark, tables_dir)) if clean is None else clean)
    return write_table(clean_holdout(csv_feed.parse_feed(feed), dim), output_path(out_dir, "clean_holdout"))


# --- stage 2 ----------------------------------------------------------------


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(output_path(out_dir, "clean_loans"))


def features_stage(spark: SparkSession, out_dir: str, partition_by_month: bool = False) -> list[tuple[str, int]]:
    """Derive the features of every clean loan; write loan_features."""
    clean = read_clean(spark, out_dir)
    part = ["issue_month"] if partition_by_month else None
    feats = write_table(loan_features(clean), output_path(out_dir, "loan_features"), partition_by=part)
    return [("loan_features", feats.count())]


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(output_path(out_dir, "loan_features"))


# --- stage 3 ----------------------------------------------------------------

EXPLORATORY_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "purpose_top10_default_rate": reports.purpose_top10_default_rate,
    "risk_segment_summary": reports.risk_segment_summary,
    "branch_performance": reports.branch_performance,
    "loan_amount_histogram": stats.loan_amount_histogram,
    "correlation_matrix": stats.correlation_matrix,
}


def exploratory_stage(spark: SparkSession, out_dir: str) -> list[tuple[str, int]]:
    """Write the five exploration reports."""
    feats = read_features(spark, out_dir)
    return [_write_report(fn(feats), out_dir, name) for name, fn in EXPLORATORY_REPORTS.items()]


# --- stage 4 ----------------------------------------------------------------


def sql_reports_stage(spark: SparkSession, out_dir: str) -> list[tuple[str, int]]:
    """Write the nine portfolio reports; the two status reports as pivots."""
    feats = read_features(spark, out_dir)
    statuses = reports.observed_statuses(feats)
    return [
        _write_report(reports.total_loans_by_branch(feats), out_dir, "total_loans_by_branch", bounded=True),
        _write_report(reports.customers_with_overdue(feats), out_dir, "customers_with_overdue"),
        _write_report(reports.avg_loan_by_purpose(feats), out_dir, "avg_loan_by_purpose"),
        _write_report(reports.defaulted_loans_by_segment(feats), out_dir, "defaulted_loans_by_segment", bounded=True),
        _write_report(reports.rank_branches_by_defaulters(feats), out_dir, "rank_branches_by_defaulters", bounded=True),
        _write_report(reports.status_by_branch_pivot(feats, statuses), out_dir, "status_by_branch"),
        _write_report(reports.high_risk_customers(feats), out_dir, "high_risk_customers"),
        _write_report(reports.loan_trend_by_status_pivot(feats, statuses), out_dir, "loan_trend_by_status"),
        _write_report(reports.branch_geo_summary(feats), out_dir, "branch_geo_summary", bounded=True),
    ]


# --- stage 5 ----------------------------------------------------------------


def model_path(out_dir: str) -> str:
    return output_path(out_dir, "model")


def train_stage(spark: SparkSession, out_dir: str) -> list[tuple[str, int | None]]:
    """Split, fit and save the default model; write validation metrics."""
    feats = read_features(spark, out_dir)
    # The split looks at all columns, but only through two hashes; with these, its passes read no other columns than the model's.
    cols = [c for c in (*MODEL_NUMERIC, *MODEL_CATEGORICAL, model.LABEL, "branch_id") if c in feats.columns]
    hashed = saved(model.with_split_hashes(feats).select(*cols, "_h1", "_h2"), "split-hashes")
    split = write_table(model.stratified_split(hashed), output_path(out_dir, "model_split"))
    fitted = model.fit_default_model(split.filter(F.col("split") == "train"))
    fitted.write().overwrite().save(model_path(out_dir))
    scored = write_table(
        model.predict(fitted, split.filter(F.col("split") == "validation"), keep=["branch_id"]),
        output_path(out_dir, "validation_scores"),
    )
    report = metrics.classification_report(scored)
    auc = metrics.roc_auc(scored, "probability")
    summary = spark.createDataFrame([(auc,)], "roc_auc double")
    return [
        _write_report(report, out_dir, "classification_report", bounded=True),
        _write_report(summary, out_dir, "metrics_summary", bounded=True),
        _write_report(metrics.confusion_matrix(scored), out_dir, "confusion_matrix", bounded=True),
        ("model", None),
    ]


# --- stage 6 ----------------------------------------------------------------


def export_stage(spark: SparkSession, out_dir: str, saved_model: str | None = None) -> list[tuple[str, int]]:
    """Score every loan with the saved model, by default that of the same run; write the BI tables."""
    feats = read_features(spark, out_dir)
    scored = model.score_portfolio(feats, saved_model or model_path(out_dir))
    loans = write_table(scored, output_path(out_dir, "bi_loan_dataset"))
    return [
        ("bi_loan_dataset", loans.count()),
        _write_report(reports.bi_risk_summary(feats), out_dir, "bi_risk_summary", bounded=True),
        _write_report(reports.bi_purpose_summary(feats), out_dir, "bi_purpose_summary"),
    ]


# --- runs -------------------------------------------------------------------


def run_stages(spark: SparkSession, tables_dir: str, out_dir: str, last: str = "export") -> list[tuple[str, int | None]]:
    """Run the stages in order up to ``last``; stop at the first failure."""
    order: list[tuple[str, Callable[[], list]]] = [
        ("clean", lambda: clean_stage(spark, tables_dir, out_dir)),
        ("features", lambda: features_stage(spark, out_dir)),
        ("exploratory", lambda: exploratory_stage(spark, out_dir)),
        ("sql_reports", lambda: sql_reports_stage(spark, out_dir)),
        ("train", lambda: train_stage(spark, out_dir)),
        ("export", lambda: export_stage(spark, out_dir)),
    ]
    written: list[tuple[str, int | None]] = []
    for name, stage in order:
        try:
            written += stage()
        except Exception as exc:
            raise StageFailed(name, exc) from exc
        if name == last:
            break
    return written


def new_run_dir(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """A folder that no other run uses; later runs have names that sort behind it."""
    root = out_dir or default_output_dir(spark, tables_dir)
    return output_path(root, f"runs/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def publish_run(spark: SparkSession, log: str, run_dir: str) -> None:
    """Append a finished run to a log of runs; nothing in it is ever rewritten, so it always reads."""
    spark.createDataFrame([(run_dir,)], "value string").coalesce(1).write.mode("append").text(log)


def full_refresh_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all six stages into a new run folder and publish it as the latest
    run on success. Returns one row per written output."""
    root = out_dir or default_output_dir(spark, tables_dir)
    run_dir = new_run_dir(spark, tables_dir, root)
    written = run_stages(spark, tables_dir, run_dir)
    publish_run(spark, output_path(root, "latest_run"), run_dir)
    return _outputs(spark, written)


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the last successful full run under ``out_dir``."""
    return spark.read.text(output_path(out_dir, "latest_run")).agg(F.max("value")).first()[0]


# --- single-stage jobs over a tables folder ---------------------------------


def build_features(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Stages one and two for the loan book as it now stands."""
    write_table(clean_loans(read_loan_book(spark, tables_dir)), output_path(out, "clean_loans"))
    features_stage(spark, out)
    return read_features(spark, out)


def clean_loan_book_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one: write and return the clean loan table."""
    out = new_run_dir(spark, tables_dir)
    return write_table(clean_loans(read_loan_book(spark, tables_dir)), output_path(out, "clean_loans"))


def build_loan_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages one and two: write the clean and feature tables; return features."""
    return build_features(spark, tables_dir, new_run_dir(spark, tables_dir))


def ingest_holdout_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, quarantine, clean and write the holdout feed; return the clean rows."""
    return ingest_holdout(spark, tables_dir, new_run_dir(spark, tables_dir))


def exploratory_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages one to three; returns the reports written with their row counts."""
    out = new_run_dir(spark, tables_dir)
    build_features(spark, tables_dir, out)
    return _outputs(spark, exploratory_stage(spark, out))


def sql_style_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages one, two and four; returns the reports written with their row counts."""
    out = new_run_dir(spark, tables_dir)
    build_features(spark, tables_dir, out)
    return _outputs(spark, sql_reports_stage(spark, out))


def loan_book_version(spark: SparkSession, tables_dir: str) -> str:
    """Changes whenever a file of the loan book is added, removed or rewritten."""
    # One row per file; the contents are not selected, so no file is opened.
    files = spark.read.format("binaryFile").load(table_path(tables_dir, "loan_book"))
    names = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count("*"), F.coalesce(F.sum(names), F.lit(0))).first()
    return f"{found[0]}-{found[1]}"


def train_run(spark: SparkSession, tables_dir: str) -> str:
    """Stages one, two and five in a new run folder; the model is saved for this state of the loan book."""
    out = new_run_dir(spark, tables_dir)
    version = loan_book_version(spark, tables_dir)
    build_features(spark, tables_dir, out)
    train_stage(spark, out)
    publish_run(spark, output_path(default_output_dir(spark, tables_dir), f"models/{version}"), out)
    return out


def model_run(spark: SparkSession, tables_dir: str) -> tuple[str, bool]:
    """Run folder of the model saved for the loan book as it now stands, and whether it had to be trained just now."""
    log = output_path(default_output_dir(spark, tables_dir), f"models/{loan_book_version(spark, tables_dir)}")
    if model.path_exists(spark, log):
        return spark.read.text(log).agg(F.max("value")).first()[0], False
    return train_run(spark, tables_dir), True


def current_model(spark: SparkSession, tables_dir: str) -> str:
    """Path of the model saved for the loan book as it now stands; it is trained first if there is none."""
    return model_path(model_run(spark, tables_dir)[0])


def train_default_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages one, two and five; returns the validation classification report."""
    return read_report(
        spark,
        output_path(train_run(spark, tables_dir), "reports/classification_report"),
        "label string, precision double, recall double, f1 double, support double",
    )


def export_bi_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages one, two and six, with the model saved for this loan book."""
    path = current_model(spark, tables_dir)
    out = new_run_dir(spark, tables_dir)
    build_features(spark, tables_dir, out)
    return _outputs(spark, export_stage(spark, out, path))


def score_portfolio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan's features with the default probability that the model saved for this loan book gives it, written."""
    run, trained = model_run(spark, tables_dir)
    # Training has just written the features of every loan.
    feats = read_features(spark, run) if trained else feature_rows(spark, tables_dir)
    scored = model.score_portfolio(feats, model_path(run))
    return write_table(scored, output_path(new_run_dir(spark, tables_dir), "scored_loans"))


def default_model_coefficients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the default model; returns its intercept and one coefficient per input."""
    fitted = PipelineModel.load(model_path(train_run(spark, tables_dir)))
    return spark.createDataFrame(model.model_terms(fitted), "term_name string, coefficient double")


def score_holdout_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows scored by the model saved for this loan book, written."""
    run, trained = model_run(spark, tables_dir)
    fitted = PipelineModel.load(model_path(run))
    out = new_run_dir(spark, tables_dir)
    clean = read_clean(spark, run) if trained else None
    scored = model.score(fitted, loan_features(ingest_holdout(spark, tables_dir, out, clean)))
    cols = ["feed_file", "line_no", "loan_id", "customer_id", "risk_segment", "default_probability"]
    return write_table(scored.select(*cols), output_path(out, "scored_holdout"))


def full_refresh_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch run from raw tables to BI exports."""
    return full_refresh_run(spark, tables_dir)


def validation_scores(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    """The validation rows of the loan book, scored by the model that has not seen them."""
    fitted = PipelineModel.load(current_model(spark, tables_dir))
    split = model.stratified_split(feature_rows(spark, tables_dir))
    # Written, since some reports look at the scores several times.
    return saved(model.predict(fitted, split.filter(F.col("split") == "validation"), keep=keep), "validation-scores")


def validation_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed default rate of the validation rows, in ten bins."""
    return metrics.calibration_bins(validation_scores(spark, tables_dir, []))


def branch_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, predicted against observed default rate of the validation rows."""
    return metrics.calibration_by_group(validation_scores(spark, tables_dir, ["branch_id"]), "branch_id")


def purpose_model_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purpose, how much more often the riskiest tenth by the model defaults than the rest."""
    return metrics.lift_by_group(feature_rows(spark, tables_dir), validation_scores(spark, tables_dir, ["purpose"]), "purpose")
