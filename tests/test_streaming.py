"""Streaming jobs against batch statements of the same results, with restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from creditlens.functions import default_flag
from creditlens.operators import refresh
from creditlens.plans.inputs import feature_rows
from creditlens.sources.tables import STATUS_UPDATES_SCHEMA, read_loan_book, read_status_updates
from creditlens.streaming import feature_refresh as fr
from creditlens.streaming import status_feed as sf
from tests.conftest import assert_same_rows, data_dir, land_in_order


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _expected_counts(u):
    return (
        u.dropDuplicates(["update_id"])
        .filter(F.col("loan_status").isNotNull())
        .groupBy("loan_status")
        .agg(F.count(F.lit(1)).alias("updates"))
    )


def _expected_daily(u):
    ok = F.col("received_at") <= F.col("event_time") + F.expr("INTERVAL 35 DAYS")
    return (
        u.dropDuplicates(["update_id"])
        .filter(ok)
        .groupBy(F.to_date("event_time").alias("event_day"), default_flag("loan_status").alias("default_flag"))
        .agg(F.count(F.lit(1)).alias("updates"))
    )


def _expected_alerts(u):
    first = F.min_by(F.struct("update_id", "event_time", "received_at", "loan_status"), F.struct("event_time", "update_id"))
    return (
        u.filter(default_flag("loan_status") == 1)
        .groupBy("loan_id")
        .agg(first.alias("a"))
        .select("loan_id", "a.update_id", "a.event_time", "a.received_at", "a.loan_status")
    )


def _expected_audit(u):
    per = u.groupBy(F.to_date("received_at").alias("received_day"), "update_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.bool_or(F.col("received_at") > F.col("event_time") + F.expr("INTERVAL 1 HOUR")).alias("late"),
        F.bool_or(F.col("received_at") < F.col("event_time")).alias("skewed"),
    )
    return per.groupBy("received_day").agg(
        F.sum("c").cast("long").alias("deliveries"),
        F.sum(F.col("c") - 1).cast("long").alias("redeliveries"),
        F.count_if("late").alias("late"),
        F.count_if("skewed").alias("skewed"),
    )


def test_status_streams_match_batch(spark):
    tables = data_dir("sf0.001")
    u = read_status_updates(spark, tables)
    src = land_in_order(u, "received_at", 4, _scratch() + "/feed")
    out = _scratch()
    got = sf.run_latest_loan_status(spark, src, out, 1).toPandas()
    assert_same_rows(got, refresh.latest_status(u).toPandas())
    assert_same_rows(sf.run_status_counts(spark, src, out, 1).toPandas(), _expected_counts(u).toPandas())
    assert_same_rows(sf.run_daily_status_events(spark, src, out, 1).toPandas(), _expected_daily(u).toPandas())
    assert_same_rows(sf.run_first_default_alerts(spark, src, out, 1).toPandas(), _expected_alerts(u).toPandas())
    assert_same_rows(sf.run_late_update_audit(spark, src, out, 1).toPandas(), _expected_audit(u).toPandas())


def test_restart_neither_loses_nor_repeats(spark):
    tables = data_dir("odd")
    u = read_status_updates(spark, tables)
    feed = _scratch() + "/feed"
    ranked = u.withColumn("_half", F.ntile(2).over(Window.orderBy("received_at")))
    out = _scratch()
    ranked.filter("_half = 1").drop("_half").write.parquet(feed)
    sf.run_status_counts(spark, feed, out)
    sf.run_latest_loan_status(spark, feed, out)
    sf.run_late_update_audit(spark, feed, out)
    # Second load arrives; the same checkpoints resume after the first.
    ranked.filter("_half = 2").drop("_half").write.mode("append").parquet(feed)
    assert_same_rows(sf.run_status_counts(spark, feed, out).toPandas(), _expected_counts(u).toPandas())
    assert_same_rows(sf.run_latest_loan_status(spark, feed, out).toPandas(), refresh.latest_status(u).toPandas())
    assert_same_rows(sf.run_late_update_audit(spark, feed, out).toPandas(), _expected_audit(u).toPandas())
    # A rerun with nothing new changes nothing.
    assert_same_rows(sf.run_status_counts(spark, feed, out).toPandas(), _expected_counts(u).toPandas())


def test_late_older_event_never_overwrites(spark):
    # Made-up updates for one loan: the newer event arrives first.
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [
        (1, "L1", "Current", t0, t0, "servicing"),
        (2, "L1", "Charged Off", t0 + dt.timedelta(days=5), t0 + dt.timedelta(days=5), "collections"),
        (2, "L1", "Charged Off", t0 + dt.timedelta(days=5), t0 + dt.timedelta(days=5), "collections"),
        (3, "L1", "Late (31-120 days)", t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=9), "servicing"),
        (4, "L2", None, t0, t0, "manual"),
    ]
    df = spark.createDataFrame(rows, STATUS_UPDATES_SCHEMA)
    feed = _scratch() + "/feed"
    land_in_order(df, "received_at", 3, feed)
    out = _scratch()
    latest = sf.run_latest_loan_status(spark, feed, out, 1).collect()
    assert [(r.loan_id, r.update_id, r.default_flag) for r in latest] == [("L1", 2, 1)]
    alerts = sf.run_first_default_alerts(spark, feed, out, 1).collect()
    assert [(r.loan_id, r.update_id) for r in alerts] == [("L1", 3)]
    counts = {r.loan_status: r.updates for r in sf.run_status_counts(spark, feed, out, 1).collect()}
    assert counts == {"Current": 1, "Charged Off": 1, "Late (31-120 days)": 1}


def test_old_copies_future_events_and_feeds_without_defaults(spark):
    # Made-up updates: one is delivered again after eight days, one claims to come from the future.
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    days = lambda n: t0 + dt.timedelta(days=n)
    rows = [
        (1, "L1", "Current", t0, t0, "servicing"),
        (2, "L2", "Current", days(150), days(1), "servicing"),
        (3, "L3", "Current", days(2), days(3), "servicing"),
        (1, "L1", "Current", t0, days(8), "servicing"),
        (4, "L4", "Fully Paid", days(3), days(37), "servicing"),
        (5, "L5", "Fully Paid", days(3), days(39), "servicing"),
    ]
    feed, out = _scratch() + "/feed", _scratch()
    land_in_order(spark.createDataFrame(rows, STATUS_UPDATES_SCHEMA), "received_at", 6, feed)
    counts = {r.loan_status: r.updates for r in sf.run_status_counts(spark, feed, out, 1).collect()}
    assert counts == {"Current": 3, "Fully Paid": 2}
    daily = {(r.event_day - t0.date()).days: r.updates for r in sf.run_daily_status_events(spark, feed, out, 1).collect()}
    assert daily == {0: 1, 150: 1, 2: 1, 3: 1}
    # The feed has reached day 37, so updates of days 2 and later may still arrive in time.
    assert [((r.event_day - t0.date()).days, r.updates) for r in sf.released_days(spark, out).collect()] == [(0, 1)]
    assert sf.run_first_default_alerts(spark, feed, out, 1).count() == 0


def test_incremental_features_equal_full_rebuild(spark):
    tables = data_dir("odd")
    loans = read_loan_book(spark, tables)
    src = _scratch() + "/loads"
    out = _scratch()
    ranked = loans.withColumn("_part", F.ntile(3).over(Window.orderBy("loaded_at")))
    ranked.filter("_part = 1").drop("_part").write.parquet(src)
    fr.run_incremental_features(spark, src, out)
    ranked.filter("_part > 1").drop("_part").write.mode("append").parquet(src)
    got = fr.run_incremental_features(spark, src, out, 1).toPandas()
    assert_same_rows(got, feature_rows(spark, tables).toPandas())


def test_continuous_run_shares_checkpoint_with_drain(spark):
    tables = data_dir("sf0.001")
    u = read_status_updates(spark, tables)
    feed = land_in_order(u, "received_at", 2, _scratch() + "/feed")
    out = _scratch()
    query = sf.start_status_stream(spark, "status_counts", feed, out, processing_time="1 second")
    query.processAllAvailable()
    query.stop()
    # Draining afterwards finds nothing new and leaves the same table.
    assert_same_rows(sf.run_status_counts(spark, feed, out).toPandas(), _expected_counts(u).toPandas())


def test_compaction_keeps_the_table(spark):
    tables = data_dir("sf0.001")
    u = read_status_updates(spark, tables)
    feed = _scratch() + "/feed"
    out = _scratch()
    ranked = u.withColumn("_half", F.ntile(2).over(Window.orderBy("received_at")))
    ranked.filter("_half = 1").drop("_half").write.parquet(feed)
    sf.run_latest_loan_status(spark, feed, out)
    first = sf.compact(spark, "loan_status", out)
    assert first is not None
    ranked.filter("_half = 2").drop("_half").write.mode("append").parquet(feed)
    got = sf.run_latest_loan_status(spark, feed, out).toPandas()
    assert_same_rows(got, refresh.latest_status(u).toPandas())
    assert sf.compact(spark, "loan_status", out) > first
    assert_same_rows(sf.status_table(spark, "loan_status", out).toPandas(), refresh.latest_status(u).toPandas())


def test_vintage_curve_small(spark):
    from creditlens.operators.refresh import first_default_events, vintage_default_curve

    # Made-up loans of two cohorts and their status events.
    loans = spark.createDataFrame(
        [
            ("A", dt.date(2024, 1, 15), "2024-01"),
            ("B", dt.date(2024, 1, 31), "2024-01"),
            ("C", dt.date(2024, 1, 20), "2024-01"),
            ("D", dt.date(2024, 2, 1), "2024-02"),
        ],
        "loan_id string, issue_date date, issue_month string",
    )
    t = dt.datetime
    events = spark.createDataFrame(
        [
            (1, "A", "Charged Off", t(2024, 3, 14, 9), t(2024, 3, 14, 9), "servicing"),
            (2, "A", "Late", t(2024, 2, 20, 9), t(2024, 2, 20, 9), "servicing"),
            (3, "B", "Default", t(2024, 2, 29, 9), t(2024, 2, 29, 9), "servicing"),
            (4, "C", "Current", t(2024, 5, 1, 9), t(2024, 5, 1, 9), "servicing"),
            (5, "D", "In Collection", t(2024, 1, 25, 9), t(2024, 1, 25, 9), "manual"),
        ],
        STATUS_UPDATES_SCHEMA,
    )
    got = [
        (r.issue_month, r.months_on_book, r.defaults, r.cumulative_defaults, r.cohort_loans)
        for r in vintage_default_curve(loans, first_default_events(events)).collect()
    ]
    assert got == [("2024-01", 1, 2, 2, 3), ("2024-02", 0, 1, 1, 1)]


def test_audit_compaction_keeps_counts(spark):
    tables = data_dir("odd")
    u = read_status_updates(spark, tables)
    feed = _scratch() + "/feed"
    out = _scratch()
    ranked = u.withColumn("_half", F.ntile(2).over(Window.orderBy("received_at")))
    ranked.filter("_half = 1").drop("_half").write.parquet(feed)
    sf.run_late_update_audit(spark, feed, out)
    assert sf.compact(spark, "delivery_audit", out) is not None
    ranked.filter("_half = 2").drop("_half").write.mode("append").parquet(feed)
    assert_same_rows(sf.run_late_update_audit(spark, feed, out).toPandas(), _expected_audit(u).toPandas())


def test_roll_rate_small(spark):
    from creditlens.operators.refresh import roll_rate_matrix

    t = dt.datetime
    # Made-up status events of two loans over three months.
    events = spark.createDataFrame(
        [
            (1, "A", "Current", t(2024, 1, 5), t(2024, 1, 5), "servicing"),
            (2, "A", "Late (31-120 days)", t(2024, 2, 10), t(2024, 2, 10), "servicing"),
            (3, "A", "Current", t(2024, 2, 3), t(2024, 2, 20), "servicing"),
            (4, "B", "Current", t(2024, 2, 1), t(2024, 2, 1), "servicing"),
            (5, "B", "Fully Paid", t(2024, 3, 31, 23), t(2024, 4, 1), "servicing"),
            (6, "B", None, t(2024, 3, 1), t(2024, 3, 1), "manual"),
        ],
        STATUS_UPDATES_SCHEMA,
    )
    got = [(r.month, r.from_bucket, r.to_bucket, r.loans) for r in roll_rate_matrix(events).collect()]
    assert got == [
        ("2024-02", "current", "default", 1),
        ("2024-03", "current", "paid", 1),
        ("2024-03", "default", "default", 1),
    ]
