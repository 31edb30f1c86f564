"""Early warnings of loans with long quiet stretches."""

from __future__ import annotations

from creditlens.operators import outlook


def test_quiet_months_are_neither_sorted_nor_gathered(spark):
    # Made-up updates of one loan: three busy months, then silence until another loan's update.
    rows = [(1, "a", "2020-01-05"), (2, "a", "2020-01-09"), (3, "a", "2020-02-03"), (4, "a", "2020-04-01"), (5, "b", "2020-08-02")]
    updates = spark.createDataFrame(rows, "update_id long, loan_id string, day string").selectExpr(
        "update_id", "loan_id", "'Current' loan_status", "cast(day as timestamp) event_time", "cast(day as timestamp) received_at"
    )
    found = outlook.early_warnings(updates)
    recent = [r.recent_updates for r in found.filter("loan_id = 'a'").orderBy("month").collect()]
    assert recent == [2, 3, 3, 2, 1, 1, 0, 0]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan and "Window" not in plan.split("Generate explode")[0]
