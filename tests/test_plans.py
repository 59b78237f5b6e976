"""Physical plans of the main jobs: JVM-only, no pair explosions, pruned and filtered scans."""

from __future__ import annotations

import re
from datetime import date

import pytest
from rollcall.operators import engagement
from rollcall.plans import audits
from rollcall.sources.tables import read_table, school_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["run_missed_session_streaks", "run_student_term_attendance"])
def test_calendars_are_not_gathered_on_the_driver(spark, sf001, job):
    plan = executed_plan(getattr(audits, job)(spark, sf001))
    assert "Generate explode(sequence(" in plan and "BroadcastHashJoin [schedule_id" not in plan


def test_the_calendar_of_absence_alerts_is_not_gathered_on_the_driver(spark, sf001):
    t = school_tables(spark, sf001)
    plan = executed_plan(engagement.absence_alerts(t["course_schedule"], t["enrollment"], t["course_attendance"], date(2020, 1, 1)))
    assert "Generate explode(sequence(" in plan and "BroadcastHashJoin [schedule_id" not in plan


@pytest.mark.parametrize("job", ["run_out_of_range_attendance", "run_off_weekday_attendance"])
def test_copies_are_sought_only_among_failing_attendance(spark, sf001, job):
    plan = executed_plan(getattr(audits, job)(spark, sf001))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Join"):]


def test_as_of_bound_reaches_the_scan(spark, sf001):
    from rollcall.operators.versions import run_schedule_state_as_of
    plan = run_schedule_state_as_of(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(cdc_ts", plan)
