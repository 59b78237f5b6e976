"""Tables stored for joins without a shuffle, and snapshots compared by their digests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.operators import digests
from rollcall.operators.snapshot import snapshot_diff
from rollcall.plans import cdc, presence
from rollcall.session import work_path
from rollcall.sources.tables import read_table
from tests.compare import rows_of

D = dt.date


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_presence_counts_days_of_enrolled_and_other_students(spark):
    attendance = spark.createDataFrame(
        [(1, 7, D(2024, 1, 8)), (1, 7, D(2024, 1, 1)), (1, 7, D(2024, 1, 1)), (3, 7, None), (None, 7, D(2024, 1, 1)), (1, None, D(2024, 1, 1))],
        "student_id long, schedule_id long, attend_dt date")
    enrollment = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (None, 7)], "student_id long, schedule_id long")
    stored = presence.store_by_student(attendance, enrollment, "presence_case_", work_path(spark, "presence"), buckets=4)
    assert {tuple(row) for row in presence.student_presence(*stored).collect()} == {
        (7, 1, True, 2, D(2024, 1, 1), D(2024, 1, 8)), (7, 2, True, 0, None, None), (7, 3, False, 0, None, None)}


def test_stored_tables_join_without_an_exchange(spark, sf001):
    given = read_table(spark, sf001, "course_attendance"), read_table(spark, sf001, "enrollment")
    stored = presence.store_by_student(*given, "presence_plan_", work_path(spark, "presence"), buckets=8)
    assert "Exchange" in executed_plan(presence.student_presence(*given))
    assert "Exchange" not in executed_plan(presence.student_presence(*stored))


@pytest.fixture(scope="module")
def snapshots(spark):
    """A table of 20,000 rows, and a later state of it with one row changed, one gone and one new."""
    old = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("part"), F.lit(None).cast("long").alias("slice"))
    swapped = F.col("id") == 5  # the same values in other columns
    new = (old.where("id <> 9").select("id", F.when(~swapped, F.col("part")).alias("part"), F.when(swapped, F.col("part")).alias("slice"))
           .unionByName(spark.createDataFrame([(20_000, 1, 1)], old.schema)))
    paths = []
    for df in (old, new):
        paths.append(work_path(spark, "snapshot"))
        digests.store_snapshot(df, paths[-1])
    return old, new, *paths


def test_only_slices_with_a_change_are_read(spark, snapshots):
    old, new, old_path, new_path = snapshots
    slices = digests.changed_slices(spark, old_path, new_path)
    assert 1 <= len(slices) <= 3
    near = digests.read_slices(spark, old_path, old.schema, slices)
    assert 2 <= near.count() < 60
    assert len(near.inputFiles()) < len(spark.read.parquet(f"{old_path}/rows").inputFiles()) / 4
    got = digests.stored_snapshot_diff(spark, old_path, new_path, old.schema)
    assert rows_of(got) == rows_of(snapshot_diff(old, new)) and sorted(row.op for row in got.collect()) == ["c", "d", "u"]


def test_equal_and_empty_snapshots(spark, snapshots):
    old, _, old_path, _ = snapshots
    again, empty = work_path(spark, "snapshot"), work_path(spark, "snapshot")
    digests.store_snapshot(old.orderBy(F.desc("id")), again)
    digests.store_snapshot(old.limit(0), empty)
    assert digests.changed_slices(spark, old_path, again) == []
    assert digests.stored_snapshot_diff(spark, old_path, again, old.schema).count() == 0
    assert digests.stored_snapshot_diff(spark, empty, old_path, old.schema).where("op = 'c'").count() == 20_000
    assert digests.stored_snapshot_diff(spark, empty, empty, old.schema).count() == 0


def test_attendance_changes_equal_a_full_comparison(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        live = {r.id: r for r in cdc.current_state(read_table(spark, data_dir, "attendance_changelog")).collect()}
        static = {str(r.id): r for r in read_table(spark, data_dir, "course_attendance").collect()}
        text = lambda r: (*(None if v is None else str(v) for v in (r.student_id, r.schedule_id)), r.attend_dt)
        want = {(id_, "c") for id_ in live.keys() - static.keys()} | {(id_, "d") for id_ in static.keys() - live.keys()}
        want |= {(id_, "u") for id_ in static.keys() & live.keys() if text(static[id_]) != text(live[id_])}
        got = [(r.id, r.op) for r in cdc.run_attendance_snapshot_diff(spark, data_dir).collect()]
        assert len(got) == len(set(got)) and set(got) == want and want
