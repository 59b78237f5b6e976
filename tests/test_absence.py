"""Absence alerts from streamed attendance, against a plain-Python rule and across restarts."""

from __future__ import annotations

import datetime as dt

from rollcall import schemas
from rollcall.sources.messages import file_stream
from rollcall.sources.tables import read_table
from rollcall.streaming import absence

D = dt.date


def _expected(schedules, enrollments, days, misses=3):
    today = max((r.attend_dt for r in days if r.attend_dt), default=D.min)
    came = {(r.student_id, r.schedule_id, r.attend_dt) for r in days}
    planned = {}
    for r in schedules:
        codes = {c.strip() for c in (r.course_days or "").split(",")}
        if r.start_dt and r.end_dt:
            dates = [r.start_dt + dt.timedelta(n) for n in range((r.end_dt - r.start_dt).days + 1)]
            planned[r.id] = [d for d in dates if str(d.isoweekday() % 7 + 1) in codes and d <= today]
    out = set()
    for student, schedule in {(r.student_id, r.schedule_id) for r in enrollments}:
        run = []
        for day in [*planned.get(schedule, []), None] if student is not None else []:
            if day and (student, schedule, day) not in came:
                run.append(day)
                continue
            if len(run) >= misses:
                out.add((student, schedule, run[0], run[misses - 1], len(run), day))
            run = []
    return out


def test_alerts_equal_the_plain_rule(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        got = [tuple(r) for r in absence.run_stream_absence_alerts(spark, data_dir).collect()]
        want = _expected(*(read_table(spark, data_dir, name).collect() for name in ("course_schedule", "enrollment", "course_attendance")))
        assert len(got) == len(set(got)) and set(got) == want and want


def test_alerts_rise_without_a_message_and_late_attendance_splits_them(spark, tmp_path):
    # Mondays from 1 January 2024: 1, 8, 15, 22, 29 January and 5 February.
    schedule = spark.createDataFrame([(7, None, None, D(2024, 1, 1), D(2024, 2, 10), "2")], schemas.COURSE_SCHEDULE)
    enrollment = spark.createDataFrame([(1, 7), (2, 7)], "student_id long, schedule_id long")
    spark.createDataFrame([], schemas.COURSE_ATTENDANCE).write.parquet(f"{tmp_path}/arrived")
    stream = file_stream(spark, f"{tmp_path}/arrived", schemas.COURSE_ATTENDANCE)

    def after(*rows):
        spark.createDataFrame([(1, *row) for row in rows], schemas.COURSE_ATTENDANCE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/arrived")
        absence.record_attendance(spark, stream, f"{tmp_path}/days", f"{tmp_path}/progress")  # goes on where the last run stopped
        return {tuple(r) for r in absence.read_alerts(spark, f"{tmp_path}/days", schedule, enrollment).collect()}

    assert after((1, 7, D(2024, 1, 1)), (2, 7, D(2024, 1, 8))) == set()
    # Student 1 sends nothing more; student 2 moves the clock to the fourth Monday.
    assert after((2, 7, D(2024, 1, 22)), (2, 7, D(2024, 1, 22))) == {(1, 7, D(2024, 1, 8), D(2024, 1, 22), 3, None)}
    assert after((None, None, D(2024, 1, 30))) == {(1, 7, D(2024, 1, 8), D(2024, 1, 22), 4, None)}
    assert after((1, 7, D(2024, 2, 5))) == {(1, 7, D(2024, 1, 8), D(2024, 1, 22), 4, D(2024, 2, 5))}
    assert after((1, 7, D(2024, 1, 15))) == set()


def test_no_attendance_raises_nothing(spark, tmp_path):
    spark.createDataFrame([], schemas.COURSE_ATTENDANCE).write.parquet(f"{tmp_path}/arrived")
    absence.record_attendance(spark, file_stream(spark, f"{tmp_path}/arrived", schemas.COURSE_ATTENDANCE), f"{tmp_path}/days", f"{tmp_path}/progress")
    schedule = spark.createDataFrame([(7, None, None, D(2024, 1, 1), D(2024, 2, 10), "2")], schemas.COURSE_SCHEDULE)
    enrollment = spark.createDataFrame([(1, 7)], "student_id long, schedule_id long")
    assert absence.read_alerts(spark, f"{tmp_path}/days", schedule, enrollment).count() == 0
