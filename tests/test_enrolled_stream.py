"""Attendance and enrollments matched while both arrive, against a plain-Python join and across restarts."""

from __future__ import annotations

import datetime as dt

from rollcall import schemas
from rollcall.sources.messages import file_stream
from rollcall.sources.tables import read_table
from rollcall.streaming import enrolled


def test_matches_equal_a_plain_join(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        partners = {}
        for e in set(read_table(spark, data_dir, "enrollment_changelog").collect()):
            if e.op != "d":
                partners.setdefault((e.student_id, e.schedule_id), []).append(e)
        want = {(a.seq, e.seq) for a in set(read_table(spark, data_dir, "attendance_changelog").collect())
                if a.op != "d" and None not in (a.student_id, a.schedule_id)
                for e in partners.get((a.student_id, a.schedule_id), []) if abs(a.cdc_ts - e.cdc_ts) <= dt.timedelta(180)}
        got = [(r.attendance_seq, r.enrollment_seq) for r in enrolled.run_stream_enrolled_attendance(spark, data_dir).collect()]
        assert len(got) == len(set(got)) and set(got) == want and want


def test_attendance_waits_for_its_enrollment_and_state_is_dropped(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    attendance, enrollment = schemas.ATTENDANCE_ENTITY, schemas.ENROLLMENT_ENTITY
    for entity in (attendance, enrollment):
        spark.createDataFrame([], entity.changelog_schema).write.parquet(f"{tmp_path}/{entity.source_table}")
    streams = [file_stream(spark, f"{tmp_path}/{entity.source_table}", entity.changelog_schema) for entity in (attendance, enrollment)]
    matches = enrolled.match_enrollments(*streams, wait="10 days", late="1 day")

    def arrive(entity, student, day, seq, op="c"):
        row = {"id": str(seq), "student_id": student, "schedule_id": "7", "op": op, "cdc_ts": start + dt.timedelta(day), "seq": seq}
        rows = spark.createDataFrame([tuple(row.get(name) for name in entity.changelog_schema.names)], entity.changelog_schema)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{entity.source_table}")

    def found():
        query = enrolled.record_matches(matches, f"{tmp_path}/matches", f"{tmp_path}/progress")  # goes on where the last run stopped
        rows = spark.read.schema(matches.schema).parquet(f"{tmp_path}/matches").collect()
        return {(r.attendance_seq, r.enrollment_seq) for r in rows}, query.lastProgress["stateOperators"][0]["numRowsTotal"]

    arrive(attendance, "1", 0, 1)
    arrive(attendance, "2", 0, 2, op="d")
    arrive(attendance, None, 0, 3)
    assert found()[0] == set()
    arrive(enrollment, "1", 8, 4)
    arrive(enrollment, "2", 8, 5)
    assert found()[0] == {(1, 4)}
    # Both streams move on by far more than the wait: only their newest changes are kept.
    arrive(attendance, "8", 100, 6)
    arrive(enrollment, "9", 100, 7)
    matched, kept = found()
    assert matched == {(1, 4)} and kept == 2
