"""Anonymised students: small rows made up for the test, and the report over real tables."""

from __future__ import annotations

import datetime as dt

from rollcall import schemas
from rollcall.plans.privacy import anonymize_students
from rollcall.plans.report import report_from_changelogs
from rollcall.session import work_path
from rollcall.sources.tables import read_table

OLD, NEW = dt.date(2020, 1, 1), dt.date(2022, 9, 1)


def test_inactive_students_get_one_pseudonym_everywhere(spark):
    enrolled = [(1, "a", OLD), (2, "b", OLD), (3, "c", None), (4, None, OLD), (5, "A", OLD), (5, "A", OLD)]
    attended = [(6, "a", OLD), (7, "b", NEW), (8, "a", None)]
    logs = {"enrollment_changelog": spark.createDataFrame(enrolled, "seq long, student_id string, enroll_dt date"),
            "attendance_changelog": spark.createDataFrame(attended, "seq long, student_id string, attend_dt date")}
    runs = [anonymize_students(logs, work_path(spark, "anonymize-test"), secret=secret) for secret in (b"x", b"x", None)]
    found = [sorted((r.seq, r.student_id or "", r.anonymized) for log in run.values() for r in log.collect()) for run in runs]
    ids = {seq: student for seq, student, _ in found[0]}
    assert [seq for seq, _, anonymized in found[0] if anonymized] == [1, 5, 5, 6, 8]
    assert ids[1] == ids[6] == ids[8] != ids[5] and (ids[2], ids[3], ids[4], ids[7]) == ("b", "c", "", "b")
    assert found[0] == found[1] != found[2]


def test_the_report_keeps_its_values(spark, sf001):
    logs = {name: read_table(spark, sf001, entity.changelog_name) for name, entity in schemas.ENTITIES.items()}
    both = {schemas.ENTITIES[name].changelog_name: logs[name] for name in ("enrollment", "course_attendance")}
    written = anonymize_students(both, work_path(spark, "anonymize-test"))
    assert written["attendance_changelog"].where("anonymized").count() > 0
    after = {**logs, "enrollment": written["enrollment_changelog"].drop("anonymized"),
             "course_attendance": written["attendance_changelog"].drop("anonymized")}
    before, after = (sorted(map(str, report_from_changelogs(some).collect())) for some in (logs, after))
    assert before == after and before
