"""Rollups, the attendance star, change drivers, lake repair and the report's parts against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators.versions import current_state
from rollcall.plans import drivers, report, resync, rollup, star
from rollcall.session import work_path
from rollcall.sources.tables import changelogs, read_table, school_tables


def rows(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect())


def newest(log) -> dict[str, object]:
    """The newest version of every id, deletes included."""
    out = {}
    for row in log:
        if row.id not in out or (row.cdc_ts, row.seq) > (out[row.id].cdc_ts, out[row.id].seq):
            out[row.id] = row
    return out


def counted(attendance, schedule) -> Counter:
    course = {row.id: row.course_id for row in schedule}
    seen = defaultdict(set)
    for row in attendance:
        if None in (row.student_id, row.schedule_id, row.attend_dt):
            continue
        day = row.attend_dt
        starts = {"week": day - dt.timedelta((day.weekday() + 1) % 7), "month": day.replace(day=1), "year": day.replace(month=1, day=1)}
        scopes = [("schedule", row.schedule_id), ("school", None)]
        scopes += [("course", course[row.schedule_id])] if course.get(row.schedule_id) is not None else []
        for scope in scopes:
            for start in starts.items():
                seen[*scope, *start].add(row.student_id)
    return Counter((*key, len(students)) for key, students in seen.items())


def test_attendee_rollup(spark, odd_dir):
    attendance, schedule = (read_table(spark, odd_dir, name) for name in ("course_attendance", "course_schedule"))
    want = counted(attendance.collect(), schedule.collect())
    assert rows(rollup.run_attendee_rollup(spark, odd_dir)) == want
    stored = rollup.AttendeeRollup(spark, work_path(spark, "rollup-loads"))
    stored.load(attendance.where("pmod(id, 3) = 0"), "monday")
    stored.load(attendance.where("pmod(id, 3) > 0 or id is null or pmod(id, 7) = 0"), "tuesday")
    stored.load(attendance.where("pmod(id, 3) = 0"), "monday")
    assert rows(stored.counts(schedule)) == want


def test_negative_and_large_student_ids_are_counted_once(spark):
    ids = [-1, -64, -65, 0, 63, 64, 2**62, -2**62, -1, 63]
    attendance = spark.createDataFrame([(i, student, 1, dt.date(2023, 1, 1)) for i, student in enumerate(ids)], schemas.COURSE_ATTENDANCE)
    counts = rollup.attendee_counts(rollup.attendee_words(attendance), spark.createDataFrame([], schemas.COURSE_SCHEDULE))
    assert {row.students for row in counts.collect()} == {8} and counts.count() == 6


def test_star_points_at_the_versions_in_force(spark, odd_dir):
    logs = changelogs(spark, odd_dir)
    versions = {name: defaultdict(list) for name in ("course", "schedule")}
    for name, own in versions.items():
        for row in set(logs[name].collect()):
            own[row.id].append(row)
        for history in own.values():
            history.sort(key=lambda row: (row.cdc_ts, row.seq))

    def in_force(name, key, day):
        if key is None or day is None or key not in versions[name]:
            return None
        end = dt.datetime.combine(day + dt.timedelta(1), dt.time())
        past = [row for row in versions[name][key] if row.cdc_ts < end]
        found = past[-1] if past else versions[name][key][0]
        return None if found.op == "d" else found

    want = Counter()
    for row in newest(logs["course_attendance"].collect()).values():
        if row.op != "d":
            schedule = in_force("schedule", row.schedule_id, row.attend_dt)
            course = in_force("course", schedule and schedule.course_id, row.attend_dt)
            want[row.id, row.student_id, row.schedule_id, row.attend_dt, schedule and schedule.seq, schedule and schedule.lecturer_id,
                 course and course.seq, course and course.name] += 1
    assert rows(star.run_warehouse_star_load(spark, odd_dir)) == want


def test_change_drivers(spark, odd_dir):
    logs = changelogs(spark, odd_dir)
    early, late = "2025-03-01 00:00:00", "2025-06-15 00:00:00"
    reports = []
    for moment in (early, late):
        before = {name: log.where(F.col("cdc_ts") < F.lit(moment).cast("timestamp")) for name, log in logs.items()}
        reports.append({tuple(row[:3]): row.attendance_pct for row in report.report_from_changelogs(before).collect()})
    found = {tuple(row[:3]): row for row in drivers.change_drivers(logs, early, late).collect()}
    for key in reports[0].keys() | reports[1].keys():
        old, new = (own.get(key) for own in reports)
        if key in found:
            row = found[key]
            assert (row.old_pct, row.new_pct) == (old, new)
            moved = (row.old_attended != row.new_attended, row.old_enrolled != row.new_enrolled)
            assert row.driver == ("appeared" if key not in reports[0] else "disappeared" if key not in reports[1] else
                                  {(True, True): "both", (True, False): "attendance", (False, True): "roster"}[moved])
        else:
            assert old == new and key in reports[0]
    assert found and drivers.change_drivers(logs, late, late).isEmpty()


def test_resync_makes_lake_and_source_agree(spark, odd_dir):
    tables, logs = school_tables(spark, odd_dir), changelogs(spark, odd_dir)
    fixed = resync.resync(tables, logs, work_path(spark, "resync"), "2025-07-01 00:00:00")
    after = {}
    for name, entity in schemas.ENTITIES.items():
        lake = {row.id: row for row in newest(logs[name].collect()).values() if row.op != "d"}
        text = lambda value, field: value if value is None or not field.endswith("id") else str(value)
        source = {str(row.id): {f: text(row[f], f) for f in entity.columns} for row in tables[entity.static_name].collect()}
        want = {key: ("c", None) for key in source.keys() - lake.keys()} | {key: ("d", None) for key in lake.keys() - source.keys()}
        for key in source.keys() & lake.keys():
            changed = tuple(sorted(f for f in entity.columns if source[key][f] != lake[key][f]))
            want |= {key: ("u", changed)} if changed else {}
        found = fixed[name].collect()
        assert {row.id: (row.op, row.changed and tuple(row.changed)) for row in found} == want and len(found) == len(want)
        last = logs[name].agg(F.max("seq")).first()[0]
        assert len({row.seq for row in found}) == len(found) and all(row.seq > last for row in found)
        after[name] = logs[name].unionByName(fixed[name].drop("changed"))
        assert {row.id for row in current_state(after[name]).select("id").collect()} == source.keys()
    again = resync.resync(tables, after, work_path(spark, "resync"), "2025-07-02 00:00:00")
    assert all(rows.isEmpty() for rows in again.values())


@pytest.fixture(scope="module")
def few(spark):
    """Two students of one schedule, one of them enrolled twice, and a guest; made up for the test."""
    enrollment = [("1", "ann", "s", "2019/2020", 1, None), ("2", "ann", "s", "2019/2020", 1, None), ("3", "bo", "s", "2019/2020", 1, None),
                  ("4", None, "s", "2019/2020", 1, None), ("5", "bo", "s", None, 1, None)]
    days = [dt.date(2019, 9, 9), dt.date(2019, 9, 11), dt.date(2019, 9, 15)]
    attendance = [("1", "ann", "s", days[0]), ("2", "ann", "s", days[1]), ("3", "bo", "s", days[1]), ("4", "guest", "s", days[0]),
                  ("5", "ann", "s", days[2]), ("6", None, "s", days[0]), ("7", "bo", None, days[0])]
    return (spark.createDataFrame(enrollment, "id string, student_id string, schedule_id string, academic_year string, semester int, enroll_dt date"),
            spark.createDataFrame(attendance, "id string, student_id string, schedule_id string, attend_dt date"))


def test_rosters_count_each_student_once(few):
    assert rows(report.enrolled_per_schedule(few[0])) == Counter([("s", "2019/2020_S1", 2), ("s", None, 1)])


def test_weekly_attendees_are_enrolled_and_counted_once(few):
    # The 15th is a Sunday and begins week 37; bo's enrollment without a year counts apart.
    assert rows(report.weekly_unique_attendees(few[1], few[0])) == Counter(
        [("s", "2019/2020_S1", 36, 2), ("s", None, 36, 1), ("s", "2019/2020_S1", 37, 1)])


def test_attendee_sets_are_joined_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(rollup, "TASK_ROWS", 50)
    day = dt.date(2024, 1, 1)
    attendance = spark.createDataFrame([(i, i % 7, day) for i in range(1000)], "student_id long, schedule_id long, attend_dt date")
    words = rollup.attendee_words(attendance)
    assert words.rdd.getNumPartitions() == 20
    schedule = spark.createDataFrame([(i, 1) for i in range(7)], "id long, course_id long")
    counts = {(r.scope, r.scope_id, r.period): r.students for r in rollup.attendee_counts(words, schedule).collect()}
    assert counts["school", None, "week"] == counts["course", 1, "year"] == 1000 and counts["schedule", 0, "month"] == 143
