"""The weekly warehouse report: share of enrolled students seen per calendar week.

Unlike the mart, the report counts *distinct enrolled* students per
Sunday-based calendar week and divides by the roster once per week:

* E -- distinct live students per (schedule, semester label);
* A -- distinct enrolled students seen per (schedule, label, week);
* A full-outer-joined to E, so rosters nobody attended stay (week NULL);
* only schedules that are live and whose course is live are kept;
* ``sum(A) / sum(E) * 100`` per (label, week, course name), dividing first,
  0.0 for an empty roster.

It reads the current state of the four changelogs.  The same functions run
on the static copies (``report_from_snapshots``) because they only need
entity-shaped frames; key columns may be text or integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import sunday_week
from rollcall.functions.labels import semester_label
from rollcall.operators.versions import current_state
from rollcall.plans import mart
from rollcall.sources.tables import read_table, school_tables

REPORT_COLUMNS = ("semester_id", "week_id", "course_name", "attendance_pct")


def live_entities(logs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Current state of each changelog, keyed by source table name."""
    out = {}
    for source_table, log in logs.items():
        entity = schemas.ENTITIES[source_table]
        out[source_table] = current_state(log, columns=entity.columns).select(*entity.columns)
    return out


def read_live_entities(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return live_entities({e.source_table: read_table(spark, data_dir, e.changelog_name)
                          for e in schemas.ENTITIES.values()})


def semester_labels(enrollment: DataFrame) -> DataFrame:
    return enrollment.select("id", "academic_year", "semester",
                             semester_label().alias("semester_id"))


def enrolled_per_schedule(enrollment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """E: distinct non-null students per (schedule, semester label); NULLs group together.

    ``by`` names extra key columns carried by every input (such as the day
    of a state snapshot), so several report versions are computed at once.
    """
    return (enrollment
            .groupBy(*by, "schedule_id", semester_label().alias("semester_id"))
            .agg(F.count_distinct("student_id").alias("enrolled_count")))


def _present(attendance: DataFrame) -> DataFrame:
    return attendance.where(F.col("student_id").isNotNull() & F.col("schedule_id").isNotNull()
                            & F.col("attend_dt").isNotNull())


def enrolled_attendance(attendance: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Attendance of enrolled students, one row per (attendance, matching enrollment)."""
    e = enrollment.select(F.col("id").alias("enrollment_id"), "student_id", "schedule_id",
                          semester_label().alias("semester_id"))
    return (_present(attendance).join(e, ["student_id", "schedule_id"])
            .select("id", "enrollment_id", "student_id", "schedule_id", "attend_dt", "semester_id"))


def weekly_unique_attendees(attendance: DataFrame, enrollment: DataFrame,
                            by: Sequence[str] = ()) -> DataFrame:
    """A: distinct enrolled students per (schedule, semester label, Sunday week).

    Both sides are reduced to distinct (student, schedule, week) and
    (student, schedule, label) before the join -- several sessions in one
    week and repeated enrollments collapse map-side -- so each joined row
    is one counted student and a plain count suffices.
    """
    seen = (_present(attendance)
            .select(*by, "student_id", "schedule_id", sunday_week("attend_dt").alias("week_id"))
            .distinct())
    enrolled = (enrollment.where(F.col("student_id").isNotNull() & F.col("schedule_id").isNotNull())
                .select(*by, "student_id", "schedule_id", semester_label().alias("semester_id"))
                .distinct())
    return (seen.join(enrolled, [*by, "student_id", "schedule_id"])
            .groupBy(*by, "schedule_id", "semester_id", "week_id")
            .agg(F.count(F.lit(1)).alias("attended_count")))


def roster_week_pairs(course: DataFrame, schedule: DataFrame, enrollment: DataFrame,
                      attendance: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A full-outer-joined to E on (schedule, label), kept for live schedules of live courses."""
    a = weekly_unique_attendees(attendance, enrollment, by)
    e = enrolled_per_schedule(enrollment, by)
    # Joining on column names coalesces the keys of both sides; NULL labels
    # never match, so a NULL-label roster stays on its own row.
    pairs = a.join(e, [*by, "schedule_id", "semester_id"], "full_outer")
    live_schedule = schedule.select(*by, F.col("id").alias("schedule_id"), "course_id")
    live_course = course.select(*by, F.col("id").alias("course_id"),
                                F.col("name").alias("course_name"))
    return (pairs.join(live_schedule, [*by, "schedule_id"]).join(live_course, [*by, "course_id"])
            .select(*by, "schedule_id", "semester_id", "week_id", "course_name",
                    "attended_count", "enrolled_count"))


def attendance_report(course: DataFrame, schedule: DataFrame, enrollment: DataFrame,
                      attendance: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The report rows: (semester_id, week_id, course_name, attendance_pct)."""
    return attendance_shares(roster_week_pairs(course, schedule, enrollment, attendance, by), by)


def attendance_shares(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The report rows of roster and week pairs."""
    attended = F.coalesce(F.sum("attended_count"), F.lit(0)).cast("double")
    enrolled = F.coalesce(F.sum("enrolled_count"), F.lit(0)).cast("double")
    pct = F.when(enrolled == 0, F.lit(0.0)).otherwise(attended / enrolled * F.lit(100.0))
    return (pairs.groupBy(*by, "semester_id", "week_id", "course_name")
            .agg(pct.alias("attendance_pct")))


def report_from_changelogs(logs: dict[str, DataFrame]) -> DataFrame:
    live = live_entities(logs)
    return attendance_report(live["course"], live["schedule"], live["enrollment"],
                             live["course_attendance"])


def touched_schedules(logs: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Schedule ids whose report pairs the ``new`` versions can change.

    Schedules any version of a changed attendance or enrollment id points
    at (the old and the new one), changed schedules, and schedules of
    changed courses.
    """
    parts = []
    for t in ("course_attendance", "enrollment"):
        ids = new[t].select("id").distinct()
        parts.append(logs[t].join(ids, "id", "left_semi").select("schedule_id"))
    parts.append(new["schedule"].select(F.col("id").alias("schedule_id")))
    courses = new["course"].select(F.col("id").alias("course_id")).distinct()
    parts.append(logs["schedule"].join(courses, "course_id", "left_semi")
                 .select(F.col("id").alias("schedule_id")))
    touched = parts[0]
    for p in parts[1:]:
        touched = touched.unionByName(p)
    return touched.where(F.col("schedule_id").isNotNull()).distinct()


def versions_concerning(logs: dict[str, DataFrame], touched: DataFrame) -> dict[str, DataFrame]:
    """Every version needed to rebuild the report pairs of the touched schedules.

    All versions of the touched schedules, of attendance and enrollment ids
    that ever pointed at one, and all course versions (the catalogue).
    Semi-joins against the touched ids keep the later version resolution to
    this subset.
    """
    out = {"course": logs["course"],
           "schedule": logs["schedule"].join(touched.select(F.col("schedule_id").alias("id")),
                                             "id", "left_semi")}
    for t in ("course_attendance", "enrollment"):
        ids = logs[t].join(touched, "schedule_id", "left_semi").select("id").distinct()
        out[t] = logs[t].join(ids, "id", "left_semi")
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_attendance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    live = read_live_entities(spark, data_dir)
    return attendance_report(live["course"], live["schedule"], live["enrollment"],
                             live["course_attendance"])


def run_enrolled_per_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    enrollment = read_table(spark, data_dir, "enrollment_changelog")
    return enrolled_per_schedule(live_entities({"enrollment": enrollment})["enrollment"])


def run_weekly_unique_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    live = live_entities({"enrollment": read_table(spark, data_dir, "enrollment_changelog"),
                          "course_attendance": read_table(spark, data_dir, "attendance_changelog")})
    return weekly_unique_attendees(live["course_attendance"], live["enrollment"])


def run_enrolled_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    live = live_entities({"enrollment": read_table(spark, data_dir, "enrollment_changelog"),
                          "course_attendance": read_table(spark, data_dir, "attendance_changelog")})
    return enrolled_attendance(live["course_attendance"], live["enrollment"])


def run_roster_week_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    live = read_live_entities(spark, data_dir)
    return roster_week_pairs(live["course"], live["schedule"], live["enrollment"],
                             live["course_attendance"])


def run_semester_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return semester_labels(school_tables(spark, data_dir)["enrollment"])


def run_report_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = school_tables(spark, data_dir)
    return attendance_report(t["course"], t["course_schedule"], t["enrollment"],
                             t["course_attendance"])


def run_attendance_mart_from_changelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    live = read_live_entities(spark, data_dir)
    return mart.attendance_mart(live["course"], live["schedule"], live["enrollment"],
                                live["course_attendance"])


def lecturer_weekly_load(schedule: DataFrame, attendance: DataFrame) -> DataFrame:
    """Teaching load per lecturer and Sunday-based week of the year.

    Over live schedules with a lecturer and attendance with a schedule and a
    date: schedules = schedules with a session that week, sessions = distinct
    (schedule, date) pairs, attendees = distinct students present (enrolled
    or not).  Attendance is first reduced to distinct (schedule, date,
    student), so a hot schedule reaches the join as one row per student and
    session, and the distinct counts combine map-side.
    """
    taught = (schedule.where(F.col("lecturer_id").isNotNull())
              .select(F.col("id").alias("schedule_id"), "lecturer_id"))
    sessions = (attendance.where(F.col("schedule_id").isNotNull() & F.col("attend_dt").isNotNull())
                .select("schedule_id", "attend_dt", "student_id").distinct())
    joined = sessions.join(taught, "schedule_id").select(
        "lecturer_id", F.year("attend_dt").alias("year"), sunday_week("attend_dt").alias("week_id"),
        "schedule_id", "attend_dt", "student_id")
    return (joined.groupBy("lecturer_id", "year", "week_id")
            .agg(F.count_distinct("schedule_id").alias("schedules"),
                 F.count_distinct("schedule_id", "attend_dt").alias("sessions"),
                 F.count_distinct("student_id").alias("attendees")))


def run_lecturer_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    live = live_entities({"schedule": read_table(spark, data_dir, "schedule_changelog"),
                          "course_attendance": read_table(spark, data_dir, "attendance_changelog")})
    return lecturer_weekly_load(live["schedule"], live["course_attendance"])
