"""Data-quality audits of the school tables.

Each audit finds one kind of dirt the mart or the report has to live with:
repeated or unenrolled attendance, attendance outside a schedule's dates or
weekdays, dangling references, rosters nobody attended, messy weekday lists
and course names that differ only in case or spacing.  All are joins and
aggregates on keys; none funnels a table through one task.  Attendance rows
that share an id are copies (the table was partly loaded twice), so audits
that report per id collapse them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.calendar import weekday_code
from rollcall.functions.days import day_codes, explode_days, invalid_day_count, nonempty_day_count
from rollcall.functions.labels import semester_label


def distinct_by_id(df: DataFrame) -> DataFrame:
    """One row per id (rows sharing an id are identical copies)."""
    return df.dropDuplicates(["id"])


def course_days_exploded(schedule: DataFrame) -> DataFrame:
    """One row per listed weekday element with its 1-based position."""
    return explode_days(schedule.select(F.col("id").alias("schedule_id"), "course_days")).select(
        "schedule_id", "position", "element")


def normalize_days(schedule: DataFrame) -> DataFrame:
    """Sorted distinct weekday codes per schedule with a status.

    status: 'null' (no list), 'empty' (no non-empty element), 'invalid'
    (some element is not a code 1..7) or 'ok'.
    """
    invalid = invalid_day_count("course_days")
    status = (F.when(F.col("course_days").isNull(), F.lit("null"))
              .when(nonempty_day_count("course_days") == 0, F.lit("empty"))
              .when(invalid > 0, F.lit("invalid"))
              .otherwise(F.lit("ok")))
    return schedule.select("id", "course_days", day_codes("course_days").alias("codes"),
                           invalid.alias("invalid"), status.alias("status"))


def unenrolled_attendance(attendance: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Attendance whose (student, schedule) pair has no enrollment in any term."""
    present = distinct_by_id(attendance.where(F.col("student_id").isNotNull()
                                              & F.col("schedule_id").isNotNull()))
    enrolled = enrollment.select("student_id", "schedule_id").distinct()
    return (present.join(enrolled, ["student_id", "schedule_id"], "left_anti")
            .select("id", "student_id", "schedule_id", "attend_dt"))


def out_of_range_attendance(attendance: DataFrame, schedule: DataFrame) -> DataFrame:
    """Attendance that cannot match its schedule's dates, with the first reason.

    Reasons: no_schedule, no_range (a NULL end or an end before the start),
    before_start, after_end; ``days_outside`` is the distance to the nearest
    end of the range for the last two.  Copies share their id and are judged
    alike, so only the rows that fail are searched for copies.
    """
    rows = attendance.where(F.col("attend_dt").isNotNull())
    s = schedule.select(F.col("id").alias("_sid"), "start_dt", "end_dt")
    joined = rows.join(s, rows["schedule_id"] == s["_sid"], "left")
    reason = (F.when(F.col("_sid").isNull(), F.lit("no_schedule"))
              .when(F.col("start_dt").isNull() | F.col("end_dt").isNull()
                    | (F.col("end_dt") < F.col("start_dt")), F.lit("no_range"))
              .when(F.col("attend_dt") < F.col("start_dt"), F.lit("before_start"))
              .when(F.col("attend_dt") > F.col("end_dt"), F.lit("after_end")))
    days = (F.when(reason == F.lit("before_start"), F.datediff("start_dt", "attend_dt"))
            .when(reason == F.lit("after_end"), F.datediff("attend_dt", "end_dt")))
    failed = (joined.select("id", "schedule_id", "attend_dt", reason.alias("reason"),
                            days.cast("int").alias("days_outside"))
              .where(F.col("reason").isNotNull()))
    return distinct_by_id(failed)


def off_weekday_attendance(attendance: DataFrame, schedule: DataFrame) -> DataFrame:
    """Attendance on a weekday its schedule does not list (1 = Sunday).

    Copies share their id and are judged alike, so only the rows that fail
    are searched for copies.
    """
    rows = attendance.where(F.col("attend_dt").isNotNull())
    s = (schedule.select(F.col("id").alias("schedule_id"), "course_days",
                         day_codes("course_days").alias("_codes"))
         .where(F.size("_codes") > 0))
    weekday = weekday_code("attend_dt")
    failed = (rows.join(s, "schedule_id")
              .select("id", "schedule_id", "attend_dt", weekday.alias("weekday"), "course_days",
                      "_codes")
              .where(~F.array_contains("_codes", F.col("weekday")))
              .drop("_codes"))
    return distinct_by_id(failed)


def rosters_without_attendance(enrollment: DataFrame, attendance: DataFrame) -> DataFrame:
    """Rosters (schedule, semester) none of whose enrolled students attended that schedule."""
    e = enrollment.where(F.col("schedule_id").isNotNull())
    rosters = e.groupBy("schedule_id", "semester").agg(
        F.count_distinct("student_id").alias("enrolled"))
    attendees = (attendance.where(F.col("student_id").isNotNull() & F.col("schedule_id").isNotNull())
                 .select("student_id", "schedule_id").distinct())
    attended = (e.where(F.col("student_id").isNotNull())
                .select("schedule_id", "semester", "student_id")
                .join(attendees, ["student_id", "schedule_id"], "left_semi")
                .select(F.col("schedule_id").alias("_sid"), F.col("semester").alias("_sem"))
                .distinct())
    # NULL semesters form their own roster, so the match must be NULL-safe.
    cond = (rosters["schedule_id"] == attended["_sid"]) & rosters["semester"].eqNullSafe(attended["_sem"])
    return rosters.join(attended, cond, "left_anti")


def orphan_references(course: DataFrame, schedule: DataFrame, enrollment: DataFrame,
                      attendance: DataFrame) -> DataFrame:
    """Rows whose non-NULL reference points at no row: kind, row_id, missing_id."""
    course_ids = course.select(F.col("id").alias("course_id")).distinct()
    schedule_ids = schedule.select(F.col("id").alias("schedule_id")).distinct()

    def orphans(rows: DataFrame, ref: str, targets: DataFrame, kind: str) -> DataFrame:
        return (rows.where(F.col(ref).isNotNull())
                .join(targets, ref, "left_anti")
                .select(F.lit(kind).alias("kind"), F.col("id").alias("row_id"),
                        F.col(ref).alias("missing_id")))

    return (orphans(schedule, "course_id", course_ids, "schedule_course")
            .unionByName(orphans(enrollment, "schedule_id", schedule_ids, "enrollment_schedule"))
            .unionByName(orphans(distinct_by_id(attendance), "schedule_id", schedule_ids,
                                 "attendance_schedule")))


def duplicate_attendance(attendance: DataFrame) -> DataFrame:
    """(student, schedule, date) recorded more than once, under one id or several."""
    return (attendance.where(F.col("student_id").isNotNull() & F.col("schedule_id").isNotNull()
                             & F.col("attend_dt").isNotNull())
            .groupBy("student_id", "schedule_id", "attend_dt")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("id").alias("id_count"),
                 F.min("id").alias("first_id"))
            .where(F.col("row_count") > 1))


def normalized_name(name: str = "name"):
    """Trimmed, inner white space made one space, lower-cased; scripts and accents kept."""
    squeezed = F.regexp_replace(F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.lower(squeezed)


def course_name_variants(course: DataFrame) -> DataFrame:
    """Names that differ only in case or white space, grouped by normalised form.

    The spelling list per group is bounded by the distinct names in the
    catalogue, which does not grow with the data.
    """
    named = course.where(F.col("name").isNotNull()).select("id", "name",
                                                           normalized_name().alias("norm"))
    return (named.groupBy("norm")
            .agg(F.count_distinct("name").alias("spellings"),
                 F.count_distinct("id").alias("courses"),
                 F.array_sort(F.collect_set("name")).alias("examples"))
            .where(F.col("spellings") >= 2))


def planned_sessions(schedule: DataFrame) -> DataFrame:
    """(schedule_id, session_dt) for every date in a schedule's range on a listed weekday.

    A schedule's calendar is bounded by its term, so this expansion does not
    grow with attendance.  Schedules with a NULL or reversed range plan nothing.

    The dates are many times as many as the schedules, but Spark plans with
    the size of the schedules.  Joins therefore merge the calendar; a
    broadcast would gather all of its dates on the driver.
    """
    codes = day_codes("course_days")
    plannable = (schedule.where(F.col("start_dt").isNotNull() & F.col("end_dt").isNotNull()
                                & (F.col("start_dt") <= F.col("end_dt")))
                 .select(F.col("id").alias("schedule_id"), codes.alias("_codes"),
                         F.explode(F.sequence("start_dt", "end_dt")).alias("session_dt")))
    return (plannable.where(F.array_contains("_codes", weekday_code("session_dt")))
            .select("schedule_id", "session_dt").hint("merge"))


def session_coverage(schedule: DataFrame, attendance: DataFrame) -> DataFrame:
    """Planned sessions per schedule against sessions anyone attended.

    Planned sessions are the dates from start_dt to end_dt (inclusive) whose
    weekday code is listed in course_days.  A planned session nobody
    attended is invisible to the mart, whose denominator only counts dates
    with attendance; this audit shows them.  Output per schedule:
    planned_sessions, held_sessions (planned and attended), missed_sessions,
    off_plan_dates (attended dates that were not planned) and coverage_pct
    (held / planned * 100, NULL when nothing is planned).  The calendar of a
    schedule is bounded by its term, so the date expansion does not grow
    with the attendance rows.
    """
    planned = planned_sessions(schedule)
    attended = (attendance.where(F.col("schedule_id").isNotNull() & F.col("attend_dt").isNotNull())
                .select("schedule_id", F.col("attend_dt").alias("session_dt")).distinct()
                .withColumn("_attended", F.lit(True)))
    sessions = (planned.withColumn("_planned", F.lit(True))
                .join(attended, ["schedule_id", "session_dt"], "full_outer"))
    per_schedule = sessions.groupBy("schedule_id").agg(
        F.count(F.when(F.col("_planned"), 1)).alias("planned_sessions"),
        F.count(F.when(F.col("_planned") & F.col("_attended"), 1)).alias("held_sessions"),
        F.count(F.when(F.col("_attended") & F.col("_planned").isNull(), 1)).alias("off_plan_dates"))
    everyone = schedule.select(F.col("id").alias("schedule_id"))
    out = everyone.join(per_schedule, "schedule_id", "left").select(
        "schedule_id",
        F.coalesce("planned_sessions", F.lit(0)).alias("planned_sessions"),
        F.coalesce("held_sessions", F.lit(0)).alias("held_sessions"),
        F.coalesce("off_plan_dates", F.lit(0)).alias("off_plan_dates"))
    return out.select(
        "schedule_id", "planned_sessions", "held_sessions",
        (F.col("planned_sessions") - F.col("held_sessions")).alias("missed_sessions"),
        "off_plan_dates",
        F.when(F.col("planned_sessions") > 0,
               F.col("held_sessions").cast("double") / F.col("planned_sessions") * F.lit(100.0))
        .alias("coverage_pct"))


def student_term_attendance(schedule: DataFrame, enrollment: DataFrame,
                            attendance: DataFrame) -> DataFrame:
    """Per enrolled student, schedule and semester label: planned sessions attended.

    One row per distinct (student_id, schedule_id, semester_id) of
    enrollment with both ids present.  planned_sessions comes from the
    schedule's calendar; attended_sessions counts the planned dates the
    student attended; off_plan_dates counts the student's other attended
    dates of that schedule; attendance_rate is attended / planned * 100
    (NULL when nothing is planned).  Planned counts per schedule and
    attended counts per student are aggregated separately and joined, so no
    student is ever paired with every date of a schedule.
    """
    planned = planned_sessions(schedule)
    planned_count = planned.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("planned_sessions"))
    seen = (attendance.where(F.col("student_id").isNotNull() & F.col("schedule_id").isNotNull()
                             & F.col("attend_dt").isNotNull())
            .select("student_id", "schedule_id", F.col("attend_dt").alias("session_dt")).distinct())
    flagged = seen.join(planned.withColumn("_planned", F.lit(True)), ["schedule_id", "session_dt"],
                        "left")
    per_student = flagged.groupBy("student_id", "schedule_id").agg(
        F.count(F.when(F.col("_planned"), 1)).alias("attended_sessions"),
        F.count(F.when(F.col("_planned").isNull(), 1)).alias("off_plan_dates"))
    members = (enrollment.where(F.col("student_id").isNotNull() & F.col("schedule_id").isNotNull())
               .select("student_id", "schedule_id", semester_label().alias("semester_id"))
               .distinct())
    out = (members.join(per_student, ["student_id", "schedule_id"], "left")
           .join(planned_count, "schedule_id", "left")
           .select("student_id", "schedule_id", "semester_id",
                   F.coalesce("planned_sessions", F.lit(0)).alias("planned_sessions"),
                   F.coalesce("attended_sessions", F.lit(0)).alias("attended_sessions"),
                   F.coalesce("off_plan_dates", F.lit(0)).alias("off_plan_dates")))
    return out.withColumn(
        "attendance_rate",
        F.when(F.col("planned_sessions") > 0,
               F.col("attended_sessions").cast("double") / F.col("planned_sessions") * F.lit(100.0)))
