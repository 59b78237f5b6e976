"""How students join, leave and miss their schedules.

Attendance is reduced to one row per student and schedule before it meets the
calendar, so no student is paired with every session of a schedule, and a hot
schedule is spread over its students.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.calendar import utc_date, weekday_code
from rollcall.operators.ordered import previous_value
from rollcall.operators.quality import planned_sessions
from rollcall.plans.mart import session_calendar, study_week_rank


def enrollment_churn(log: DataFrame) -> DataFrame:
    """Enrollments created, moved to another term and deleted, per schedule and Sunday week.

    A move is an update whose academic year or semester differs from the
    version before it; copies of a version (equal ``seq``) count once.
    """
    versions = log.dropDuplicates(["seq"]).withColumn("_term", F.struct("academic_year", "semester"))
    known = previous_value(versions, ["id"], ["cdc_ts", "seq"], "_term", "_old_term")
    day = utc_date("cdc_ts")

    def count(condition):
        return F.count(F.when(condition, 1))

    moved = (F.col("op") == "u") & F.col("_old_term").isNotNull() & ~F.col("_term").eqNullSafe(F.col("_old_term"))
    return (known.groupBy("schedule_id", F.date_sub(day, weekday_code(day) - 1).alias("week_start"))
            .agg(count(F.col("op") == "c").alias("created"), count(moved).alias("moved"),
                 count(F.col("op") == "d").alias("deleted"))
            .where(F.col("created") + F.col("moved") + F.col("deleted") > 0))


def _gaps(sessions: DataFrame, enrollment: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per enrolled pair: the session dates in order and the runs between attended ones.

    The sessions of a schedule are numbered by date.  ``_came`` holds the
    attended numbers; a run of ``_runs`` lies between two of them, or between
    one and an end of the calendar, and gives its length and, negated, the
    number before it.  Runs of length 0 are included.
    """
    calendar = sessions.groupBy("schedule_id").agg(F.array_sort(F.collect_list("session_dt")).alias("_dates"))
    numbered = sessions.withColumn("_number", F.row_number().over(Window.partitionBy("schedule_id").orderBy("session_dt")))
    came = (attendance.select("student_id", "schedule_id", F.col("attend_dt").alias("session_dt")).distinct()
            .join(numbered, ["schedule_id", "session_dt"])
            .groupBy("student_id", "schedule_id").agg(F.array_sort(F.collect_list("_number")).alias("_came")))
    pairs = enrollment.select("student_id", "schedule_id").dropna().distinct()
    rows = (pairs.join(came, ["student_id", "schedule_id"], "left").join(calendar, "schedule_id")
            .withColumn("_came", F.coalesce("_came", F.array().cast("array<int>")))
            .withColumn("_ends", F.concat(F.array(F.lit(0)), "_came", F.array(F.size("_dates") + 1))))
    runs = F.zip_with(F.slice("_ends", 1, F.size("_ends") - 1), F.slice("_ends", 2, F.size("_ends") - 1),
                      lambda low, high: F.struct((high - low - 1).alias("length"), (-low).alias("after")))
    return rows.withColumn("_runs", runs)


def missed_session_streaks(schedule: DataFrame, enrollment: DataFrame, attendance: DataFrame) -> DataFrame:
    """The longest run of planned sessions that each enrolled student missed.

    The earliest of equally long runs is reported.
    """
    rows = _gaps(planned_sessions(schedule).distinct(), enrollment, attendance).withColumn("_run", F.array_max("_runs"))
    planned, length, before = F.size("_dates"), F.col("_run.length"), -F.col("_run.after")
    return rows.select(
        "student_id", "schedule_id", planned.cast("long").alias("planned_sessions"),
        (planned - F.size("_came")).cast("long").alias("missed_sessions"), length.cast("long").alias("longest_streak"),
        F.when(length > 0, F.get("_dates", before)).alias("streak_start"),
        F.when(length > 0, F.get("_dates", before + length - 1)).alias("streak_end"))


def absence_alerts(schedule: DataFrame, enrollment: DataFrame, attendance: DataFrame, today: dt.date | None,
                   misses: int = 3) -> DataFrame:
    """Unbroken runs of at least ``misses`` planned sessions up to ``today`` that an enrolled student missed.

    ``alert_dt`` is the date on which a run reached that number, and
    ``returned_dt`` the session that ended it, or null while it goes on.
    Without a ``today`` no session is due.
    """
    if misses < 1:
        raise ValueError("misses must be at least 1")
    due = planned_sessions(schedule).where(F.col("session_dt") <= F.lit(today).cast("date")).distinct()
    long_runs = F.filter("_runs", lambda run: run["length"] >= misses)
    rows = _gaps(due, enrollment, attendance).select("student_id", "schedule_id", "_dates", F.explode(long_runs).alias("_run"))
    length, before = F.col("_run.length"), -F.col("_run.after")
    return rows.select(
        "student_id", "schedule_id", F.get("_dates", before).alias("first_missed"),
        F.get("_dates", before + misses - 1).alias("alert_dt"), length.cast("long").alias("missed_sessions"),
        F.get("_dates", before + length).alias("returned_dt"))


def roster_retention_curve(enrollment: DataFrame, attendance: DataFrame) -> DataFrame:
    """Share of each schedule's enrolled students who still attend in a study week or later."""
    weeks = study_week_rank(session_calendar(attendance))
    roster = enrollment.select("schedule_id", "student_id").dropna().distinct()
    enrolled = roster.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("enrolled"))
    # Study weeks follow the dates, so a student's last date gives the last week.
    last = (attendance.groupBy("schedule_id", "student_id").agg(F.max("attend_dt").alias("attend_dt"))
            .join(roster, ["schedule_id", "student_id"], "left_semi")
            .groupBy("schedule_id", "attend_dt").agg(F.count(F.lit(1)).alias("_last")))
    per_week = (weeks.join(last, ["schedule_id", "attend_dt"], "left")
                .groupBy("schedule_id", "week_number").agg(F.coalesce(F.sum("_last"), F.lit(0)).alias("_last")))
    later = Window.partitionBy("schedule_id").orderBy(F.desc("week_number"))
    return (per_week.withColumn("remaining", F.sum("_last").over(later)).join(enrolled, "schedule_id")
            .select("schedule_id", "week_number", "enrolled", "remaining",
                    (100.0 * F.col("remaining") / F.col("enrolled")).alias("retention_pct")))
