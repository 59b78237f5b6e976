"""The attendance star: dimensions with their history, and facts that point at versions.

A fact belongs to the schedule, and to the course, as they were on the attended
day.  Versions are looked up once for each distinct (id, day), not for each
fact: a day needs only the last version of an id up to its end.  A schedule
with most of the attendance and a long history therefore costs as many rows
as it has days, and facts join the answers on equal keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.calendar import utc_date
from rollcall.operators.versions import VERSION_ORDER, current_state, validity_ranges
from rollcall.session import work_path
from rollcall.sources.tables import changelogs


def in_force(changelog: DataFrame, wanted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the version in force at the end of each wanted day (``id`` and ``day``).

    Before an id's first version, that one counts.  A deleted id has none.
    """
    version, order = F.struct("op", *columns), F.struct(*VERSION_ORDER)
    daily = (changelog.groupBy("id", utc_date("cdc_ts").alias("day"))
             .agg(F.max_by(version, order).alias("closing"), F.min_by(version, order).alias("opening")))
    asked = wanted.where(F.col("id").isNotNull() & F.col("day").isNotNull()).select("id", "day").distinct().withColumn("asked", F.lit(1))
    rows = daily.withColumn("asked", F.lit(0)).unionByName(asked, allowMissingColumns=True)
    order = Window.partitionBy("id").orderBy("day", "asked")
    found = F.coalesce(F.last("closing", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
                       F.first("opening", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (rows.withColumn("found", found).where((F.col("asked") == 1) & (F.col("found.op") != "d"))
            .select("id", "day", *[F.col("found")[c].alias(c) for c in columns]))


def attendance_facts(logs: dict[str, DataFrame]) -> DataFrame:
    """Live attendance with the schedule and course versions in force on its day."""
    facts = current_state(logs["course_attendance"], columns=["student_id", "schedule_id", "attend_dt"]).select(
        "id", "student_id", "schedule_id", "attend_dt")
    schedules = in_force(logs["schedule"], facts.select(F.col("schedule_id").alias("id"), F.col("attend_dt").alias("day")),
                         ["seq", "course_id", "lecturer_id"])
    schedules = schedules.select(F.col("id").alias("schedule_id"), F.col("day").alias("attend_dt"), F.col("seq").alias("schedule_seq"), "course_id", "lecturer_id")
    courses = in_force(logs["course"], schedules.select(F.col("course_id").alias("id"), F.col("attend_dt").alias("day")), ["seq", "name"])
    courses = courses.select(F.col("id").alias("course_id"), F.col("day").alias("attend_dt"), F.col("seq").alias("course_seq"), F.col("name").alias("course_name"))
    return (facts.join(schedules.join(courses, ["course_id", "attend_dt"], "left"), ["schedule_id", "attend_dt"], "left")
            .select("id", "student_id", "schedule_id", "attend_dt", "schedule_seq", "lecturer_id", "course_seq", "course_name"))


def load_star(logs: dict[str, DataFrame], path: str) -> DataFrame:
    """Write ``course_dim``, ``schedule_dim`` and ``attendance_fact`` below ``path``; returns the facts."""
    for name in ("course", "schedule"):
        validity_ranges(logs[name]).write.parquet(f"{path}/{name}_dim")
    attendance_facts(logs).write.parquet(f"{path}/attendance_fact")
    return logs["course"].sparkSession.read.parquet(f"{path}/attendance_fact")


def run_warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star from the changelogs."""
    return load_star(changelogs(spark, data_dir), work_path(spark, "attendance-star"))
