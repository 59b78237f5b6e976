"""Who attended what, from tables stored by schedule and student.

A schedule may hold a large share of all attendance, and a bucket is read by
one task.  The tables are therefore bucketed by schedule and student together,
which every question about a student's presence in a schedule has in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import work_path
from rollcall.sources.buckets import BUCKETS, write_buckets
from rollcall.sources.tables import read_table

KEY = ("schedule_id", "student_id")


def store_by_student(attendance: DataFrame, enrollment: DataFrame, prefix: str, path: str, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Store both tables as ``<prefix>attendance`` and ``<prefix>enrollment``.

    Rows that lack the schedule or the student are left out: they match nothing.
    """
    return tuple(write_buckets(df.dropna(subset=list(KEY)), f"{prefix}{name}", f"{path}/{name}", KEY, buckets)
                 for name, df in (("attendance", attendance), ("enrollment", enrollment)))


def student_presence(attendance: DataFrame, enrollment: DataFrame) -> DataFrame:
    """For each schedule and each student enrolled or seen there: the days attended, the first and the last.

    Over tables from :func:`store_by_student`, the plan has no exchange.
    """
    days = attendance.groupBy(*KEY).agg(F.count_distinct("attend_dt").alias("days"), F.min("attend_dt").alias("first_day"),
                                        F.max("attend_dt").alias("last_day"))
    rosters = enrollment.groupBy(*KEY).agg(F.lit(True).alias("enrolled"))
    return (rosters.join(days, list(KEY), "full_outer")
            .select(*KEY, F.coalesce("enrolled", F.lit(False)).alias("enrolled"), F.coalesce("days", F.lit(0)).alias("days"), "first_day", "last_day"))


def run_student_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store attendance and enrollment by schedule and student, and summarise each student's presence."""
    path = work_path(spark, "presence")
    prefix = path.rsplit("/", 1)[1].replace("-", "_") + "_"
    return student_presence(*store_by_student(read_table(spark, data_dir, "course_attendance"), read_table(spark, data_dir, "enrollment"), prefix, path))
