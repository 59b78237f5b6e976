"""Storage jobs: clustered copies of the school tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import work_path
from rollcall.sources.store import write_sorted
from rollcall.sources.tables import read_table, table_schema

ATTENDANCE_SORT_KEY = ("schedule_id", "student_id", "attend_dt")


def run_sorted_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store attendance clustered on (schedule, student, date) and read it back."""
    path = work_path(spark, "course_attendance_sorted")
    write_sorted(read_table(spark, data_dir, "course_attendance"), path, ATTENDANCE_SORT_KEY)
    return spark.read.schema(table_schema("course_attendance")).parquet(path)
