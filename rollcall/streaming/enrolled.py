"""Attendance matched to enrollments while both arrive.

Attendance may be reported before the student's enrollment is, and the other
way round.  Two changes are matched if they name the same student and schedule
and their change times lie at most ``WAIT`` apart.  Each side's changes are
kept as state for that long, and dropped once both streams have moved past it.
A stream may deliver changes up to ``LATE`` out of order.  What arrives later
than that may find its partner gone; the batch report still counts it.

Changes without a student or schedule match nothing, and deletes are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.session import work_path
from rollcall.sources.messages import file_stream
from rollcall.sources.tables import table_path

WAIT = "180 days"
LATE = "7 days"


def match_enrollments(attendance: DataFrame, enrollment: DataFrame, wait: str = WAIT, late: str = LATE) -> DataFrame:
    """Every attendance change with each enrollment change that it matches; both inputs are changelogs, streamed or not."""
    came = (attendance.where("op <> 'd'").withWatermark("cdc_ts", late)
            .select("student_id", "schedule_id", F.col("id").alias("attendance_id"), "attend_dt", F.col("seq").alias("attendance_seq"),
                    F.col("cdc_ts").alias("attendance_ts")))
    enrolled = (enrollment.where("op <> 'd'").withWatermark("cdc_ts", late)
                .select(F.col("student_id").alias("_student"), F.col("schedule_id").alias("_schedule"), F.col("id").alias("enrollment_id"),
                        "academic_year", "semester", F.col("seq").alias("enrollment_seq"), F.col("cdc_ts").alias("enrollment_ts")))
    near = F.expr(f"enrollment_ts BETWEEN attendance_ts - INTERVAL {wait} AND attendance_ts + INTERVAL {wait}")
    return (came.join(enrolled, (F.col("student_id") == F.col("_student")) & (F.col("schedule_id") == F.col("_schedule")) & near)
            .drop("_student", "_schedule"))


def record_matches(matches: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the matches of everything that the streams hold by now to ``path``, each once."""
    query = (matches.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def run_stream_enrolled_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matches of the two changelogs; copies of a change count once."""
    root = work_path(spark, "stream_enrolled_attendance")
    attendance, enrollment = (file_stream(spark, table_path(data_dir, entity.changelog_name), entity.changelog_schema)
                              for entity in (schemas.ATTENDANCE_ENTITY, schemas.ENROLLMENT_ENTITY))
    matches = match_enrollments(attendance, enrollment)
    record_matches(matches, f"{root}/matches", f"{root}/checkpoint")
    return spark.read.schema(matches.schema).parquet(f"{root}/matches").distinct()
