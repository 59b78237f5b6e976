"""Distinct attendees per week, month and year that add up without a recount.

Distinct counts of parts cannot be added, but sets can be joined.  Each load
reduces its attendance to small bit sets: one 64-bit word for 64 neighbouring
student ids of a schedule and period, with a bit for every student seen.  Words
of later loads are joined by OR, so old attendance is never read again, and
repeated attendance changes nothing.  Courses and the whole school are joined
from the words of their schedules.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.session import work_path
from rollcall.sources.tables import read_table

WORDS = T.StructType([
    T.StructField("schedule_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("word", T.LongType()),
    T.StructField("seen", T.LongType()),
])

# Most rows whose bit sets a task joins, on average.
TASK_ROWS = 500_000


def _tasks(rows: DataFrame) -> int:
    return max(1, math.ceil(rows.count() / TASK_ROWS))


def _periods(day: str) -> Column:
    starts = {"week": F.date_sub(day, F.dayofweek(day) - 1), "month": F.trunc(day, "month"), "year": F.trunc(day, "year")}
    return F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()))


def attendee_words(attendance: DataFrame) -> DataFrame:
    """Bit sets of the students seen per schedule, period and word of 64 student ids.

    Few rows of a file share a word, so the rows are dealt out by it before
    they are joined; a task then holds only the words of its own rows.
    """
    seen = attendance.where(F.col("student_id").isNotNull() & F.col("schedule_id").isNotNull() & F.col("attend_dt").isNotNull())
    bit = F.expr("shiftleft(1L, cast(pmod(student_id, 64) as int))")
    daily = (seen.select("schedule_id", "attend_dt", F.expr("shiftright(student_id, 6)").alias("word"), bit.alias("seen"))
             .repartition(_tasks(attendance), "schedule_id", "word")
             .groupBy("schedule_id", "attend_dt", "word").agg(F.bit_or("seen").alias("seen")))
    return (daily.select("schedule_id", F.explode(_periods("attend_dt")).alias("p"), "word", "seen")
            .groupBy("schedule_id", "p.period", "p.period_start", "word").agg(F.bit_or("seen").alias("seen")))


def attendee_counts(words: DataFrame, schedule: DataFrame) -> DataFrame:
    """Distinct students per period of every schedule, every course and the school."""
    courses = schedule.select(F.col("id").alias("schedule_id"), "course_id").where(F.col("course_id").isNotNull())
    scopes = {
        "schedule": words.withColumn("scope_id", F.col("schedule_id")),
        "course": words.join(courses, "schedule_id").withColumn("scope_id", F.col("course_id")),
        "school": words.withColumn("scope_id", F.lit(None).cast("long")),
    }
    tasks, out = _tasks(words), None
    for scope, rows in scopes.items():
        sets = (rows.repartition(tasks, "scope_id", "word")
                .groupBy("scope_id", "period", "period_start", "word").agg(F.bit_or("seen").alias("seen")))
        counts = (sets.groupBy("scope_id", "period", "period_start").agg(F.sum(F.bit_count("seen")).alias("students"))
                  .select(F.lit(scope).alias("scope"), "scope_id", "period", "period_start", "students"))
        out = counts if out is None else out.unionByName(counts)
    return out


class AttendeeRollup:
    """The stored bit sets of all loads below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, attendance: DataFrame, name: str | None = None) -> None:
        """Add attendance.  A load that is repeated under its name replaces its first attempt."""
        attendee_words(attendance).write.mode("overwrite").parquet(f"{self.path}/load={name or uuid.uuid4().hex}")

    def counts(self, schedule: DataFrame) -> DataFrame:
        return attendee_counts(self.spark.read.schema(WORDS).parquet(self.path).select(*WORDS.fieldNames()), schedule)


def run_attendee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attendees per week, month and year of all attendance."""
    rollup = AttendeeRollup(spark, work_path(spark, "attendee-rollup"))
    rollup.load(read_table(spark, data_dir, "course_attendance"))
    return rollup.counts(read_table(spark, data_dir, "course_schedule"))
