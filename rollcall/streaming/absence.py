"""Absence alerts during the term, from attendance that arrives as a stream.

No message ever says that a student stayed away.  The stream therefore only
keeps which days each student attended, and the latest attendance day of all
is the clock: once anyone's attendance moves it past a planned session, that
session counts as missed for every enrolled student who was not there.

Each micro-batch appends its distinct days to a folder of its own, so a replay
after a failure changes nothing and a restarted query goes on where it
stopped.  Alerts are read from the stored days, so attendance that arrives
late withdraws, shortens or splits them, whatever its delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall import schemas
from rollcall.operators.engagement import absence_alerts
from rollcall.sources.messages import file_stream
from rollcall.sources.tables import read_table, table_path
from rollcall.streaming.sinks import ensure_folder, read_batches, write_batch

DAYS = T.StructType([T.StructField("student_id", T.LongType()), T.StructField("schedule_id", T.LongType()),
                     T.StructField("attend_dt", T.DateType())])


def record_attendance(spark: SparkSession, attendance: DataFrame, path: str, checkpoint: str) -> None:
    """Store the attended days of everything that ``attendance``, a stream, holds by now."""
    def store(batch: DataFrame, batch_id: int) -> None:
        days = batch.where("attend_dt is not null").select(*DAYS.fieldNames()).distinct()
        write_batch(days.sortWithinPartitions("schedule_id", "student_id"), path, batch_id)

    ensure_folder(spark, path, DAYS)
    (attendance.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_alerts(spark: SparkSession, path: str, schedule: DataFrame, enrollment: DataFrame, misses: int = 3) -> DataFrame:
    """The alerts that hold by the latest stored attendance day."""
    days = read_batches(spark, path, DAYS)
    return absence_alerts(schedule, enrollment, days, days.agg(F.max("attend_dt")).first()[0], misses)


def run_stream_absence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from rollcall.session import work_path

    root = work_path(spark, "stream_absence_alerts")
    stream = file_stream(spark, table_path(data_dir, "course_attendance"), schemas.COURSE_ATTENDANCE)
    record_attendance(spark, stream, f"{root}/days", f"{root}/checkpoint")
    return read_alerts(spark, f"{root}/days", read_table(spark, data_dir, "course_schedule"), read_table(spark, data_dir, "enrollment"))
