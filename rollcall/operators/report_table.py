"""The versioned report table: append runs, resolve the newest row per key on read.

Plain Parquet has no in-place update, so the report is kept the way a
replacing merge tree keeps it: every run appends its rows stamped with the
run time, and readers take the newest row per key (``semester_id,
week_id, course_name``, a NULL week matching NULL).  A key that drops out of
a later run keeps its last row.  Compaction writes the resolved rows to a
new folder that readers switch to; it never rewrites the folder being read.

The table holds one row per key and run; its keys (labels x weeks x course
names) do not grow with the attendance rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import utc_timestamp

KEY = list(schemas.REPORT_KEY)
VALUE_COLUMNS = ["attendance_pct", "calculation_time"]


def latest_rows(report: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Newest row per key: latest calculation_time, then the greater percentage.

    Grouping treats NULL keys as equal, so a NULL week matches NULL.
    """
    newest = F.max_by(F.struct(*VALUE_COLUMNS), F.struct("calculation_time", "attendance_pct"))
    return (report.groupBy(*key).agg(newest.alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS]))


def run_changes(report: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per key, the two most recent runs and the change of the percentage.

    Exact repeats count once and rows sharing a key and time keep the
    greater percentage.  Keys with a single run give no row.
    """
    key = list(key)
    per_run = (report.groupBy(*key, "calculation_time")
               .agg(F.max("attendance_pct").alias("attendance_pct")))
    # Null-safe partitioning: a window partitions NULL keys together.
    w = Window.partitionBy(*key).orderBy(F.col("calculation_time").desc())
    ranked = per_run.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)

    def pick(rank: int, c: str):
        return F.max(F.when(F.col("_rank") == rank, F.col(c)))

    return (ranked.groupBy(*key)
            .agg(pick(2, "calculation_time").alias("previous_time"),
                 pick(2, "attendance_pct").alias("previous_pct"),
                 pick(1, "calculation_time").alias("latest_time"),
                 pick(1, "attendance_pct").alias("latest_pct"),
                 F.count(F.lit(1)).alias("_runs"))
            .where(F.col("_runs") == 2)
            .withColumn("delta", F.col("latest_pct") - F.col("previous_pct"))
            .drop("_runs"))


class ReportTable:
    """A versioned report table stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create_if_absent(self) -> "ReportTable":
        """Create the (empty) table unless it exists already."""
        empty = self.spark.createDataFrame([], schemas.WEEKLY_REPORT)
        empty.write.mode("ignore").parquet(self.path)
        return self

    def append(self, rows: DataFrame, run_ts: str | datetime | None = None,
               run_id: str | None = None) -> None:
        """Append one run: ``rows`` (without calculation_time) stamped with ``run_ts``.

        Existing rows are never touched.  Without ``run_ts`` the current
        time is used.  Each run lands in its own ``run=<run_id>`` folder;
        writing the same run id again replaces that run only, so a retried
        run never appends twice.
        """
        stamp = F.current_timestamp() if run_ts is None else utc_timestamp(run_ts)
        stamped = rows.select(*[c for c in schemas.WEEKLY_REPORT.fieldNames() if c != "calculation_time"],
                              stamp.alias("calculation_time"))
        self.append_rows(stamped, run_id)

    def append_rows(self, rows: DataFrame, run_id: str | None = None) -> None:
        """Append rows that already carry their calculation_time."""
        run_id = run_id or uuid.uuid4().hex
        (rows.select(*schemas.WEEKLY_REPORT.fieldNames())
         .write.mode("overwrite").parquet(f"{self.path}/run={run_id}"))

    def read_all(self) -> DataFrame:
        """Every stored row, repeats included."""
        return (self.spark.read.schema(schemas.WEEKLY_REPORT).parquet(self.path)
                .select(*schemas.WEEKLY_REPORT.fieldNames()))

    def read_run(self, run_id: str) -> DataFrame:
        """The rows one run appended."""
        return self.spark.read.schema(schemas.WEEKLY_REPORT).parquet(f"{self.path}/run={run_id}")

    def read_latest(self) -> DataFrame:
        """The table as its users see it: one row per key."""
        return latest_rows(self.read_all())

    def compact(self, new_path: str) -> "ReportTable":
        """Write the newest row per key to ``new_path`` and return that table.

        ``new_path`` must be a new folder; readers switch to it afterwards.
        """
        if new_path.rstrip("/") == self.path.rstrip("/"):
            raise ValueError("compaction must write to a new folder")
        (self.read_latest().repartitionByRange(*KEY).sortWithinPartitions(*KEY)
         .write.mode("errorifexists").parquet(f"{new_path}/run=compacted"))
        return ReportTable(self.spark, new_path)


def key_history(report: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Every value a report key took, with the interval each was the current one.

    One row per key and distinct calculation_time (exact repeats once; rows
    sharing a key and time keep the greater percentage): valid_from is that
    time, valid_to the next run's time for the key (NULL for the newest),
    is_current marks the newest.
    """
    from rollcall.operators.ordered import next_value

    key = list(key)
    per_run = (report.groupBy(*key, "calculation_time")
               .agg(F.max("attendance_pct").alias("attendance_pct")))
    ranged = next_value(per_run, key, ["calculation_time"], "calculation_time", "valid_to")
    return ranged.select(*key, "attendance_pct", F.col("calculation_time").alias("valid_from"),
                         "valid_to", F.col("valid_to").isNull().alias("is_current"))
