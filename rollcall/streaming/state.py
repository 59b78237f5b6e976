"""State kept up to date by a stream, with work per micro-batch proportional to the batch.

**Current state.**  The newest version per key is a streaming aggregation,
``max_by(row, (cdc_ts, seq))`` grouped by key, held in Spark's state store.
In update mode each micro-batch emits the newest version of every key it
touched -- an upsert, or a delete marker -- and appends those events to an
idempotent batch folder.  Readers take the newest event per key; delete
markers stay, so a late older version can neither win in the state store
nor revive the row on read.  Arrival order and batch boundaries do not
change the result.

**Daily headcount.**  Distinct attendees per (schedule, date) are counted on
read from the current state of the attendance records, so a record that was
deleted or moved to another date no longer counts where it stood.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.operators.envelope import lake_changelog
from rollcall.operators.versions import VERSION_ORDER, latest_per_key
from rollcall.plans.mart import daily_headcount
from rollcall.sources.messages import file_stream, message_stream
from rollcall.streaming.sinks import ensure_folder, read_batches, write_batch


# ---------------------------------------------------------------------------
# Current state
# ---------------------------------------------------------------------------

def newest_versions(versions: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Streaming newest version per key (an update-mode aggregation)."""
    keys = list(keys)
    rest = [c for c in versions.columns if c not in keys]
    newest = F.max_by(F.struct(*rest), F.struct(*VERSION_ORDER)).alias("_v")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c)
                                                               for c in rest])


class CurrentStateTable:
    """A current-state table stored as upsert events, resolved newest-per-key on read."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str] = ("id",)):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def write(self, upserts: DataFrame, batch_id: int) -> None:
        write_batch(upserts.select(*self.schema.fieldNames()), self.path, batch_id)

    def read_versions(self) -> DataFrame:
        """The newest version per key, delete markers included."""
        return latest_per_key(read_batches(self.spark, self.path, self.schema), self.keys)

    def read_live(self) -> DataFrame:
        """Live rows: keys whose newest version is not a delete."""
        return self.read_versions().where(F.col("op") != F.lit("d"))

    def compact(self, new_path: str) -> "CurrentStateTable":
        """Write one row per key (delete markers kept) to a new folder and return it.

        Readers switch to the returned table; the folder being read is never
        rewritten.
        """
        if new_path.rstrip("/") == self.path.rstrip("/"):
            raise ValueError("compaction must write to a new folder")
        write_batch(self.read_versions(), new_path, 0)
        return CurrentStateTable(self.spark, new_path, self.schema, self.keys)


def maintain_current_state(spark: SparkSession, versions: DataFrame, table: CurrentStateTable,
                           checkpoint: str, available_now: bool = True,
                           wait: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of changelog rows into ``table``."""
    ensure_folder(spark, table.path, table.schema)
    writer = (newest_versions(versions, table.keys).writeStream.outputMode("update")
              .foreachBatch(table.write).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def live_headcount(attendance: CurrentStateTable) -> DataFrame:
    """Distinct students per (schedule, date) over the live attendance records."""
    complete = attendance.read_live().dropna(subset=["schedule_id", "attend_dt", "student_id"])
    return daily_headcount(complete).select("schedule_id", "attend_dt", "student_attending")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def run_stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from rollcall.session import work_path

    root = work_path(spark, "stream_current_state")
    entity = schemas.SCHEDULE_ENTITY
    table = CurrentStateTable(spark, f"{root}/schedule", entity.changelog_schema)
    versions = lake_changelog(message_stream(spark, f"{data_dir}/lake_messages.parquet"), entity)
    maintain_current_state(spark, versions, table, f"{root}/checkpoint")
    return table.read_live().select(*entity.columns, "cdc_ts", "seq")


def run_stream_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    from rollcall.session import work_path

    root = work_path(spark, "stream_daily_headcount")
    entity = schemas.ATTENDANCE_ENTITY
    table = CurrentStateTable(spark, f"{root}/attendance", entity.changelog_schema)
    log = file_stream(spark, f"{data_dir}/{entity.changelog_name}.parquet", entity.changelog_schema)
    maintain_current_state(spark, log, table, f"{root}/checkpoint")
    return live_headcount(table)
