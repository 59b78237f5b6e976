"""Report refresh driven by a stream of attendance changes.

After every micro-batch of attendance changelog rows, the report over
everything seen so far is brought up to date in the versioned report table,
each run stamped later than the one before.  Only the schedules a batch
touches are recomputed, so a batch costs in proportion to what it changes.
Rows seen are kept in idempotent batch folders.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import utc_datetime
from rollcall.operators.report_table import ReportTable
from rollcall.plans.refresh import DEFAULT_RUN_TS
from rollcall.plans.incremental import IncrementalReport
from rollcall.sources.messages import file_stream
from rollcall.sources.tables import read_table
from rollcall.streaming.sinks import ensure_folder, read_batches, write_batch


# Bounds the first state: every version of the other changelogs counts.
_ALL_VERSIONS = "9999-12-31 00:00:00"


def refresh_per_batch(spark: SparkSession, attendance_stream: DataFrame,
                      other_logs: dict[str, DataFrame], table: ReportTable, work: str,
                      first_run_ts: str | datetime = DEFAULT_RUN_TS) -> None:
    """Run the stream to its end, refreshing ``table`` after every micro-batch.

    The report over everything seen so far is kept up to date incrementally:
    each batch rebuilds only the schedules its attendance versions touch and
    appends the report keys those schedules feed (see
    :class:`rollcall.plans.incremental.IncrementalReport`).  The state starts
    from the other changelogs with no attendance; keys the stored table
    disagrees with are refreshed by the first batch.  Run ``k`` is stamped
    ``first_run_ts + k seconds``.
    """
    entity = schemas.ATTENDANCE_ENTITY
    seen_path = f"{work}/attendance_seen"
    ensure_folder(spark, seen_path, entity.changelog_schema)
    table.create_if_absent()
    state = IncrementalReport(spark, f"{work}/state")
    start = utc_datetime(first_run_ts)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, seen_path, batch_id)
        logs = dict(other_logs)
        logs[entity.source_table] = read_batches(spark, seen_path, entity.changelog_schema)
        if state.version is None:
            nothing_seen = dict(logs)
            nothing_seen[entity.source_table] = logs[entity.source_table].where(F.lit(False))
            state.bootstrap(nothing_seen, _ALL_VERSIONS, table)
        new = {t: log.where(F.lit(False)) for t, log in other_logs.items()}
        new[entity.source_table] = batch.select(*entity.changelog_schema.fieldNames())
        state.refresh(logs, start + timedelta(seconds=batch_id), table, new=new)

    query = (attendance_stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from rollcall.plans.refresh import seeded_table
    from rollcall.session import work_path

    work = work_path(spark, "stream_report_refresh")
    table = seeded_table(spark, data_dir, "stream_report_table")
    entity = schemas.ATTENDANCE_ENTITY
    stream = file_stream(spark, f"{data_dir}/{entity.changelog_name}.parquet", entity.changelog_schema)
    others = {e.source_table: read_table(spark, data_dir, e.changelog_name)
              for e in schemas.ENTITIES.values() if e is not entity}
    refresh_per_batch(spark, stream, others, table, work)
    return table.read_latest().select(*schemas.REPORT_KEY, "attendance_pct")
