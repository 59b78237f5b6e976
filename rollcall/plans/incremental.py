"""Incremental report refresh: recompute only what new changelog versions touch.

The report is a sum over (schedule, label, week) *pairs* -- weekly
attendees and roster sizes per schedule -- grouped by (label, week, course
name).  The job keeps the pairs in parts by schedule and the sums in parts by
report key, and each run:

1. takes the ids whose versions are not those folded in, so a version counts
   as new when it arrives, whatever its change time or arrival number says
   (a stream's micro-batch is new as it is);
2. finds the schedules they touch: schedules any version of a changed
   attendance or enrollment id points at, changed schedules, and schedules
   of changed courses;
3. rebuilds the pairs of those schedules only, from the current state of the
   versions that concern them (semi-joins on the touched schedule ids keep
   the version resolution to that subset), and replaces the parts that hold
   them;
4. adds the difference between the new and the old pairs to the sums of the
   report keys that they feed, again reading and replacing only the parts of
   those keys, and appends these keys to the report table stamped with the
   run time.

All counts are whole numbers, so adding differences gives exactly what a
recount gives.  Keys nobody touched keep their earlier rows; a key whose last
pair vanished keeps its last row, exactly as a full refresh would leave it.  A
run with no new versions writes nothing.  The first run builds the state as of
``since`` and also refreshes keys where the table disagrees with that state.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall import schemas
from rollcall.functions.calendar import utc_timestamp
from rollcall.operators.report_table import ReportTable, latest_rows
from rollcall.plans.refresh import DEFAULT_RUN_TS, seeded_table
from rollcall.plans.report import (live_entities, roster_week_pairs, touched_schedules,
                                   versions_concerning)
from rollcall.sources.parts import PARTS, PartedTable, numbered_folders
from rollcall.sources.tables import changelogs

PAIRS = T.StructType([
    T.StructField("schedule_id", T.StringType()),
    T.StructField("semester_id", T.StringType()),
    T.StructField("week_id", T.IntegerType()),
    T.StructField("course_name", T.StringType()),
    T.StructField("attended_count", T.LongType()),
    T.StructField("enrolled_count", T.LongType()),
])
SUMS = T.StructType([f for f in PAIRS.fields if f.name in schemas.REPORT_KEY] + [
    T.StructField("attended", T.LongType()),
    T.StructField("enrolled", T.LongType()),
    T.StructField("pairs", T.LongType()),
])
PROGRESS = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("versions", T.LongType()),
])
KEYS = T.StructType([f for f in PAIRS.fields if f.name in schemas.REPORT_KEY])
TOUCHED = T.StructType([T.StructField("schedule_id", T.StringType())])
DEFAULT_SINCE = "2025-06-01 00:00:00"


def _key_match(left: DataFrame, right: DataFrame):
    """NULL-safe equality on the report key (a NULL week or label matches NULL)."""
    cond = None
    for k in schemas.REPORT_KEY:
        c = left[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return cond


def _renamed_keys(keys: DataFrame) -> DataFrame:
    return keys.select(*[F.col(k).alias(f"_k_{k}") for k in schemas.REPORT_KEY])


def pair_sums(pairs: DataFrame, sign: int = 1) -> DataFrame:
    """What ``pairs`` add to the sums of their report keys, or take away with a ``sign`` of -1."""
    return pairs.select(*schemas.REPORT_KEY, *[(F.coalesce(count, F.lit(0)) * F.lit(sign)).cast("long").alias(name) for name, count in
                                               (("attended", "attended_count"), ("enrolled", "enrolled_count"), ("pairs", F.lit(1)))])


def added(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*schemas.REPORT_KEY).agg(*[F.sum(name).alias(name) for name in ("attended", "enrolled", "pairs")])


def key_values(sums: DataFrame) -> DataFrame:
    """Report rows of the summed keys."""
    attended, enrolled = (F.col(name).cast("double") for name in ("attended", "enrolled"))
    pct = F.when(enrolled == 0, F.lit(0.0)).otherwise(attended / enrolled * F.lit(100.0))
    return sums.select(*schemas.REPORT_KEY, pct.alias("attendance_pct"))


def fingerprints(logs: dict[str, DataFrame]) -> DataFrame:
    """One hash of all distinct versions of each id, per changelog."""
    parts = [log.select(F.lit(t).alias("source_table"), "id", F.xxhash64(*log.columns).alias("version"))
             for t, log in logs.items()]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.distinct().groupBy("source_table", "id").agg(F.bit_xor("version").alias("versions"))


class IncrementalReport:
    """State of an incrementally refreshed report, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str, parts: int = PARTS):
        self.spark = spark
        self.path = path
        self.pairs = PartedTable(spark, f"{path}/pairs", PAIRS, ["schedule_id"], parts)
        self.sums = PartedTable(spark, f"{path}/sums", SUMS, schemas.REPORT_KEY, parts)

    # -- versioned state folders ------------------------------------------
    def _versions(self, name: str) -> list[int]:
        return numbered_folders(self.spark, f"{self.path}/{name}", "v")

    def _read(self, name: str, schema: T.StructType, version: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}/v={version}")

    def _write(self, df: DataFrame, name: str, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/v={version}")

    def _finish(self, version: int) -> None:
        self._write(self.spark.range(0), "finished", version)

    @property
    def version(self) -> int | None:
        done = self._versions("finished")
        return done[-1] if done else None

    # -- runs ---------------------------------------------------------------
    def bootstrap(self, logs: dict[str, DataFrame], since: str | datetime,
                  table: ReportTable) -> None:
        """Build the pairs as of ``since`` and note keys the table disagrees on."""
        as_of = {t: log.where(F.col("cdc_ts") <= utc_timestamp(since)) for t, log in logs.items()}
        live = live_entities(as_of)
        self.pairs.replace(0, [], roster_week_pairs(live["course"], live["schedule"], live["enrollment"], live["course_attendance"]))
        self.sums.replace(0, [], added(pair_sums(self.pairs.read(0))))
        values = key_values(self.sums.read(0))
        stored = table.read_latest()
        stored_k = stored.select(*[F.col(c).alias(f"_k_{c}") for c in schemas.REPORT_KEY],
                                 F.col("attendance_pct").alias("_stored"))
        joined = values.join(stored_k, _key_match(values, stored_k), "left")
        pending = joined.where(~F.col("attendance_pct").eqNullSafe(F.col("_stored"))).select(
            *schemas.REPORT_KEY)
        self._write(pending, "pending", 0)
        self._write(fingerprints(as_of), "progress", 0)
        self._finish(0)

    def _new_versions(self, logs: dict[str, DataFrame], progress: DataFrame) -> dict[str, DataFrame]:
        """All versions of the ids whose versions differ from those folded in."""
        changed = fingerprints(logs).join(progress, ["source_table", "id", "versions"], "left_anti")
        path = f"{self.path}/changed/v={self.version + 1}"
        changed.select("source_table", "id").write.mode("overwrite").parquet(path)
        changed = self.spark.read.parquet(path)
        return {t: log.join(changed.where(F.col("source_table") == F.lit(t)).select("id"), "id", "left_semi")
                for t, log in logs.items()}

    def refresh(self, logs: dict[str, DataFrame], run_ts: str | datetime,
                table: ReportTable, new: dict[str, DataFrame] | None = None) -> bool:
        """Fold in new versions and append changed keys; False when nothing was new.

        ``logs`` hold every version so far.  The new ones are those beyond the
        recorded progress, unless a caller that knows them (a stream's
        micro-batch) passes them as ``new``.
        """
        version, streamed = self.version, new is not None
        if not streamed:
            last = max(number for number in self._versions("progress") if number <= version)
            new = self._new_versions(logs, self._read("progress", PROGRESS, last))
        pending = (self._read("pending", KEYS, version) if version in self._versions("pending")
                   else self.spark.createDataFrame([], KEYS))
        if all(df.isEmpty() for df in new.values()) and pending.isEmpty():
            return False

        # The touched schedules and the new pairs are written once and read
        # back, so the version resolution behind them runs a single time.
        self._write(touched_schedules(logs, new), "touched", version + 1)
        touched = self._read("touched", TOUCHED, version + 1)
        subset = self._live_subset(logs, touched)
        self._write(roster_week_pairs(subset["course"], subset["schedule"], subset["enrollment"],
                                      subset["course_attendance"]).select(*PAIRS.fieldNames()), "fresh", version + 1)
        fresh = self._read("fresh", PAIRS, version + 1)
        parts = self.pairs.parts_of(touched)
        old = self.pairs.read(version, parts)
        self.pairs.replace(version + 1, parts, old.join(touched, "schedule_id", "left_anti").unionByName(fresh))

        before = old.join(touched, "schedule_id", "left_semi")
        self._write(added(pair_sums(fresh).unionByName(pair_sums(before, -1))), "moved", version + 1)
        moved = self._read("moved", SUMS, version + 1)
        parts = self.sums.parts_of(moved)
        self.sums.replace(version + 1, parts, added(self.sums.read(version, parts).unionByName(moved)).where(F.col("pairs") > 0))

        keys = moved.select(*schemas.REPORT_KEY).unionByName(pending)
        known = _renamed_keys(keys.distinct())
        sums = self.sums.read(version + 1, self.sums.parts_of(keys))
        table.append(key_values(sums.join(known, _key_match(sums, known), "left_semi")), run_ts, run_id=f"incremental-{version + 1}")

        if not streamed:  # a stream's own checkpoint says what it has read
            self._write(fingerprints(logs), "progress", version + 1)
        self._finish(version + 1)
        return True

    def _live_subset(self, logs: dict[str, DataFrame], touched: DataFrame) -> dict[str, DataFrame]:
        """Current state of the versions that concern the touched schedules."""
        out = live_entities(versions_concerning(logs, touched))
        for t in ("course_attendance", "enrollment"):
            out[t] = out[t].join(touched, "schedule_id", "left_semi")
        return out


def run_report_incremental_refresh(spark: SparkSession, data_dir: str,
                                   run_ts: str | datetime = DEFAULT_RUN_TS,
                                   since: str | datetime = DEFAULT_SINCE) -> DataFrame:
    """First incremental run after ``since`` over the stored report; the table read back."""
    from rollcall.session import work_path

    logs = changelogs(spark, data_dir)
    table = seeded_table(spark, data_dir, "report_incremental_table")
    state = IncrementalReport(spark, work_path(spark, "report_incremental_state"))
    state.bootstrap(logs, since, table)
    state.refresh(logs, run_ts, table)
    return latest_rows(table.read_all())
