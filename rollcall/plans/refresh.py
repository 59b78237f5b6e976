"""Report refresh jobs: rerunnable daily upserts, catch-up runs and table upkeep.

A refresh recomputes the whole warehouse report from the changelogs and
appends it to the versioned report table stamped with the run time; readers
then see the newest row per key.  Rerunning with the same inputs and a
later run time changes only ``calculation_time``.  Keys a run no longer
produces keep their last row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import sunday_week, utc_timestamp
from rollcall.functions.labels import semester_label
from rollcall.operators.report_table import KEY, ReportTable, key_history, latest_rows, run_changes
from rollcall.operators.versions import VERSION_ORDER, by_day, state_ranges
from rollcall.plans.report import attendance_report, attendance_shares, report_from_changelogs, roster_week_pairs
from rollcall.session import work_path
from rollcall.sources.tables import changelogs, read_table

# A run time after every stored run of the shipped report table.
DEFAULT_RUN_TS = "2025-07-01 00:00:00"


def refresh(table: ReportTable, logs: dict[str, DataFrame],
            run_ts: str | datetime | None = DEFAULT_RUN_TS) -> ReportTable:
    """One refresh: create the table if absent and append the report stamped ``run_ts``."""
    table.create_if_absent()
    table.append(report_from_changelogs(logs), run_ts)
    return table


def seeded_table(spark: SparkSession, data_dir: str, name: str) -> ReportTable:
    """A report table in a new work folder holding the stored weekly_report rows."""
    table = ReportTable(spark, work_path(spark, name))
    table.append_rows(read_table(spark, data_dir, "weekly_report"))
    return table


def run_report_insert_select(spark: SparkSession, data_dir: str,
                             run_ts: str | datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The whole table after appending one run; nothing updated or deleted."""
    table = seeded_table(spark, data_dir, "report_insert_select")
    table.append(report_from_changelogs(changelogs(spark, data_dir)), run_ts)
    return table.read_all()


def run_report_refresh(spark: SparkSession, data_dir: str,
                       run_ts: str | datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Refresh, then compact into a new folder; returns the compacted table."""
    table = refresh(seeded_table(spark, data_dir, "report_refresh"),
                    changelogs(spark, data_dir), run_ts)
    return table.compact(work_path(spark, "report_refresh_compacted")).read_all()


def run_report_latest_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rows(read_table(spark, data_dir, "weekly_report"))


def run_report_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_changes(read_table(spark, data_dir, "weekly_report"))


def run_report_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored report into a new folder and read it back."""
    source = ReportTable(spark, f"{data_dir.rstrip('/')}/weekly_report.parquet")
    return source.compact(work_path(spark, "report_compaction")).read_all()


def _days(first_day: str | date, last_day: str | date) -> list[date]:
    first = date.fromisoformat(first_day) if isinstance(first_day, str) else first_day
    last = date.fromisoformat(last_day) if isinstance(last_day, str) else last_day
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def _cutoff(day: date) -> datetime:
    return datetime(day.year, day.month, day.day) + timedelta(days=1)


def replay_days(table: ReportTable, logs: dict[str, DataFrame], first_day: str | date,
                last_day: str | date) -> ReportTable:
    """Replay missed daily runs one by one, writing every run's full rows.

    The run for day D sees only versions changed before D + 1 day and is
    stamped D + 1 day 00:00 UTC, as it would have been had it run on time.
    Each run is one distributed job whose time bound reaches the Parquet
    scans.  Use it when every intermediate run must be kept; :func:`backfill`
    leaves the same rows visible at a fraction of the cost.
    """
    table.create_if_absent()
    for day in _days(first_day, last_day):
        cutoff = _cutoff(day)
        as_of = {name: log.where(F.col("cdc_ts") < utc_timestamp(cutoff))
                 for name, log in logs.items()}
        table.append(report_from_changelogs(as_of), cutoff, run_id=f"day-{day.isoformat()}")
    return table


def backfill(table: ReportTable, logs: dict[str, DataFrame], first_day: str | date,
             last_day: str | date) -> ReportTable:
    """Catch up missed daily runs together.

    Readers see, per key, the row of the last run that produced it.  The
    last day's run produces every key that exists at its cut-off, so it is
    computed in full.  Only keys missing from it need the days before, so
    those are computed, by day, from just the rosters and weeks that can
    have produced such a key.  Each key then gets the row of the last day it
    appears, stamped as that day's run would have been.  Runs whose rows a
    later run overrides for the same key are not stored.
    """
    days = _days(first_day, last_day)
    first, last = days[0], days[-1]
    table.create_if_absent()
    spark, root = table.spark, work_path(table.spark, "backfill")
    states = {}
    for t, log in logs.items():
        columns = schemas.ENTITIES[t].columns
        ranges = state_ranges(log.select(*columns, "op", *VERSION_ORDER), first, last)
        ranges.select(*columns, "from_day", "to_day").write.parquet(f"{root}/{t}")
        states[t] = spark.read.parquet(f"{root}/{t}")
    # Stored enrollments take a small part of their size in memory, so Spark would broadcast millions of them.
    states["enrollment"] = states["enrollment"].hint("merge")

    final = {t: rows.where(F.col("to_day") == F.lit(last)) for t, rows in states.items()}
    last_run_id = f"day-{last.isoformat()}"
    table.append(attendance_report(final["course"], final["schedule"], final["enrollment"], final["course_attendance"]),
                 _cutoff(last), run_id=last_run_id)

    possible = _possible_pairs(states, first, last)
    _null_safe(possible, table.read_run(last_run_id), KEY, "left_anti").write.parquet(f"{root}/missing")
    missing = spark.read.parquet(f"{root}/missing")
    daily = {t: by_day(rows) for t, rows in _states_behind(states, missing).items()}
    pairs = roster_week_pairs(daily["course"], daily["schedule"], daily["enrollment"], daily["course_attendance"], by=["day"])
    gone = attendance_shares(_null_safe(pairs, missing, ["schedule_id", *KEY], "left_semi"), by=["day"])
    newest = F.max_by(F.struct("day", "attendance_pct"), F.col("day"))
    earlier = (gone.groupBy(*KEY).agg(newest.alias("_v"))
               .select(*KEY, F.col("_v.attendance_pct").alias("attendance_pct"),
                       F.timestamp_micros(
                           (F.unix_date(F.col("_v.day")) + 1).cast("long") * F.lit(86_400_000_000))
                       .alias("calculation_time")))
    table.append_rows(earlier, run_id=f"days-{first.isoformat()}-{last.isoformat()}")
    return table


def _possible_pairs(states: dict[str, DataFrame], first: date, last: date) -> DataFrame:
    """The schedule and report key of every pair that some day's report can hold, and perhaps of some more.

    Versions are matched whether or not they were live on the same day.  A
    roster has no row without a week if one student was enrolled and had
    attended on all days.
    """
    always = F.max((F.col("from_day") == F.lit(first)) & (F.col("to_day") == F.lit(last)))
    pair = ["student_id", "schedule_id"]
    seen = (states["course_attendance"].where("attend_dt is not null").dropna(subset=pair)
            .groupBy(*pair, sunday_week("attend_dt").alias("week_id")).agg(always.alias("_seen")))
    enrollment = states["enrollment"].withColumn("semester_id", semester_label())
    enrolled = enrollment.dropna(subset=pair).groupBy(*pair, "semester_id").agg(always.alias("_enrolled"))
    weeks = (seen.join(enrolled, pair).groupBy("schedule_id", "semester_id", "week_id")
             .agg(F.max(F.col("_seen") & F.col("_enrolled")).alias("_always")))
    rosters = (enrollment.select("schedule_id", "semester_id").distinct()
               .join(weeks.where("_always"), ["schedule_id", "semester_id"], "left_anti")
               .withColumn("week_id", F.lit(None).cast("int")))
    names = (states["schedule"].select(F.col("id").alias("schedule_id"), "course_id")
             .join(states["course"].select(F.col("id").alias("course_id"), F.col("name").alias("course_name")), "course_id")
             .select("schedule_id", "course_name").distinct())
    return weeks.drop("_always").unionByName(rosters).join(names, "schedule_id")


def _states_behind(states: dict[str, DataFrame], pairs: DataFrame) -> dict[str, DataFrame]:
    """The versions from which ``pairs`` are computed; a pair without a week needs its schedule's whole attendance."""
    weeks = pairs.groupBy("schedule_id").agg(F.collect_set("week_id").alias("_weeks"), F.max(F.col("week_id").isNull()).alias("_all"))
    attendance = (states["course_attendance"].join(weeks, "schedule_id")
                  .where(F.col("_all") | F.array_contains("_weeks", sunday_week("attend_dt"))).drop("_weeks", "_all"))
    enrollment = states["enrollment"].withColumn("semester_id", semester_label())
    return {"course": states["course"],
            "schedule": states["schedule"].join(weeks.select(F.col("schedule_id").alias("id")), "id", "left_semi"),
            "enrollment": _null_safe(enrollment, pairs, ["schedule_id", "semester_id"], "left_semi").drop("semester_id"),
            "course_attendance": attendance}


def _null_safe(rows: DataFrame, others: DataFrame, key: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``key``, NULL matching NULL; stored keys are merged, as they grow manifold in memory."""
    k = others.select(*[F.col(c).alias(f"_k_{c}") for c in key]).distinct().hint("merge")
    return rows.join(k, [rows[c].eqNullSafe(k[f"_k_{c}"]) for c in key], how)


def run_report_daily_backfill(spark: SparkSession, data_dir: str,
                              first_day: str = "2025-06-01",
                              last_day: str = "2025-06-30") -> DataFrame:
    table = backfill(seeded_table(spark, data_dir, "report_daily_backfill"),
                     changelogs(spark, data_dir), first_day, last_day)
    return table.read_latest()


def run_report_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every value each stored report key took."""
    return key_history(read_table(spark, data_dir, "weekly_report"))
