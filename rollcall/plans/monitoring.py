"""Monitoring jobs: change traffic, ordering hazards, delivery lag, dashboards.

All are aggregates over whole tables.  Quantiles and the dashboard's
distinct counts use mergeable sketches (``percentile_approx``,
``approx_count_distinct``) so a hot topic or schedule is summarised with
bounded memory per group and combined map-side, never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.calendar import epoch_millis, sunday_week, utc_date
from rollcall.operators import envelope
from rollcall.operators.ordered import max_before
from rollcall.sources.tables import changelogs, read_table

# Accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the dashboard's distinct counts.
DISTINCT_RSD = 0.02


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def change_volume_daily(logs: dict[str, DataFrame]) -> DataFrame:
    """Changes and distinct ids per (source_table, op, UTC day) across the changelogs.

    Redelivered copies (equal ``seq`` within a changelog) count once.
    """
    versions = _union([
        log.select("source_table", "op", "id", "seq", utc_date("cdc_ts").alias("day"),
                   F.lit(name).alias("_log"))
        for name, log in logs.items()])
    # First collapse copies per id, then count: no distinct aggregate needs
    # to expand the rows.
    per_id = (versions.groupBy("_log", "source_table", "op", "day", "id")
              .agg(F.count_distinct("seq").alias("_changes")))
    return (per_id.groupBy("source_table", "op", "day")
            .agg(F.sum("_changes").alias("changes"), F.count(F.lit(1)).alias("ids")))


def ordering_audit(log: DataFrame, source_table: str) -> DataFrame:
    """Repeats, late and tied versions and deletes of one changelog.

    Over the distinct versions of each id in arrival (``seq``) order, a
    version is late when its change time is below the greatest change time
    of an earlier version, and tied when it equals it.
    """
    # One row per version, remembering how many copies arrived.
    versions = log.groupBy("seq").agg(F.first("id").alias("id"), F.first("cdc_ts").alias("cdc_ts"),
                                      F.first("op").alias("op"), F.count(F.lit(1)).alias("_copies"))
    flagged = max_before(versions, ["id"], ["seq"], "cdc_ts", "_max_before")
    counted = F.sum(F.when(F.col("cdc_ts") < F.col("_max_before"), 1).otherwise(0)).cast("long")
    tied = F.sum(F.when(F.col("cdc_ts") == F.col("_max_before"), 1).otherwise(0)).cast("long")
    deleted = F.sum(F.when(F.col("op") == F.lit("d"), 1).otherwise(0)).cast("long")
    return (flagged.agg(F.sum("_copies").cast("long").alias("rows"),
                        F.count(F.lit(1)).alias("versions"),
                        F.count_distinct("id").alias("ids"),
                        counted.alias("late"), tied.alias("ties"), deleted.alias("deletes"))
            .select(F.lit(source_table).alias("source_table"), "rows", "versions", "ids",
                    (F.col("rows") - F.col("versions")).alias("repeats"), "late", "ties", "deletes"))


def changelog_ordering_audit(logs: dict[str, DataFrame]) -> DataFrame:
    return _union([ordering_audit(log, name) for name, log in logs.items()])


def lag_quantiles(messages: DataFrame) -> DataFrame:
    """Delivery lag (broker time minus change time) percentiles per topic.

    Valid change messages only, redelivered copies once.  ``n`` is exact;
    p50, p95 and p99 come from ``percentile_approx`` with a rank error of at
    most n / 10000.
    """
    valid = (envelope.classify_envelopes(envelope.change_messages(messages))
             .where(F.col("status") == F.lit(envelope.VALID))
             .select("topic", (epoch_millis("timestamp") - F.col("ts_ms")).alias("lag_ms")))
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (valid.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("topic", "n", F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p95_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


def weekly_distinct_attendees_approx(attendance: DataFrame) -> DataFrame:
    """Approximate distinct attendees per (schedule, year, Sunday week) for dashboards."""
    present = attendance.where(F.col("schedule_id").isNotNull() & F.col("student_id").isNotNull()
                               & F.col("attend_dt").isNotNull())
    return (present.groupBy("schedule_id", F.year("attend_dt").alias("year"),
                            sunday_week("attend_dt").alias("week_id"))
            .agg(F.approx_count_distinct("student_id", DISTINCT_RSD).alias("approx_students")))


def run_change_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_volume_daily(changelogs(spark, data_dir))


def run_changelog_ordering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog_ordering_audit(changelogs(spark, data_dir))


def run_cdc_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_quantiles(read_table(spark, data_dir, "cdc_messages"))


def run_weekly_distinct_attendees_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_distinct_attendees_approx(read_table(spark, data_dir, "course_attendance"))
