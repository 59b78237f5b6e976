"""Why figures of the warehouse report moved between two moments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import utc_timestamp
from rollcall.plans.report import live_entities, roster_week_pairs
from rollcall.sources.tables import changelogs

DEFAULT_FROM, DEFAULT_TO = "2025-06-01 00:00:00", "2025-07-01 00:00:00"


def report_sums(logs: dict[str, DataFrame], before: str | datetime) -> DataFrame:
    """Attended and enrolled students behind each report key, from the versions before a moment."""
    live = live_entities({name: log.where(F.col("cdc_ts") < utc_timestamp(before)) for name, log in logs.items()})
    pairs = roster_week_pairs(live["course"], live["schedule"], live["enrollment"], live["course_attendance"])
    sums = pairs.groupBy(*schemas.REPORT_KEY).agg(*[F.coalesce(F.sum(f"{name}_count"), F.lit(0)).alias(name) for name in ("attended", "enrolled")])
    pct = F.when(F.col("enrolled") == 0, F.lit(0.0)).otherwise(F.col("attended").cast("double") / F.col("enrolled") * F.lit(100.0))
    return sums.withColumn("pct", pct)


def change_drivers(logs: dict[str, DataFrame], from_ts: str | datetime, to_ts: str | datetime) -> DataFrame:
    """Keys whose sums differ between the two moments, and which of the sums moved them.

    The two reports are put under each other and grouped by key, so a NULL week or name matches itself.
    """
    sums = F.struct("attended", "enrolled", "pct")
    both = (report_sums(logs, from_ts).select(*schemas.REPORT_KEY, sums.alias("old"))
            .unionByName(report_sums(logs, to_ts).select(*schemas.REPORT_KEY, sums.alias("new")), allowMissingColumns=True)
            .groupBy(*schemas.REPORT_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new")))
    attendance, roster = (F.col(f"old.{name}") != F.col(f"new.{name}") for name in ("attended", "enrolled"))
    driver = (F.when(F.col("old").isNull(), "appeared").when(F.col("new").isNull(), "disappeared")
              .when(attendance & roster, "both").when(attendance, "attendance").when(roster, "roster"))
    values = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("old", "new") for name in ("attended", "enrolled", "pct")]
    return both.select(*schemas.REPORT_KEY, *values, driver.alias("driver")).where(F.col("driver").isNotNull())


def run_report_change_drivers(spark: SparkSession, data_dir: str, from_ts: str | datetime = DEFAULT_FROM,
                              to_ts: str | datetime = DEFAULT_TO) -> DataFrame:
    """What moved the report's figures from one moment to another."""
    return change_drivers(changelogs(spark, data_dir), from_ts, to_ts)
