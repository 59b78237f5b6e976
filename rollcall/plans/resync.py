"""Repairing the lake after lost changes.

The source tables are compared with the lake's current state, and a corrective
version is appended for every row that disagrees, so that both agree again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import utc_timestamp
from rollcall.operators.versions import current_state
from rollcall.plans.refresh import DEFAULT_RUN_TS
from rollcall.session import work_path
from rollcall.sources.tables import changelogs, school_tables


def corrections(source: DataFrame, changelog: DataFrame, entity: schemas.Entity, run_ts: str | datetime) -> DataFrame:
    """Versions that bring the changelog's current state to the source's, with the columns ``changed`` by updates.

    A delete carries the lake's last values.  ``seq`` goes on after the changelog's last.
    """
    columns = [f for f in entity.changelog_schema if f.name in entity.columns]
    given = source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in columns]).distinct()
    lake = current_state(changelog, columns=entity.columns).select(*entity.columns)
    row = F.struct(*entity.columns)
    both = given.select("id", row.alias("given")).join(lake.select("id", row.alias("lake")), "id", "full_outer")
    differs = [F.when(~F.col(f"given.{c}").eqNullSafe(F.col(f"lake.{c}")), F.lit(c)) for c in sorted(entity.columns)]
    both = both.withColumn("changed", F.array_compact(F.array(*differs)))
    op = F.when(F.col("lake").isNull(), "c").when(F.col("given").isNull(), "d").when(F.size("changed") > 0, "u")
    last = changelog.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    return (both.withColumn("op", op).where(F.col("op").isNotNull())
            .select(*[F.coalesce("given", "lake")[c].alias(c) for c in entity.columns], "op", utc_timestamp(run_ts).alias("cdc_ts"),
                    F.lit(entity.source_table).alias("source_table"), (F.monotonically_increasing_id() + F.lit(last + 1)).alias("seq"),
                    F.when(F.col("op") == "u", F.col("changed")).alias("changed")))


def resync(tables: dict[str, DataFrame], logs: dict[str, DataFrame], path: str, run_ts: str | datetime) -> dict[str, DataFrame]:
    """Write each changelog's corrections to ``<path>/<changelog>`` and return them by source table.

    Appending them is reading that folder together with the changelog.
    """
    out = {}
    for name, entity in schemas.ENTITIES.items():
        folder = f"{path}/{entity.changelog_name}"
        corrections(tables[entity.static_name], logs[name], entity, run_ts).write.parquet(folder)
        out[name] = logs[name].sparkSession.read.parquet(folder)
    return out


def run_lake_resync(spark: SparkSession, data_dir: str, run_ts: str | datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The corrective versions of all four changelogs."""
    found = resync(school_tables(spark, data_dir), changelogs(spark, data_dir), work_path(spark, "lake-corrections"), run_ts)
    out = None
    for rows in found.values():
        rows = rows.select("source_table", "id", "op", "changed", "cdc_ts", "seq")
        out = rows if out is None else out.unionByName(rows)
    return out
