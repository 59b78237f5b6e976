"""Typed reads of the stored tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reads select
and cast to the declared schema, so a job sees the declared types whatever
the writer used, and Catalyst prunes unread columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset and cast its columns to ``schema``."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the school tables, changelogs, message topics or the report."""
    return read_typed(spark, table_path(data_dir, name), table_schema(name))


def table_schema(name: str) -> T.StructType:
    if name in schemas.STATIC_SCHEMAS:
        return schemas.STATIC_SCHEMAS[name]
    if name in ("cdc_messages", "lake_messages"):
        return schemas.MESSAGE
    if name == "weekly_report":
        return schemas.WEEKLY_REPORT
    return schemas.changelog_entity(name).changelog_schema


def school_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four static copies: course, course_schedule, enrollment, course_attendance."""
    return {name: read_table(spark, data_dir, name) for name in schemas.STATIC_SCHEMAS}


def changelogs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four typed changelogs, keyed by source table name."""
    return {entity.source_table: read_table(spark, data_dir, entity.changelog_name)
            for entity in schemas.ENTITIES.values()}
