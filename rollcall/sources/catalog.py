"""Catalog registration and source-database reads.

``create_layer_tables`` registers the lake and warehouse tables in the
session catalog as Parquet tables over folders below one root, creating
only what is absent, so jobs and ad-hoc SQL can address them by name.
``read_source_table`` reads an operational table over JDBC in parallel
ranges of its key, the way an initial snapshot is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollcall import schemas


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def layer_tables() -> dict[str, T.StructType]:
    """Every table of the lake and warehouse layers with its declared schema."""
    tables = dict(schemas.STATIC_SCHEMAS)
    for entity in schemas.ENTITIES.values():
        tables[entity.changelog_name] = entity.changelog_schema
    tables["weekly_report"] = schemas.WEEKLY_REPORT
    return tables


def _create_tables(spark: SparkSession, database: str, root: str, tables: dict[str, T.StructType]) -> dict[str, str]:
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    for name, schema in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet LOCATION '{root}/{name}'")
    return {name: f"{database}.{name}" for name in tables}


def create_layer_tables(spark: SparkSession, database: str, root: str) -> list[str]:
    """Create the database and its tables unless they exist; return the table names.

    Each table is a Parquet table at ``<root>/<table>``; an existing table
    or folder is left as it is.
    """
    return list(_create_tables(spark, database, root, layer_tables()).values())


def create_layers(spark: SparkSession, root: str, prefix: str = "") -> dict[str, str]:
    """Create the databases ``static``, ``lake`` and ``report`` with their tables unless they exist.

    Returns each table's full name.  ``prefix`` comes before the databases' names.
    """
    tables = layer_tables()
    layers = {"static": list(schemas.STATIC_SCHEMAS), "report": ["weekly_report"]}
    layers["lake"] = [name for name in tables if not any(name in own for own in layers.values())]
    names = {}
    for layer, own in layers.items():
        names |= _create_tables(spark, f"{prefix}{layer}", f"{root.rstrip('/')}/{layer}", {name: tables[name] for name in own})
    return names


def read_source_table(spark: SparkSession, url: str, table: str, key: str,
                      lower_bound: int, upper_bound: int, partitions: int,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Read an operational table over JDBC in ``partitions`` parallel key ranges.

    Each task reads one range of ``key`` between the bounds (rows outside
    them land in the first and last ranges), so a large table is copied by
    many executors at once instead of one connection.
    """
    return spark.read.jdbc(url, table, column=key, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=partitions,
                           properties=properties or {})
