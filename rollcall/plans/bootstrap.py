"""Setting up the warehouse: its tables, and the first load of the static ones.

Both steps can be repeated at any time.  Tables that exist are left alone, so
the changelogs and the report keep their rows; each static table is replaced by
what its export holds, so loading the same exports again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.sources.catalog import create_layers
from rollcall.sources.csv import read_export, unreadable_rows


def load_exports(spark: SparkSession, tables: dict[str, str], exports: dict[str, str]) -> None:
    """Replace static tables by their CSV exports (table name to path).

    Nothing is loaded if any export has a field that does not fit its column.
    """
    for name, path in exports.items():
        bad = unreadable_rows(spark, path, schemas.STATIC_SCHEMAS[name]).take(1)
        if bad:
            raise ValueError(f"the export of {name} has a row that does not fit the table: {bad[0].asDict()}")
    for name, path in exports.items():
        read_export(spark, path, schemas.STATIC_SCHEMAS[name]).write.insertInto(tables[name], overwrite=True)


def all_static_rows(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The rows of the four static tables under each other, with their source table's name."""
    out = None
    for entity in schemas.ENTITIES.values():
        rows = spark.table(tables[entity.static_name]).select(F.lit(entity.source_table).alias("table_name"), "*")
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("table_name", "id", "name", "course_id", "lecturer_id", "start_dt", "end_dt", "course_days", "student_id",
                      "schedule_id", "academic_year", "semester", "enroll_dt", "attend_dt")


def bootstrap_warehouse(spark: SparkSession, root: str, exports: dict[str, str], prefix: str = "") -> dict[str, str]:
    """Create all tables below ``root`` where absent and load the exports; returns the tables' full names."""
    tables = create_layers(spark, root, prefix)
    load_exports(spark, tables, exports)
    return tables
