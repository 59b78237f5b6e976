"""Snapshot capture: initial snapshot events and the diff of two snapshots.

Change capture starts by emitting every existing row as a snapshot event
(``op = 'r'``).  Without access to a database log, changes can still be
captured by comparing two snapshots on their key: rows only in the new one
are creates, rows only in the old one deletes, and rows whose values differ
updates.  Several changes between two snapshots collapse into one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import utc_timestamp
from rollcall.operators.versions import current_state

SNAPSHOT_SEQ = -1
DEFAULT_SNAPSHOT_TS = "2024-01-01 00:00:00"


def initial_snapshot(table: DataFrame, source_table: str,
                     snapshot_ts: str | datetime = DEFAULT_SNAPSHOT_TS) -> DataFrame:
    """Every row as a snapshot event: columns unchanged plus op, cdc_ts, source_table, seq.

    ``seq = -1`` makes any later change of the row win over its snapshot
    version, even one stamped with the same time.
    """
    return table.select("*", F.lit("r").alias("op"), utc_timestamp(snapshot_ts).alias("cdc_ts"),
                        F.lit(source_table).alias("source_table"),
                        F.lit(SNAPSHOT_SEQ).cast("long").alias("seq"))


def snapshot_as_changelog(table: DataFrame, entity: schemas.Entity,
                          snapshot_ts: str | datetime = DEFAULT_SNAPSHOT_TS) -> DataFrame:
    """Snapshot events typed like the entity's changelog (ids as text)."""
    typed = table.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in entity.changelog_schema.fields
                           if f.name in entity.columns])
    return initial_snapshot(typed, entity.source_table, snapshot_ts)


def snapshot_then_changes(table: DataFrame, changelog: DataFrame, entity: schemas.Entity,
                          snapshot_ts: str | datetime = DEFAULT_SNAPSHOT_TS) -> DataFrame:
    """Current state after loading a snapshot once and applying the changelog."""
    versions = snapshot_as_changelog(table, entity, snapshot_ts).unionByName(
        changelog.select(*entity.changelog_schema.fieldNames()))
    return current_state(versions)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "id",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Creates, updates and deletes that turn ``old`` into ``new``.

    Columns are compared with NULL equal to NULL.  Output: key, op
    (c, u or d), before_json and after_json (row images as JSON objects,
    NULL when absent).  Unchanged keys give no row.  One shuffle: a full
    outer join of the two snapshots on the key.
    """
    if columns is None:
        columns = [c for c in old.columns if c != key]
    o = old.select(F.col(key).alias("_key"), F.struct(key, *columns).alias("_old"))
    n = new.select(F.col(key).alias("_key"), F.struct(key, *columns).alias("_new"))
    joined = o.join(n, "_key", "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    op = (F.when(F.col("_old").isNull(), F.lit("c"))
          .when(F.col("_new").isNull(), F.lit("d"))
          .when(~same, F.lit("u")))
    options = {"ignoreNullFields": "false"}
    return (joined.select(F.col("_key").alias(key), op.alias("op"),
                          F.when(F.col("_old").isNotNull(), F.to_json("_old", options)).alias("before_json"),
                          F.when(F.col("_new").isNotNull(), F.to_json("_new", options)).alias("after_json"))
            .where(F.col("op").isNotNull()))
