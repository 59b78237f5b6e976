"""Resolving append-only changelogs into versions, current state and history.

A changelog keeps every version of a source row as it arrived.  Readers order
versions by ``(cdc_ts, seq)``: the source change time first, the arrival
order to break ties.  Redelivered copies share ``seq`` and are identical.

The newest version per key is one aggregate, ``max_by(row, (cdc_ts, seq))``.
It is a declarative aggregate, so Spark combines it map-side before the
shuffle: each task sends at most one row per key, however many versions or
copies a hot key has.  Deletes are filtered *after* choosing the version --
filtering first would let an older version of a deleted row come back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import utc_date, utc_timestamp
from rollcall.operators.ordered import next_value
from rollcall.sources.tables import read_table

VERSION_ORDER = ("cdc_ts", "seq")


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("id",),
                   order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """The newest row per key by ``order``; all columns kept, input order irrelevant."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    newest = F.max_by(F.struct(*rest), F.struct(*order)).alias("_newest")
    return (df.groupBy(*keys).agg(newest)
            .select(*keys, *[F.col("_newest")[c].alias(c) for c in rest]))


def current_state(changelog: DataFrame, keys: Sequence[str] = ("id",),
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Live rows: the newest version per key, dropped when it is a delete.

    ``columns`` limits the row columns carried through the aggregate, so the
    shuffle and the scan only hold what the caller uses.
    """
    if columns is not None:
        wanted = list(keys) + [c for c in columns if c not in keys] + ["op", *VERSION_ORDER]
        changelog = changelog.select(*dict.fromkeys(wanted))
    return latest_per_key(changelog, keys).where(F.col("op") != F.lit("d"))


def state_as_of(changelog: DataFrame, as_of: str | datetime,
                keys: Sequence[str] = ("id",)) -> DataFrame:
    """Live rows at an instant: only versions with ``cdc_ts <= as_of`` count.

    The time bound is a plain column filter, so it reaches the Parquet scan.
    """
    return current_state(changelog.where(F.col("cdc_ts") <= utc_timestamp(as_of)), keys)


def distinct_versions(changelog: DataFrame) -> DataFrame:
    """One row per version: redelivered copies (equal ``seq``) collapse."""
    return changelog.dropDuplicates(["id", "seq"])


def validity_ranges(changelog: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Each non-delete version with the interval in which it was current.

    ``valid_from`` is its change time; ``valid_to`` the change time of the
    next version of the key (any op), NULL for the current one.
    """
    return (next_value(distinct_versions(changelog), keys, VERSION_ORDER, "cdc_ts", "valid_to")
            .where(F.col("op") != F.lit("d"))
            .withColumn("valid_from", F.col("cdc_ts"))
            .withColumn("is_current", F.col("valid_to").isNull()))


def compact_changelog(changelog: DataFrame, path: str, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Write the newest version per key, delete markers kept, to ``path``.

    ``path`` must be a new folder, never the one being read: readers of the
    old folder keep a consistent view, and a job that fails midway leaves
    the source untouched.  Keeping the delete markers means a late, older
    version appended after compaction still loses to the delete.
    Returns the compacted table read back.
    """
    spark = changelog.sparkSession
    compacted = latest_per_key(changelog, keys)
    (compacted.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

DEFAULT_AS_OF = "2025-01-01 00:00:00"


def _changelog(spark: SparkSession, data_dir: str, source_table: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.ENTITIES[source_table].changelog_name)


def run_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(_changelog(spark, data_dir, "enrollment"))


def run_current_course(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(_changelog(spark, data_dir, "course")).select("id", "name", "cdc_ts", "seq")


def run_current_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(_changelog(spark, data_dir, "schedule")).select(
        "id", "course_id", "lecturer_id", "start_dt", "end_dt", "course_days", "cdc_ts", "seq")


def run_current_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(_changelog(spark, data_dir, "enrollment")).select(
        "id", "student_id", "schedule_id", "academic_year", "semester", "enroll_dt", "cdc_ts", "seq")


def run_current_course_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(_changelog(spark, data_dir, "course_attendance")).select(
        "id", "student_id", "schedule_id", "attend_dt", "cdc_ts", "seq")


def run_schedule_state_as_of(spark: SparkSession, data_dir: str,
                             as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    return state_as_of(_changelog(spark, data_dir, "schedule"), as_of).select(
        "id", "course_id", "lecturer_id", "start_dt", "end_dt", "course_days", "cdc_ts", "seq")


def run_enrollment_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return validity_ranges(_changelog(spark, data_dir, "enrollment")).select(
        "id", "seq", "student_id", "schedule_id", "academic_year", "semester",
        "valid_from", "valid_to", "is_current")


def run_changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all four changelogs into new folders; return their key columns."""
    from rollcall.session import work_path

    root = work_path(spark, "changelog_compaction")
    parts = []
    for entity in schemas.ENTITIES.values():
        log = read_table(spark, data_dir, entity.changelog_name)
        compacted = compact_changelog(log, f"{root}/{entity.changelog_name}")
        parts.append(compacted.select(F.lit(entity.source_table).alias("source_table"),
                                      "id", "op", "cdc_ts", "seq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def state_ranges(changelog: DataFrame, first_day: date, last_day: date,
                 keys: Sequence[str] = ("id",)) -> DataFrame:
    """The live versions at the ends of a range of days, with the days each covers.

    A version is live at the end of day D (cut-off D + 1 day, 00:00 UTC)
    when it is the newest version changed before the cut-off and not a
    delete.  ``from_day`` and ``to_day`` are the first and the last such day
    in the range.  Only the newest version of a day counts, so no key has
    more rows than the range has days, however many versions it has.
    """
    changed = utc_date("cdc_ts")
    daily = latest_per_key(changelog.where(changed <= F.lit(last_day))
                           .withColumn("from_day", F.greatest(changed, F.lit(first_day))), [*keys, "from_day"])
    following = F.lead("from_day").over(Window.partitionBy(*keys).orderBy("from_day"))
    return (daily.withColumn("to_day", F.coalesce(F.date_sub(following, 1), F.lit(last_day)))
            .where(F.col("op") != F.lit("d")))


def by_day(ranges: DataFrame) -> DataFrame:
    """Each row once for every day from its ``from_day`` to its ``to_day``, as ``day``."""
    return ranges.withColumn("day", F.explode(F.sequence("from_day", "to_day"))).drop("from_day", "to_day")


def states_by_day(changelog: DataFrame, first_day: date, last_day: date,
                  keys: Sequence[str] = ("id",)) -> DataFrame:
    """The live version of every key at the end of each day, for a range of days."""
    return by_day(state_ranges(changelog, first_day, last_day, keys))
