"""Batch change-capture jobs over the raw message tables.

These are the per-record steps of the ingest pipeline run as batch jobs:
topic filtering and routing, envelope flattening with a quarantine, typing
into changelog rows, serialising for publication, and the inverse encoding.
The streaming jobs in :mod:`rollcall.streaming` apply the same operators to
an unbounded source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators import digests, envelope, snapshot
from rollcall.operators.lost_changes import lost_changes
from rollcall.operators.versions import current_state
from rollcall.session import work_path
from rollcall.sources.tables import read_table


def _cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdc_messages")


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_messages")


def run_cdc_table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.filter_tables(_cdc(spark, data_dir))


def run_cdc_topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cdc(spark, data_dir).select("topic", "partition", "offset",
                                        envelope.route_topic("topic").alias("routed_topic"))


def flattened_messages(messages: DataFrame) -> DataFrame:
    """Distinct, valid change messages of the listed tables as flat records."""
    return envelope.flatten(envelope.classify_envelopes(envelope.change_messages(messages)))


def run_cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    entity = schemas.ENROLLMENT_ENTITY
    flat = flattened_messages(_cdc(spark, data_dir)).where(
        F.col("destination") == F.lit(entity.source_table))
    return flat.select(*entity.columns, "op", "cdc_ts", "source_table",
                       "topic_partition", "topic_offset")


def run_cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.quarantined(envelope.classify_envelopes(
        envelope.change_messages(_cdc(spark, data_dir))))


def run_cdc_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_changes(_cdc(spark, data_dir))


def run_cdc_rekey_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.rekey_serialize(_lake(spark, data_dir))


def run_cdc_typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.lake_changelog(_lake(spark, data_dir), schemas.ENROLLMENT_ENTITY)


def run_cdc_envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.encode_envelopes(read_table(spark, data_dir, "schedule_changelog"),
                                     schemas.SCHEDULE_ENTITY)


def run_flat_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    entity = schemas.ATTENDANCE_ENTITY
    topic = schemas.LAKE_TOPIC_PREFIX + entity.source_table
    lake = _lake(spark, data_dir).where(F.col("topic") == F.lit(topic))
    decoded = envelope.decode_flat_messages(lake, entity, strict=False)
    return decoded.select(F.col("offset").alias("topic_offset"), "parsed", *entity.columns,
                          "op", "cdc_ts", "source_table", "raw")


def key_value_merge(messages: DataFrame) -> DataFrame:
    """Messages whose key and value are JSON objects, merged one level deep.

    Columns: topic, partition, offset, field_names (sorted distinct names),
    merged (JSON text).
    """
    key_obj = envelope.json_object(envelope.utf8_text("key"))
    value_obj = envelope.json_object(envelope.utf8_text("value"))
    both = (messages.select("topic", "partition", "offset", key_obj.alias("_k"),
                            value_obj.alias("_v"))
            .where(F.col("_k").isNotNull() & F.col("_v").isNotNull()))
    merged = both.select("topic", "partition", "offset",
                         envelope.merge_objects(F.col("_k"), F.col("_v")).alias("_m"))
    return merged.select("topic", "partition", "offset",
                         F.array_sort(F.map_keys("_m")).alias("field_names"),
                         F.to_json("_m").alias("merged"))


def run_message_key_value_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_value_merge(_cdc(spark, data_dir))


# ---------------------------------------------------------------------------
# Snapshots
# ---------------------------------------------------------------------------

def run_cdc_initial_snapshot(spark: SparkSession, data_dir: str,
                             snapshot_ts: str = snapshot.DEFAULT_SNAPSHOT_TS) -> DataFrame:
    return snapshot.initial_snapshot(read_table(spark, data_dir, "course_schedule"),
                                     schemas.SCHEDULE_ENTITY.source_table, snapshot_ts)


def run_cdc_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes from the static schedule copy to the changelog's current schedules."""
    old = read_table(spark, data_dir, "course_schedule")
    live = current_state(read_table(spark, data_dir, "schedule_changelog"),
                         columns=schemas.SCHEDULE_ENTITY.columns)
    new = live.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                        if f.name in ("id", "course_id", "lecturer_id") else F.col(f.name)
                        for f in schemas.COURSE_SCHEDULE.fields])
    return snapshot.snapshot_diff(old, new, "id")


def run_attendance_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes from the static attendance copy to the changelog's current attendance.

    Both are stored as snapshots with digests, so only rows near a change are
    compared.  A snapshot stored once serves every later comparison.
    """
    entity = schemas.ATTENDANCE_ENTITY
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in entity.changelog_schema if f.name in entity.columns]
    static = read_table(spark, data_dir, entity.static_name).select(*typed).distinct()
    live = current_state(read_table(spark, data_dir, entity.changelog_name), columns=entity.columns).select(*entity.columns)
    old, new = work_path(spark, "attendance-static"), work_path(spark, "attendance-live")
    digests.store_snapshot(static, old)
    digests.store_snapshot(live, new)
    return digests.stored_snapshot_diff(spark, old, new, static.schema)


def run_cdc_snapshot_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    entity = schemas.SCHEDULE_ENTITY
    state = snapshot.snapshot_then_changes(read_table(spark, data_dir, "course_schedule"),
                                           read_table(spark, data_dir, "schedule_changelog"), entity)
    return state.select(*entity.columns, "op", "cdc_ts", "seq")


# ---------------------------------------------------------------------------
# Raw messages all the way to the report
# ---------------------------------------------------------------------------

QUARANTINE_PART = "quarantine"


def write_changelogs_from_messages(messages: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Decode raw messages once and write the four typed changelogs and the quarantine.

    One pass over the messages writes the valid flat records by destination
    and the quarantined messages side by side; the typed changelogs are then
    derived from the flat records of each table.  Returns the changelogs
    read back, keyed by source table.
    """
    spark = messages.sparkSession
    classified = envelope.classify_envelopes(envelope.change_messages(messages))
    kept = classified.where(F.col("status").isin(envelope.VALID, envelope.QUARANTINED))
    part = F.when(F.col("status") == F.lit(envelope.VALID), F.col("source_table")).otherwise(
        F.lit(QUARANTINE_PART))
    wide = kept.select(
        part.alias("part"), "topic", "partition", "offset", "key", "value", "reason",
        F.col("op"), F.col("ts_ms").alias("cdc_ts"), "source_table",
        *[F.col(name) for name in envelope.WIRE_FIELDS])
    decoded_path = f"{out_root}/decoded"
    wide.write.partitionBy("part").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    logs = {}
    for entity in schemas.ENTITIES.values():
        rows = (decoded.where(F.col("part") == F.lit(entity.source_table))
                .withColumnRenamed("offset", "topic_offset"))
        path = f"{out_root}/{entity.changelog_name}"
        envelope.typed_changelog(rows, entity).write.parquet(path)
        logs[entity.source_table] = spark.read.schema(entity.changelog_schema).parquet(path)
    (decoded.where(F.col("part") == F.lit(QUARANTINE_PART))
     .select("topic", F.col("partition").alias("topic_partition"),
             F.col("offset").alias("topic_offset"), "reason", "key", "value")
     .write.parquet(f"{out_root}/{QUARANTINE_PART}"))
    return logs


def run_report_from_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    from rollcall.plans.report import report_from_changelogs
    from rollcall.session import work_path

    logs = write_changelogs_from_messages(_cdc(spark, data_dir), work_path(spark, "raw_changelogs"))
    return report_from_changelogs(logs)
