"""Streaming monitors over the message topics.

Each micro-batch drops redelivered copies, counts its own messages and writes
the counts to an idempotent batch folder; readers add them up.  The stream
keeps no groups as state, and a late change is still counted in its own hour
or day.  The late-change audit streams the
place and change time of every message to a table and compares them on read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall import schemas
from rollcall.functions.calendar import utc_date, utc_hour_start
from rollcall.operators import envelope
from rollcall.operators.ordered import max_before
from rollcall.sources.messages import message_stream
from rollcall.streaming.seen import writing_once
from rollcall.streaming.sinks import ensure_folder, read_batches, write_batch


def write_once(source: DataFrame, result: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> None:
    """Write ``result`` of every micro-batch's first deliveries, to the end of the input."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(result(batch), path, batch_id)

    query = (source.writeStream.foreachBatch(writing_once(source.sparkSession, checkpoint, write))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_counts(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The counts of all micro-batches, added up by ``keys``."""
    ensure_folder(spark, path, schema)
    counts = [name for name in schema.fieldNames() if name not in keys]
    return read_batches(spark, path, schema).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts])


def change_counts(lake: DataFrame) -> DataFrame:
    """Changes per (source_table, op, UTC hour of change time)."""
    parsed = envelope.decode_lake_messages(lake).where("parsed")
    return (parsed.groupBy("source_table", "op",
                           utc_hour_start(F.timestamp_millis("cdc_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("changes")))


CHANGE_COUNTS = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("changes", T.LongType()),
])


def quarantine_rate(messages: DataFrame) -> DataFrame:
    """Per (topic, UTC day of the broker time): valid, quarantined, tombstones, filtered."""
    classified = envelope.classify_envelopes(messages)

    def count(status: str):
        return F.sum(F.when(F.col("status") == F.lit(status), 1).otherwise(0)).cast("long")

    return (classified.groupBy("topic", utc_date("timestamp").alias("day"))
            .agg(count(envelope.VALID).alias("valid"),
                 count(envelope.QUARANTINED).alias("quarantined"),
                 count(envelope.TOMBSTONE).alias("tombstones"),
                 count(envelope.FILTERED).alias("filtered"),
                 F.count(F.lit(1)).alias("total")))


QUARANTINE_RATE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("valid", T.LongType()),
    T.StructField("quarantined", T.LongType()),
    T.StructField("tombstones", T.LongType()),
    T.StructField("filtered", T.LongType()),
    T.StructField("total", T.LongType()),
])

# Offsets below 2**42 stay in order under their partition.
OFFSET_BITS = 42

ARRIVALS = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("cdc_ts", T.LongType()),
])


def arrivals(lake: DataFrame) -> DataFrame:
    """Row key, place in the topic and change time of every parsed message."""
    return (envelope.decode_lake_messages(lake).where("parsed")
            .select(*ARRIVALS.fieldNames()))


def late_changes(arrived: DataFrame) -> DataFrame:
    """Messages behind a newer (late) or equally new (tie) change of the same row.

    A row's messages are ordered by partition and offset, so the result does
    not depend on the micro-batches in which they came.
    """
    place = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
    seen = max_before(arrived.withColumn("_place", place), ["source_table", "id"], ["_place"], "cdc_ts",
                      "max_seen_cdc_ts")
    return (seen.where(F.col("cdc_ts") <= F.col("max_seen_cdc_ts"))
            .select("source_table", "id", F.col("partition").alias("topic_partition"),
                    F.col("offset").alias("topic_offset"), "cdc_ts", "max_seen_cdc_ts",
                    F.when(F.col("cdc_ts") < F.col("max_seen_cdc_ts"), "late").otherwise("tie").alias("kind")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _root(spark: SparkSession, name: str) -> str:
    from rollcall.session import work_path
    return work_path(spark, name)


def run_stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _root(spark, "stream_change_counts")
    write_once(message_stream(spark, f"{data_dir}/lake_messages.parquet"), change_counts, f"{root}/counts", f"{root}/checkpoint")
    return read_counts(spark, f"{root}/counts", CHANGE_COUNTS, ["source_table", "op", "hour_start"])


def run_stream_quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _root(spark, "stream_quarantine_rate")
    write_once(message_stream(spark, f"{data_dir}/cdc_messages.parquet"), quarantine_rate, f"{root}/rates", f"{root}/checkpoint")
    return read_counts(spark, f"{root}/rates", QUARANTINE_RATE, ["topic", "day"])


def run_stream_late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _root(spark, "stream_late_change_audit")
    ensure_folder(spark, f"{root}/arrivals", ARRIVALS)
    write_once(message_stream(spark, f"{data_dir}/lake_messages.parquet"), arrivals, f"{root}/arrivals", f"{root}/checkpoint")
    return late_changes(read_batches(spark, f"{root}/arrivals", ARRIVALS))


def run_stream_dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _root(spark, "stream_dedup_redelivered")
    ensure_folder(spark, f"{root}/messages", schemas.MESSAGE)
    write_once(message_stream(spark, f"{data_dir}/cdc_messages.parquet"), lambda messages: messages, f"{root}/messages", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/messages", schemas.MESSAGE)
