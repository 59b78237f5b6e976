"""Streaming change ingest: raw envelopes or flat lake records into typed changelogs.

Each job is one streaming query: read the topic, drop redelivered copies
(by the ranges of offsets read so far, with no time limit: a copy may arrive
long after the original), decode with the same column expressions as the batch jobs, and write every
micro-batch through ``foreachBatch`` into idempotent batch folders -- typed
changelog rows per table, flat keyed records per destination topic, and a
quarantine of malformed messages.  Progress lives in the checkpoint, so a
restarted query resumes after its last committed batch and a rerun over
the same input adds nothing.

The decoding is a per-row projection: no stage between the source and the
sinks repartitions by table name (which would put a whole table in one task).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.operators import envelope
from rollcall.sources.messages import message_stream
from rollcall.streaming.seen import writing_once
from rollcall.streaming.sinks import ensure_folder, read_batches, write_batch

FLAT_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("destination", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("cdc_ts", T.LongType()),
    T.StructField("record", T.StringType()),
])
QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
LAKE_QUARANTINE = T.StructType([f for f in QUARANTINE.fields if f.name != "reason"])


def _start(df: DataFrame, write_batch_fn, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(write_batch_fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Raw envelopes -> flat keyed records per destination topic
# ---------------------------------------------------------------------------

def flat_topic_path(root: str, table: str) -> str:
    return f"{root}/{schemas.LAKE_TOPIC_PREFIX}{table}"


def other_records_path(root: str) -> str:
    """Folder of valid records whose message names a table without a folder of its own."""
    return f"{root}/other_tables"


def _of_other_tables(records: DataFrame) -> DataFrame:
    return records.where(~F.col("destination").isin(*envelope.LISTED_TABLES))


def _flat_records(classified: DataFrame) -> DataFrame:
    flat = envelope.flatten(classified)
    return flat.select(F.col("destination").cast("binary").alias("key"),
                       F.col("record").cast("binary").alias("value"),
                       *envelope.FLAT_OUTPUT)


def flatten_stream(spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None,
                   wait: bool = True) -> StreamingQuery:
    """Flatten raw change envelopes into one record folder per table, with a quarantine.

    ``source`` is a streaming DataFrame of raw messages.  Output folders:
    ``<out_root>/l1_lake_<table>`` (key = table name, value = JSON record),
    ``<out_root>/other_tables`` for records that name any other table, and
    ``<out_root>/quarantine``.
    """
    for table in envelope.LISTED_TABLES:
        ensure_folder(spark, flat_topic_path(out_root, table), FLAT_RECORD)
    ensure_folder(spark, other_records_path(out_root), FLAT_RECORD)
    ensure_folder(spark, f"{out_root}/quarantine", QUARANTINE)

    def write(messages: DataFrame, batch_id: int) -> None:
        batch = envelope.classify_envelopes(envelope.with_value(messages)).persist()
        try:
            records = _flat_records(batch)
            for table in envelope.LISTED_TABLES:
                write_batch(records.where(F.col("destination") == F.lit(table)),
                            flat_topic_path(out_root, table), batch_id)
            write_batch(_of_other_tables(records), other_records_path(out_root), batch_id)
            write_batch(envelope.quarantined(batch), f"{out_root}/quarantine", batch_id)
        finally:
            batch.unpersist()

    # Tombstones count as read too; without them every delete would leave a gap between the ranges.
    return _run(_start(envelope.filter_tables(source, envelope.LISTED_TABLES), writing_once(spark, checkpoint, write),
                       checkpoint, available_now, processing_time), wait)


def read_flat_records(spark: SparkSession, out_root: str) -> DataFrame:
    """All flat records written by :func:`flatten_stream`, with their topic."""
    out = read_batches(spark, other_records_path(out_root), FLAT_RECORD)
    for table in envelope.LISTED_TABLES:
        out = out.unionByName(read_batches(spark, flat_topic_path(out_root, table), FLAT_RECORD))
    return out.withColumn("topic", envelope.lake_topic("destination"))


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, checkpoint: str) -> StreamingQuery:
    """Publish flat records (key, value, destination) to ``l1_lake_<table>`` topics."""
    return (records.select(envelope.lake_topic("destination").alias("topic"), "key", "value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint)
            .start())


# ---------------------------------------------------------------------------
# Typed changelogs
# ---------------------------------------------------------------------------

def changelog_path(root: str, entity: schemas.Entity) -> str:
    return f"{root}/{entity.changelog_name}"


def read_changelog(spark: SparkSession, root: str, entity: schemas.Entity) -> DataFrame:
    return read_batches(spark, changelog_path(root, entity), entity.changelog_schema)


def _prepare_changelogs(spark: SparkSession, out_root: str, quarantine: T.StructType) -> None:
    for entity in schemas.ENTITIES.values():
        ensure_folder(spark, changelog_path(out_root, entity), entity.changelog_schema)
    ensure_folder(spark, f"{out_root}/quarantine", quarantine)


def lake_ingest_stream(spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None,
                       wait: bool = True) -> StreamingQuery:
    """Append flat lake records to the four typed changelogs; quarantine the rest.

    The changelogs are append-only: redelivered copies are appended as they
    were delivered, and readers resolve versions by ``(cdc_ts, seq)``.
    """
    _prepare_changelogs(spark, out_root, LAKE_QUARANTINE)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Decode each record once; the four tables and the quarantine are
        # then projections of the cached result.
        decoded = envelope.decode_lake_records(batch).persist()
        try:
            for entity in schemas.ENTITIES.values():
                write_batch(envelope.lake_changelog_from_decoded(decoded, entity),
                            changelog_path(out_root, entity), batch_id)
            write_batch(envelope.lake_quarantine_from_decoded(decoded),
                        f"{out_root}/quarantine", batch_id)
        finally:
            decoded.unpersist()

    return _run(_start(source, write, checkpoint, available_now, processing_time), wait)


def raw_changelog_stream(spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         wait: bool = True) -> StreamingQuery:
    """Raw change envelopes straight into the four typed changelogs.

    Filter, route, validate, flatten (deletes from ``before``, tombstones
    skipped) and type in one query; ``seq`` is the message offset.  Valid
    records that name a table without a changelog go to
    ``<out_root>/other_tables`` as flat records.
    """
    _prepare_changelogs(spark, out_root, QUARANTINE)
    ensure_folder(spark, other_records_path(out_root), FLAT_RECORD)

    def write(messages: DataFrame, batch_id: int) -> None:
        batch = envelope.classify_envelopes(envelope.with_value(messages)).persist()
        try:
            flat = envelope.flatten(batch)
            for entity in schemas.ENTITIES.values():
                rows = flat.where(F.col("destination") == F.lit(entity.source_table))
                write_batch(envelope.typed_changelog(rows, entity),
                            changelog_path(out_root, entity), batch_id)
            write_batch(_of_other_tables(_flat_records(batch)), other_records_path(out_root), batch_id)
            write_batch(envelope.quarantined(batch), f"{out_root}/quarantine", batch_id)
        finally:
            batch.unpersist()

    # Tombstones count as read too; without them every delete would leave a gap between the ranges.
    return _run(_start(envelope.filter_tables(source, envelope.LISTED_TABLES), writing_once(spark, checkpoint, write),
                       checkpoint, available_now, processing_time), wait)


def bounded_flatten(spark: SparkSession, source: DataFrame, n: int, out_path: str,
                    checkpoint: str) -> DataFrame:
    """Take ``n`` messages from the start of a stream and flatten them, copies once.

    The stream is stopped as soon as it has them, so the rest of the topic is
    not read.
    """
    taken, enough = f"{checkpoint}/taken", threading.Event()
    ensure_folder(spark, taken, schemas.MESSAGE)

    def take(messages: DataFrame, batch_id: int) -> None:
        if not enough.is_set():
            write_batch(messages, taken, batch_id)
            if read_batches(spark, taken, schemas.MESSAGE).count() >= n:
                enough.set()

    query = _start(source.limit(n), take, checkpoint, available_now=True, processing_time=None)
    while not enough.is_set() and not query.awaitTermination(0.2):
        pass
    query.stop()
    messages = envelope.dedup_messages(read_batches(spark, taken, schemas.MESSAGE))
    write_batch(envelope.flatten(envelope.classify_envelopes(messages)).select(*envelope.FLAT_OUTPUT), out_path, 0)
    return read_batches(spark, out_path, T.StructType([f for f in FLAT_RECORD.fields if f.name in envelope.FLAT_OUTPUT])).select(
        *envelope.FLAT_OUTPUT)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    from rollcall.session import work_path
    root = work_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def run_cdc_flatten_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "cdc_flatten_stream")
    flatten_stream(spark, message_stream(spark, f"{data_dir}/cdc_messages.parquet"), out, ck)
    return read_flat_records(spark, out).select(*envelope.FLAT_OUTPUT)


def run_keyed_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "keyed_stream_sink")
    flatten_stream(spark, message_stream(spark, f"{data_dir}/cdc_messages.parquet"), out, ck)
    record = F.from_json(F.col("value").cast("string"), "id BIGINT, op STRING, cdc_ts BIGINT")
    return (read_flat_records(spark, out)
            .select("topic", "key", record.alias("_r"))
            .select("topic", "key", "_r.id", "_r.op", "_r.cdc_ts"))


def run_bounded_stream_read(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    out, ck = _paths(spark, "bounded_stream_read")
    return bounded_flatten(spark, message_stream(spark, f"{data_dir}/cdc_messages.parquet", max_files_per_trigger=1),
                           n, out, ck)


def run_cdc_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "cdc_lake_ingest")
    lake_ingest_stream(spark, message_stream(spark, f"{data_dir}/lake_messages.parquet"), out, ck)
    return read_changelog(spark, out, schemas.SCHEDULE_ENTITY)


def run_cdc_raw_to_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "cdc_raw_to_changelog")
    raw_changelog_stream(spark, message_stream(spark, f"{data_dir}/cdc_messages.parquet"), out, ck)
    return read_changelog(spark, out, schemas.SCHEDULE_ENTITY)
