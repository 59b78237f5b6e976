"""Message sources: a broker topic, or its file stand-in, read as a stream or a batch.

Offline, a topic is a folder (or a single file) of Parquet rows with the
broker's columns ``topic, partition, offset, key, value, timestamp``.  With
a Kafka connector on the classpath the same jobs read the broker directly;
the Kafka source yields the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollcall import schemas
from rollcall.sources.store import is_file


# Most input that one micro-batch takes, so a first run does not read its whole backlog at once.
MAX_BATCH_BYTES = 64 << 30


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files under ``path`` (a folder, or one file).

    A single file is read through its folder with a file-name filter, since
    the file source watches folders.  A micro-batch takes
    ``MAX_BATCH_BYTES`` at most, or ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def message_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages from a topic folder, as a stream."""
    return file_stream(spark, path, schemas.MESSAGE, max_files_per_trigger)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic_pattern: str,
                         starting_offsets: str = "earliest") -> DataFrame:
    """Raw messages from a Kafka broker (needs the Kafka connector package).

    Progress lives in the query's checkpoint, not in consumer-group commits,
    so a restarted query resumes exactly where its last batch ended.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribePattern", topic_pattern)
            .option("startingOffsets", starting_offsets)
            .load()
            .select(*schemas.MESSAGE.fieldNames()))
