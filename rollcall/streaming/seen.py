"""Redelivered messages, told by the ranges of offsets that a stream has read.

A broker may deliver a message again at any later time.  Remembering every
message would make the state as large as the topic.  Offsets of a topic
partition are almost gapless, so the stream remembers ranges of them instead:
one row however many messages a range holds, and one more for each gap.

The ranges are an ordinary table with one version for each micro-batch, kept
in the stream's checkpoint folder.  A batch reads the newest earlier version
and writes its own, so a batch that runs again after a failure finds what the
first attempt found.

Within a batch, offsets are compared in blocks of ``BLOCK``, so a topic
partition that holds most messages is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.store import list_folders

PLACE = ("topic", "partition")
BLOCK = 1 << 16
RANGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()),
])


def _block() -> Column:
    return F.floor(F.col("offset") / BLOCK)


def first_deliveries(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages whose offset is in none of ``ranges``; of copies among them, one."""
    touched = messages.select(*PLACE, _block().alias("_block")).distinct()
    begin = F.col("_block") * BLOCK
    known = (ranges.join(touched, list(PLACE)).where((F.col("first") < begin + BLOCK) & (F.col("last") >= begin))
             .select(*PLACE, "_block", F.greatest("first", begin).alias("offset"), F.col("last").alias("_last")))
    rows = messages.withColumn("_block", _block()).unionByName(known, allowMissingColumns=True)
    # A range comes before a message with the same offset; a message is a range of one.
    earlier = (Window.partitionBy(*PLACE, "_block").orderBy("offset", F.col("_last").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.max(F.coalesce("_last", "offset")).over(earlier)
    return (rows.withColumn("_new", F.col("_last").isNull() & F.coalesce(reached < F.col("offset"), F.lit(True)))
            .where("_new").select(*messages.columns))


def joined_ranges(ranges: DataFrame, *within: str) -> DataFrame:
    """Ranges that overlap or follow each other without a gap, made one."""
    order = Window.partitionBy(*PLACE, *within).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (ranges.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
            .groupBy(*PLACE, *within, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(*RANGES.fieldNames()))


def with_messages(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """``ranges`` after the offsets of ``messages`` have been read too."""
    offsets = messages.select(*PLACE, _block().alias("_block"), F.col("offset").alias("first"), F.col("offset").alias("last")).distinct()
    return joined_ranges(ranges.unionByName(joined_ranges(offsets, "_block")))


class SeenOffsets:
    """The ranges that one stream has read, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The ranges read before a micro-batch; all of them without one."""
        batches = [int(name.removeprefix("batch=")) for name in list_folders(self.spark, self.path) if name.startswith("batch=")]
        earlier = [number for number in batches if batch_id is None or number < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], RANGES)
        return self.spark.read.schema(RANGES).parquet(f"{self.path}/batch={max(earlier)}")

    def read(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Note the offsets of a micro-batch and return its first deliveries."""
        ranges = self.before(batch_id)
        with_messages(ranges, batch).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        return first_deliveries(batch, ranges)


def writing_once(spark: SparkSession, checkpoint: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands only first deliveries to ``write``."""
    seen = SeenOffsets(spark, f"{checkpoint}/seen")
    return lambda batch, batch_id: write(seen.read(batch, batch_id), batch_id)
