"""Exact duplicates through an extendible-hash index on shared files.

Every text has a 64-bit key.  A directory maps the leading bits of a key to a
bucket.  It starts as large as evenly filled buckets need; wherever a bucket
holds more than its share of text it is split by one more bit, which doubles
the directory.  Copies share a key, so a key that alone overfills a bucket can
never be split.  It gets a chain of pages instead, over which its rows are
dealt.

Each bucket or page belongs to one task, which compares the whole texts byte
by byte.  Unequal texts under one key (collisions) become separate entries of
its chain.  Entries carry the ids of their rows and the text's digest, and are
written to shared files.  Only chains of several pages keep one copy of the
text per page, by which their entries are merged.

Everything is DataFrame code.  Texts are shuffled once.  Bucket sizes, not the
number of copies, bound what a task holds.

Defined results: a null text counts as empty, and empty texts are equal.  Of
equal texts the row with the largest doc_id stays.  If several rows have that
doc_id, exactly one of them stays.  A null doc_id counts as the smallest.
Other columns of the input are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.session import work_path

# Text of a bucket before it is split.  With this many buckets, they grow instead of the directory,
# which therefore stays small enough to be sent to every task.
BUCKET_BYTES = 4 << 20
BUCKETS = 1 << 19
_ROW_BYTES = 32


def _slot(key: str, depth: int) -> Column:
    """The directory's slot of a key: its ``depth`` leading bits."""
    return F.shiftrightunsigned(key, 64 - depth)


def build_directory(keys: DataFrame, capacity: int, path: str) -> tuple[DataFrame, int]:
    """Split buckets until none holds more than ``capacity``.

    ``keys`` has one row for each key with its ``bytes``, none above the
    capacity.  Returns the slots (``slot`` and the first slot of its
    ``bucket``) and the depth, which is how many bits a slot has.
    """
    spark = keys.sparkSession
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(total, 1) / capacity)))
    full = None
    levels = []
    while full is None or not full.isEmpty():
        if full is not None:
            keys = keys.join(full.select("slot"), _slot("key", depth) == F.col("slot"), "left_semi")
            depth += 1
        keys.groupBy(_slot("key", depth).alias("slot")).agg(F.sum("bytes").alias("bytes")).write.parquet(f"{path}/sizes-{depth}")
        level = spark.read.parquet(f"{path}/sizes-{depth}")
        full = level.filter((F.col("bytes") > capacity) & F.lit(depth < 63))
        levels.append((depth, level.filter((F.col("bytes") <= capacity) | F.lit(depth >= 63))))
    slots = None
    for own, level in levels:
        wide = F.lit(1 << (depth - own)).cast("long")
        first = F.col("slot") * wide
        level = level.select(first.alias("bucket"), F.explode(F.sequence(first, first + wide - 1)).alias("slot"))
        slots = level if slots is None else slots.unionByName(level)
    slots.write.parquet(f"{path}/directory")
    return spark.read.parquet(f"{path}/directory"), depth


def build_index(docs: DataFrame, path: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of ``docs`` below ``path`` and return its entries.

    An entry is one text of one page: ``key``, ``page``, ``pages`` (of the
    key's chain), ``text_sha256``, ``members`` (a struct of doc_id for each
    row, largest first) and the ``text`` itself if the chain has several pages.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    (rows.groupBy("key").agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES).alias("bytes")).write.parquet(f"{path}/keys"))
    keys = spark.read.parquet(f"{path}/keys")
    capacity = max(bucket_bytes, (keys.agg(F.sum("bytes")).first()[0] or 0) // BUCKETS)
    slots, depth = build_directory(keys.filter(F.col("bytes") <= capacity), capacity, path)
    (keys.filter(F.col("bytes") > capacity).select("key", F.ceil(F.col("bytes") / capacity).alias("pages")).write.parquet(f"{path}/chains"))
    chains = spark.read.parquet(f"{path}/chains")

    placed = (rows.withColumn("slot", _slot("key", depth)).join(slots, "slot", "left").join(chains, "key", "left")
              .select("doc_id", "text", "key", F.when(F.col("pages").isNull(), F.col("bucket")).otherwise(F.col("key")).alias("bucket"),
                      F.coalesce("pages", F.lit(1)).alias("pages"), F.monotonically_increasing_id().alias("place"))
              .withColumn("page", F.col("place") % F.col("pages")))
    (placed.repartition("bucket", "page")
     .groupBy("bucket", "page", "pages", "key", "text")
     .agg(F.sort_array(F.collect_list(F.struct("doc_id")), asc=False).alias("members"))
     .select("key", "page", "pages", "members", F.sha2("text", 256).alias("text_sha256"),
             F.when(F.col("pages") > 1, F.col("text")).alias("text"))
     .write.parquet(f"{path}/entries"))
    return spark.read.parquet(f"{path}/entries")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each row's group of equal texts: doc_id, keep_id, group_size, kept and text_sha256."""
    entries = build_index(docs, work_path(docs.sparkSession, "text-index"), bucket_bytes)
    largest = F.col("members")[0]["doc_id"]
    alone = entries.filter(F.col("pages") == 1).select(
        "members", "text_sha256", F.size("members").cast("long").alias("group_size"), largest.alias("keep_id"), F.lit(True).alias("first"))
    chain = Window.partitionBy("key", "text")
    merged = entries.filter(F.col("pages") > 1).select(
        "members", "text_sha256", F.sum(F.size("members")).over(chain).alias("group_size"), F.max(largest).over(chain).alias("keep_id"),
        (F.row_number().over(chain.orderBy(largest.desc_nulls_last(), "page")) == 1).alias("first"))
    return (alone.unionByName(merged)
            .select("keep_id", "group_size", "first", "text_sha256", F.posexplode("members").alias("place", "member"))
            .select(F.col("member.doc_id").alias("doc_id"), "keep_id", "group_size",
                    (F.col("first") & (F.col("place") == 0)).alias("kept"), "text_sha256"))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
