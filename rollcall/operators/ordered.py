"""Ordered computations per key that do not put a hot key in one task.

A window partitioned by key sends all rows of a key to one task.  For a key
holding a large share of the rows that task does most of the work alone.
Here each row also gets a *chunk*: a fixed-width range of the leading order
column -- one day of change time, or about a million arrivals of a sequence
number.  Chunks follow the order, so a hot key's rows are split, in order,
over many (chunk, key) groups.  The window runs per (chunk, key), and
the few values that cross a chunk boundary come from a one-row-per-(chunk,
key) summary.  Chunks are computed from the data alone, so every
re-evaluation assigns the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


# Width of a chunk of the leading order column: one day of change time, or
# 2**20 arrivals of a sequence number.
DAY_MICROS = 86_400_000_000
SEQUENCE_SPAN = 1 << 20


def _chunked(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    first = df.schema[order[0]].dataType.simpleString()
    if first == "timestamp":
        position, width = F.unix_micros(order[0]), DAY_MICROS
    elif first == "date":
        position, width = F.unix_date(order[0]).cast("long"), 1
    else:
        position, width = F.col(order[0]).cast("long"), SEQUENCE_SPAN
    # Rows without a position sort first, so they form the first chunk.
    return df.withColumn(CHUNK, F.coalesce(F.floor(position / F.lit(width)).cast("long"), F.lit(-(1 << 62))))


def _attach(rows: DataFrame, summary: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Join ``column`` of the per-(chunk, key) summary onto the rows; NULL keys match NULL."""
    s = summary.select(*[F.col(c).alias(f"_s_{c}") for c in (CHUNK, *keys)], column)
    cond = rows[CHUNK] == s[f"_s_{CHUNK}"]
    for k in keys:
        cond = cond & rows[k].eqNullSafe(s[f"_s_{k}"])
    return rows.join(s, cond).drop(*[f"_s_{c}" for c in (CHUNK, *keys)])


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               out: str) -> DataFrame:
    """``out`` = ``value`` of the next row of the same key in ``order`` (NULL for the last)."""
    keys, order = list(keys), list(order)
    c = _chunked(df, keys, order)
    w = Window.partitionBy(CHUNK, *keys).orderBy(*order)
    c = c.withColumns({out: F.lead(value).over(w),
                       "_last": F.lead(F.lit(True)).over(w).isNull()})
    heads = c.groupBy(CHUNK, *keys).agg(F.min_by(F.col(value), F.struct(*order)).alias("_head"))
    follow = heads.withColumn(
        "_follow", F.lead("_head").over(Window.partitionBy(*keys).orderBy(CHUNK)))
    joined = _attach(c, follow, keys, "_follow")
    return (joined.withColumn(out, F.when(F.col("_last"), F.col("_follow")).otherwise(F.col(out)))
            .drop(CHUNK, "_last", "_follow"))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out: str) -> DataFrame:
    """``out`` = ``value`` of the row before of the same key in ``order`` (NULL for the first)."""
    keys, order = list(keys), list(order)
    c = _chunked(df, keys, order)
    w = Window.partitionBy(CHUNK, *keys).orderBy(*order)
    c = c.withColumns({out: F.lag(value).over(w),
                       "_first": F.lag(F.lit(True)).over(w).isNull()})
    tails = c.groupBy(CHUNK, *keys).agg(F.max_by(F.col(value), F.struct(*order)).alias("_tail"))
    before = tails.withColumn("_before", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(CHUNK)))
    joined = _attach(c, before, keys, "_before")
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_before")).otherwise(F.col(out)))
            .drop(CHUNK, "_first", "_before"))


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               out: str) -> DataFrame:
    """``out`` = greatest ``value`` among earlier rows of the same key (NULL for the first)."""
    keys, order = list(keys), list(order)
    c = _chunked(df, keys, order)
    earlier = Window.partitionBy(CHUNK, *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    c = c.withColumn("_within", F.max(value).over(earlier))
    maxima = c.groupBy(CHUNK, *keys).agg(F.max(value).alias("_chunk_max"))
    prior_chunks = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1)
    prior = maxima.withColumn("_prior", F.max("_chunk_max").over(prior_chunks))
    joined = _attach(c, prior, keys, "_prior")
    best: Column = F.greatest(F.col("_within"), F.col("_prior"))
    return joined.withColumn(out, best).drop(CHUNK, "_within", "_prior")
