"""Comparing large snapshots by digests, reading only the rows around a change.

A snapshot is stored in order of a hash of its key, in ``PARTS`` folders of
``SLICES`` slices each.  Every slice has a digest of its rows, and a part's
digest is the sum of its slices' digests, which makes a tree of two levels
below the whole table.  Two snapshots are compared from the top: parts first,
then the slices of parts that differ, then the rows of slices that differ.
Equal parts are never opened, and in the others Parquet's statistics skip the
slices that are equal.

A digest is made of the number of rows and the sums of both halves of their
64-bit hashes, so the order of rows does not matter.  Keys are unique and not
null, as in :func:`rollcall.operators.snapshot.snapshot_diff`, whose result
this is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators.snapshot import snapshot_diff
from rollcall.sources.parts import numbered_folders

PARTS = 64
SLICES = 64
_DIGEST = ("rows", "high", "low")
_SLICE = "part int, slice int, rows long, high long, low long"


def _row_hash(columns: Iterable[str]) -> Column:
    """A hash that tells nulls from absent values, which a hash of the values alone skips."""
    return F.xxhash64(*[part for name in columns for part in (F.col(f"row.{name}"), F.col(f"row.{name}").isNull())])


def _stored(schema: T.StructType) -> T.StructType:
    """Rows as they are stored, each under one column so that no name clashes."""
    return T.StructType([T.StructField("part", T.IntegerType()), T.StructField("slice", T.IntegerType()), T.StructField("row", schema)])


def store_snapshot(df: DataFrame, path: str, key: str = "id") -> None:
    """Write ``df`` and its digests below ``path``, a new folder."""
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(PARTS * SLICES)).cast("int")
    (df.select(place.alias("place"), F.struct(*df.columns).alias("row"))
     .repartitionByRange("place").sortWithinPartitions("place")
     .select(F.floor(F.col("place") / SLICES).cast("int").alias("part"), F.pmod("place", F.lit(SLICES)).alias("slice"), "row")
     .write.partitionBy("part").parquet(f"{path}/rows"))
    stored = df.sparkSession.read.schema(_stored(df.schema)).parquet(f"{path}/rows").withColumn("hash", _row_hash(df.columns))
    (stored.groupBy("part", "slice")
     .agg(F.count("*").alias("rows"), F.sum(F.shiftrightunsigned("hash", 32)).alias("high"),
          F.sum(F.col("hash").bitwiseAND(0xFFFFFFFF)).alias("low"))
     .coalesce(1).sortWithinPartitions("part", "slice").write.parquet(f"{path}/digests"))


def _differing(old: DataFrame, new: DataFrame, level: list[str]) -> list[tuple]:
    """Nodes of a level whose digests differ, or that only one side has."""
    sums = [F.sum(name).alias(name) for name in _DIGEST]
    one, other = (side.groupBy(*level).agg(*sums) for side in (old, new))
    return sorted({tuple(row) for row in one.exceptAll(other).unionByName(other.exceptAll(one)).select(*level).collect()})


def changed_slices(spark: SparkSession, old: str, new: str) -> list[tuple[int, int]]:
    """(part, slice) of every slice in which two stored snapshots differ; there are ``PARTS * SLICES`` at most."""
    digests = [spark.read.schema(_SLICE).parquet(f"{path}/digests") for path in (old, new)]
    parts = [part for part, in _differing(*digests, ["part"])]
    return _differing(*[side.where(F.col("part").isin(parts)) for side in digests], ["part", "slice"]) if parts else []


def read_slices(spark: SparkSession, path: str, schema: T.StructType, slices: list[tuple[int, int]]) -> DataFrame:
    """The rows of some slices of a stored snapshot; other parts' files are not opened."""
    parts = sorted({part for part, _ in slices} & set(numbered_folders(spark, f"{path}/rows", "part")))
    if not parts:
        return spark.createDataFrame([], schema)
    # The first condition lets Parquet's statistics skip slices, the second is exact.
    wanted = (F.col("slice").isin(sorted({number for _, number in slices}))
              & (F.col("part") * SLICES + F.col("slice")).isin([part * SLICES + number for part, number in slices]))
    return (spark.read.schema(_stored(schema)).option("basePath", f"{path}/rows").parquet(*[f"{path}/rows/part={part}" for part in parts])
            .where(wanted).select("row.*"))


def stored_snapshot_diff(spark: SparkSession, old: str, new: str, schema: T.StructType, key: str = "id") -> DataFrame:
    """Creates, updates and deletes between two snapshots from :func:`store_snapshot`, both with the columns of ``schema``."""
    slices = changed_slices(spark, old, new)
    return snapshot_diff(read_slices(spark, old, schema, slices), read_slices(spark, new, schema, slices), key)
