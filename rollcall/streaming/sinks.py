"""Idempotent per-micro-batch folders.

``foreachBatch`` may run a micro-batch again after a failure.  Each batch
therefore writes to a folder named by its batch id and overwrites it, so a
replay replaces the earlier attempt instead of adding to it.  Readers see
the union of all batch folders (the ``batch`` partition column is dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_folder(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table at ``path`` unless one exists."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch=<batch_id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written to ``path`` by every batch."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
