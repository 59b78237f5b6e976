"""Clustered table writes.

A table stored sorted on its key lets range reads skip files and row groups
through Parquet min/max statistics.  Range partitioning samples the whole
composite key, so a hot leading value (one schedule holding a large share of
attendance) is split across several files by the later key columns instead
of landing in one task.  Uniqueness is not enforced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_sorted(df: DataFrame, path: str, keys: Sequence[str],
                 files: int | None = None) -> None:
    """Write ``df`` to ``path`` sorted by ``keys`` within and across files."""
    keys = list(keys)
    parts = files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (df.repartitionByRange(int(parts), *keys)
     .sortWithinPartitions(*keys)
     .write.mode("errorifexists").parquet(path))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)
            if status.isDirectory()]


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()
