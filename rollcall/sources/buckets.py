"""Tables stored so that joins and groupings on their key need no shuffle.

Two tables with the same key and number of buckets hold equal keys in buckets
of the same number, so a task joins one bucket of each.  The rows are moved
once, when a table is stored, instead of by every query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

BUCKETS = 64


def write_buckets(df: DataFrame, table: str, path: str, key: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Store ``df`` at ``path`` as the new catalog table ``table``, with one file for each bucket, and return it.

    Choose a key of which no value has many rows, since a bucket is read by one
    task, and enough buckets that each fits a task (about 256 MB).
    """
    (df.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
     .option("path", path).format("parquet").saveAsTable(table))
    return df.sparkSession.table(table)
