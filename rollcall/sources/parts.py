"""Tables cut into parts, of which a run reads and replaces only some.

A row's part is a hash of its key.  Each version of the table holds new files
for the parts that it replaces, and a small index that names the version of
every part.  Files are never changed, so a run that fails leaves the version
before it whole, and a run that is repeated replaces its own files only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.store import list_folders

# One task writes a part, so large tables need more of them.
PARTS = 16
_INDEX = "part int, version int"


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of the folders ``<name>=<n>`` below ``path``, in order."""
    return sorted(int(folder.removeprefix(f"{name}=")) for folder in list_folders(spark, path) if folder.startswith(f"{name}="))


class PartedTable:
    """A table under ``path`` with ``parts`` parts by a hash of its ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], parts: int = PARTS):
        self.spark, self.path, self.schema, self.key, self.parts = spark, path, schema, tuple(key), parts

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> set[int]:
        """The parts to which ``rows`` belong; there are never more than ``parts``."""
        return {row[0] for row in rows.select(self.part()).distinct().collect()}

    def _index(self, version: int) -> dict[int, int]:
        known = [number for number in numbered_folders(self.spark, f"{self.path}/index", "v") if number <= version]
        if not known:
            return {}
        return dict(map(tuple, self.spark.read.schema(_INDEX).parquet(f"{self.path}/index/v={known[-1]}").collect()))

    def read(self, version: int, parts: Iterable[int] | None = None) -> DataFrame:
        """The table, or only some parts of it, as of a version."""
        index = self._index(version)
        files = [f"{self.path}/data/v={index[part]}/part={part}" for part in sorted(index if parts is None else set(parts) & index.keys())]
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*files)

    def replace(self, version: int, parts: Iterable[int], rows: DataFrame) -> None:
        """Write ``rows`` as the whole content of ``parts`` in a new version; other parts stay."""
        index = {part: at for part, at in self._index(version - 1).items() if part not in set(parts)}
        folder = f"{self.path}/data/v={version}"
        rows.select(*self.schema.fieldNames(), self.part().alias("part")).repartition("part").write.mode("overwrite").partitionBy("part").parquet(folder)
        index |= dict.fromkeys(numbered_folders(self.spark, folder, "part"), version)
        self.spark.createDataFrame(list(index.items()), _INDEX).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/index/v={version}")
