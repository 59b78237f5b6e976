"""Connected components of a graph given as pairs of ids.

Each round sends every pair to the partition of its larger id, replaces the
pairs of a partition by a spanning forest whose nodes point at their smallest
known relative, and then lets every node follow its parent's pointer.  Rounds
end when nothing changes.  Each round is written to the shared work folder and
read again, so a lost executor never costs more than one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import work_path

POINTERS = "node long, parent long"


def join_relatives(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (the smallest relative of each place) after places ``a`` are connected with places ``b``."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        if np.array_equal(low, high):
            return parent
        np.minimum.at(parent, high, low)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]


def smallest_relatives(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in the pairs and the smallest id it is connected with."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    return nodes, nodes[join_relatives(np.arange(len(nodes)), places[:len(a)], places[len(a):])]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, parents = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        nodes, parents = smallest_relatives(np.concatenate([nodes, batch["node"].to_numpy()]),
                                            np.concatenate([parents, batch["parent"].to_numpy()]))
    moved = nodes != parents
    yield pa.record_batch({"node": nodes[moved], "parent": parents[moved]})


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``parent``, the smallest id reachable, for every id with a smaller one.

    ``pairs`` has two integer columns without nulls.  Pairs of equal ids count
    for nothing.
    """
    spark = pairs.sparkSession
    first, second = pairs.columns
    pointers = pairs.select(F.greatest(first, second).cast("long").alias("node"), F.least(first, second).cast("long").alias("parent"))
    state = None
    while True:
        forest = pointers.repartition("node").mapInArrow(_forest, POINTERS).distinct()
        above = forest.groupBy(F.col("node").alias("parent")).agg(F.min("parent").alias("further"))
        path = work_path(spark, "components")
        (forest.join(above, "parent", "left")
         .select("node", F.coalesce("further", "parent").alias("parent"),
                 F.when(F.col("further").isNotNull(), F.col("parent")).alias("passed"))
         .write.parquet(path))
        jumped = spark.read.parquet(path)
        pointers = jumped.select("node", "parent")
        before, state = state, tuple(jumped.agg(F.count("node"), F.count_distinct("node"), F.count("passed")).first())
        if state[0] == state[1] and state[2] == 0:
            return pointers
