"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine c are sqrt(2 - 2c) apart, and a projection never
moves two vectors further apart.  Vectors are therefore projected on leading
principal directions, laid on a grid whose cells are as wide as the largest
distance to find, and sorted by label and cell.  The sorted sequence is cut
into intervals.  Two intervals are joined only when their bounding boxes are
near enough; inside a join they are halved recursively and distant halves are
skipped.  What remains is compared exactly in double precision.

Equal vectors enter the join once, however many copies there are.  A joined
pair of intervals returns one row for each linked vector (its number of links
and its smallest relative), never the links themselves.

The principal directions come from ``SAMPLE`` vectors.  They decide how much is
skipped, never what is found.

Defined results: vectors that are null, zero or hold null or non-finite
components, and vectors with a null label, are linked with nothing.  Vectors
of unequal length are not compared.  Rows with equal vec_id count as one
vector for components.  A null vec_id stays null and is linked with nothing.
Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components, smallest_relatives
from rollcall.session import work_path

COSINE = 0.93
SAMPLE = 4096
DIRECTIONS = 8
INTERVAL = 2048
LEAF = 256
CELLS = 3
_PACKED = {"ids": np.int64, "copies": np.int64, "units": np.float64, "places": np.float64}
_ARROW = pa.schema([("label", pa.string()), ("length", pa.int32()), ("interval", pa.int64()), ("rows", pa.int32()),
                    ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), *((name, pa.binary()) for name in _PACKED)])
_INTERVALS = ("label string, length int, interval long, rows int, low array<double>, high array<double>, "
              + ", ".join(f"{name} binary" for name in _PACKED))


def principal_directions(vectors: np.ndarray, wanted: int = DIRECTIONS) -> np.ndarray:
    """Orthonormal leading directions, one to a column."""
    centred = vectors - vectors.mean(0)
    return np.linalg.svd(centred, full_matrices=False)[2][:wanted].T


def _units(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Vectors of one length as rows."""
    column = table["unit"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(table.num_rows, -1)


def _placed(directions: dict[int, np.ndarray], width: float):
    """Add the grid cells by which vectors are sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                places = _units(own) @ directions.get(int(length), np.eye(length)[:, :DIRECTIONS])
                cells = np.zeros((len(places), CELLS), np.int32)
                cells[:, :places.shape[1]] = np.floor(places / width)[:, :CELLS]
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(list(cells), pa.list_(pa.int32())), pa.array(list(places), pa.list_(pa.float64()))],
                    names=[*own.schema.names, "cells", "place"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the sorted rows of a partition into intervals of one label and length, numbered across all partitions."""
    names = count(TaskContext.get().partitionId() << 33)
    for batch in batches:
        lengths, labels = batch["length"].to_numpy(), batch["label"].to_numpy(zero_copy_only=False)
        change = np.flatnonzero((lengths[1:] != lengths[:-1]) | (labels[1:] != labels[:-1])) + 1
        for begin, end in zip([0, *change], [*change, len(labels)]):
            for first in range(begin, end, INTERVAL):
                own = batch.slice(first, min(INTERVAL, end - first))
                places = np.array(own["place"].to_pylist(), np.float64).reshape(own.num_rows, -1)
                ids = own["vec_id"].to_numpy()
                packed = [ids, own["copies"].to_numpy(), _units(own), places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], field.type) for x, field in zip(
                        [labels[first], lengths[first], next(names), len(ids), places.min(0), places.max(0), *(x.tobytes() for x in packed)], _ARROW)],
                    schema=_ARROW)


def _join(a: dict, b: dict, width: float, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of linked vectors of two sequences, skipping distant stretches."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    todo = [(0, len(a["ids"]), 0, len(b["ids"]))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        own, other = a["places"][a0:a1], b["places"][b0:b1]
        gap = np.maximum(0, np.maximum(own.min(0) - other.max(0), other.min(0) - own.max(0)))
        if np.dot(gap, gap) > width * width * (1 + 1e-9):
            continue
        if a1 - a0 <= LEAF and b1 - b0 <= LEAF:
            left, right = np.nonzero(a["units"][a0:a1] @ b["units"][b0:b1].T >= cosine)
            found.append((left + a0, right + b0))
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            todo += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
        else:
            middle = (b0 + b1) // 2
            todo += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
    return tuple(np.concatenate(column) for column in zip(*found))


def _linked(width: float, cosine: float):
    """For a pair of intervals: linked vectors, how many links each has, and its smallest relative."""
    def run(table: pa.Table) -> pa.Table:
        sides = []
        for row in table.to_pylist():
            side = {name: np.frombuffer(row[name], kind) for name, kind in _PACKED.items()}
            sides.append(side | {name: side[name].reshape(row["rows"], -1) for name in ("units", "places")})
        a, b = sides[0], sides[-1]
        left, right = _join(a, b, width, cosine)
        apart = a["ids"][left] != b["ids"][right]
        left, right = left[apart], right[apart]
        links = [(a["ids"], np.bincount(left, b["copies"][right], len(a["ids"])))]
        if len(sides) == 2:  # an interval with itself finds each link from both ends
            links.append((b["ids"], np.bincount(right, a["copies"][left], len(b["ids"]))))
        ids, times = (np.concatenate(column) for column in zip(*links))
        ids, times = ids[times > 0], times[times > 0].astype(np.int64)
        every, parents = smallest_relatives(a["ids"][left], b["ids"][right])
        return pa.table({"node": ids, "links": times, "parent": parents[np.searchsorted(every, ids)] if len(ids) else ids})

    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Number of links and component of every vector (columns vec_id, embedding, label).

    Returns vec_id, n_links, component_id (the smallest vec_id reachable) and
    kept (whether that is the vector itself).
    """
    spark = vectors.sparkSession
    width = float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    usable = F.col("norm").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    unit = F.transform("embedding", lambda x: x / F.col("norm"))
    units = (rows.withColumn("norm", norm).filter(usable)
             .select("vec_id", "label", unit.alias("unit"), F.size("embedding").alias("length")))
    distinct = units.groupBy("label", "unit", "length").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id"))

    directions = {}
    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").select("unit").limit(SAMPLE).collect()
    for length in {len(row.unit) for row in sample}:
        directions[length] = principal_directions(np.array([row.unit for row in sample if len(row.unit) == length]))

    order = ["label", "length", "cells", "vec_id"]
    path = work_path(spark, "vector-intervals")
    (distinct.mapInArrow(_placed(directions, width), "label string, unit array<double>, length int, copies long, vec_id long, cells array<int>, place array<double>")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_cut, _INTERVALS).write.parquet(path))
    intervals = spark.read.parquet(path)

    boxes = intervals.select("label", "length", "interval", "low", "high")
    a, b = boxes.alias("a"), boxes.alias("b")
    gaps = F.zip_with(F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x)
    near = (a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.length") == F.col("b.length"))
                   & (F.col("a.interval") <= F.col("b.interval")) & (apart <= width * width * (1 + 1e-9)))
            .select(F.col("a.interval").alias("first"), F.col("b.interval").alias("second")))
    sides = near.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("interval"))
    linked = (sides.join(intervals.select("interval", "rows", *_PACKED), "interval")
              .groupBy("first", "second").applyInArrow(_linked(width, cosine), "node long, links long, parent long"))
    path = work_path(spark, "vector-links")
    linked.write.parquet(path)
    linked = spark.read.parquet(path)

    parents = connected_components(linked.select("node", "parent")).withColumnRenamed("node", "first")
    links = linked.groupBy(F.col("node").alias("first")).agg(F.sum("links").alias("links"))
    classes = (distinct.select("label", "unit", "length", F.col("vec_id").alias("first"), "copies")
               .join(links, "first", "left").join(parents, "first", "left")
               .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("parent", "first").alias("component")))
    member = (rows.withColumn("norm", norm).withColumn("unit", F.when(usable, unit))
              .select("vec_id", "label", "unit").join(classes, ["label", "unit"], "left"))
    component = F.coalesce("component", "vec_id")
    return member.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def run_embedding_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links among all embeddings of a label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
