"""Whitening of embeddings from an exact, bit-sliced scatter matrix.

Entries are put on a grid of 1/64 and handled as integers.  Within a batch of
rows each dimension is shifted to start at zero and cut into bit planes, and
each plane is packed across the rows into 64-bit words.  The product of two
dimensions, summed over the rows, is then the count of common bits of every
two of their planes, weighted by the planes' values.  One more dimension that
is 1 in every row yields the sums and the number of rows in the same way.

Whole numbers add up to the same result in any order, so reruns, lost tasks
and other partitionings change nothing.  The matrix is centred in whole
numbers too, and becomes floating-point only before its eigenvectors are taken.

What the driver receives grows with the square of the number of dimensions,
never with the rows.

Defined results: vectors that are null, or hold null or non-finite entries or
entries beyond 2^37, are left out.  Vectors of different lengths are whitened
separately.  A component along which the vectors do not differ has a null
``whitened``.  A ``deviation`` too large for a long is null.  Rows with equal
or null vec_id are rows like any other.  Other columns of the input are
ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID = 64
COMPONENTS = 32
ROWS = 4096
_LARGEST = float(1 << 43)
_SUMS = "length int, a int, b int, value decimal(38,0)"
_WHITE = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Fit(NamedTuple):
    """What whitening needs to know of all vectors of one length."""

    n: int
    sums: np.ndarray  # of the grid values, exact, one for each dimension
    components: np.ndarray  # unit eigenvectors divided by the deviation along them, one to a column
    explained: np.ndarray


def grid_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Usable vectors of a batch by length: the length, their ids and their grid values as rows."""
    lengths = pc.fill_null(pc.list_value_length(batch["embedding"]), 0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        own = batch.filter(pa.array(lengths == length))
        values = own["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
        with np.errstate(over="ignore"):
            values = np.floor(GRID * values)
        usable = (np.abs(values) < _LARGEST).all(1)
        yield int(length), own["vec_id"].filter(pa.array(usable)), values[usable].astype(np.int64)


def scatter(values: np.ndarray) -> np.ndarray:
    """Sums over the rows of all products of two columns, in Python integers, from packed bit planes."""
    rows, width = values.shape
    if rows == 0:
        return np.zeros((width, width), object)
    least = values.min(0)
    shifted = (values - least).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-rows // 64) * 64, width), np.uint64)
    padded[:rows] = shifted
    planes = np.stack([np.packbits(((padded >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8), axis=0).T for bit in range(bits)])
    planes = np.ascontiguousarray(planes).view(np.uint64)  # plane, column, word
    weights = np.array([[1 << (i + j) for j in range(bits)] for i in range(bits)], object)
    out = np.zeros((width, width), object)
    for column in range(width):
        common = np.bitwise_count(planes[:, None, column, None] & planes[None, :, column:]).sum(-1, dtype=np.int64)
        out[column, column:] = out[column:, column] = (common.astype(object) * weights[:, :, None]).sum((0, 1))
    sums = np.array([int(total) for total in shifted.astype(object).sum(0)], object)
    least = least.astype(object)
    return out + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)


def _scatters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for length, _, values in grid_vectors(batch):
            for first in range(0, len(values), ROWS):
                some = values[first:first + ROWS]
                totals[length] = totals[length] + scatter(np.column_stack([some, np.ones(len(some), np.int64)]))
    for length, total in totals.items():
        if isinstance(total, np.ndarray):
            a, b = np.triu_indices(length + 1)
            yield pa.record_batch({"length": pa.array(np.full(len(a), length), pa.int32()), "a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()),
                                   "value": pa.array([Decimal(int(x)) for x in total[a, b]], pa.decimal128(38, 0))})


def _added(rows: DataFrame) -> dict[int, dict[tuple[int, int], object]]:
    """Values of all tasks, added up by length and pair of columns."""
    out = defaultdict(dict)
    for row in rows.groupBy("length", "a", "b").agg(F.sum("value").alias("value")).collect():
        out[row.length][row.a, row.b] = row.value
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Fit]:
    """The leading components of all vectors, for each length."""
    fits = {}
    for length, values in _added(vectors.select("vec_id", "embedding").mapInArrow(_scatters, _SUMS)).items():
        products = np.zeros((length + 1, length + 1), object)
        for (a, b), value in values.items():
            products[a, b] = products[b, a] = int(value)
        n, sums = products[-1, -1], products[:-1, -1]
        if n == 0:
            continue
        centred = n * products[:-1, :-1] - np.outer(sums, sums)
        covariance = (centred / (n * n)).astype(np.float64)
        values, directions = np.linalg.eigh(covariance)
        values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
        total = np.trace(covariance)
        flat = values <= total * length * np.finfo(np.float64).eps
        with np.errstate(divide="ignore", invalid="ignore"):
            fits[length] = Fit(n, sums, np.where(flat, np.nan, directions / np.sqrt(np.maximum(values, 0))), np.maximum(values, 0) / total)
    return fits


def _from_mean(values: np.ndarray, known: Fit) -> np.ndarray:
    """``n`` times each vector's distance from the mean, exact: in longs where their squares' sum fits, else in Python integers."""
    farthest = max(abs(int(known.n) * int(x) - int(total)) for x in (values.min(), values.max()) for total in (known.sums.min(), known.sums.max()))
    kind = np.int64 if len(known.sums) * farthest * farthest < 1 << 63 else object
    return values.astype(kind) * known.n - known.sums.astype(kind)


def _nullable(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.float64(), mask=np.isnan(values))


def _whitened(fits: dict[int, Fit], errors: dict[int, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, ids, values in grid_vectors(batch):
                if len(values) == 0:
                    continue
                known = fits[length]
                away = _from_mean(values, known)
                deviation = [int(x) if x < 1 << 63 else None for x in (away * away).sum(1)]
                white = (away / known.n).astype(np.float64) @ known.components
                count = white.shape[1]
                rows = np.repeat(np.arange(len(values)), count)
                yield pa.record_batch({
                    "vec_id": ids.take(pa.array(rows)).cast(pa.int64()), "component": pa.array(np.tile(np.arange(1, count + 1), len(values)), pa.int32()),
                    "n": pa.array(np.full(len(rows), int(known.n)), pa.int64()), "deviation": pa.array(deviation, pa.int64()).take(pa.array(rows)),
                    "whitened": _nullable(white.ravel()), "explained": _nullable(np.tile(known.explained, len(values))),
                    "identity_error": pa.array(np.full(len(rows), errors[length]), pa.float64())})

    return run


def _white_scatters(fits: dict[int, Fit]):
    """Like the scatter, of the whitened values, to see how far their covariance is from the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for length, _, values in grid_vectors(batch):
                if len(values):
                    known = fits[length]
                    white = np.nan_to_num((_from_mean(values, known) / known.n).astype(np.float64) @ known.components)
                    white = np.column_stack([white, np.ones(len(white))])
                    totals[length] = totals[length] + white.T @ white
        for length, total in totals.items():
            a, b = np.triu_indices(len(total))
            yield pa.record_batch({"length": pa.array(np.full(len(a), length), pa.int32()), "a": pa.array(a, pa.int32()),
                                   "b": pa.array(b, pa.int32()), "value": pa.array(total[a, b])})

    return run


def identity_errors(vectors: DataFrame, fits: dict[int, Fit]) -> dict[int, float]:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, for each length."""
    errors = {}
    measured = vectors.select("vec_id", "embedding").mapInArrow(_white_scatters(fits), "length int, a int, b int, value double")
    for length, values in _added(measured).items():
        known, last = fits[length], max(a for a, _ in values)
        varying = [i for i in range(last) if not np.isnan(known.components[0, i])]
        errors[length] = max((abs(values[a, b] / known.n - values[a, last] * values[b, last] / known.n ** 2 - (a == b))
                              for a in varying for b in varying if a <= b), default=0.0)
    return errors


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of every vector, one row for each.

    Returns vec_id, component, n (vectors in the fit), deviation (squared
    distance from the mean on the grid, times n squared), whitened, explained
    (share of the variance) and identity_error (one measure of the whole fit).
    """
    fits = fit(vectors, components)
    errors = identity_errors(vectors, fits)
    return vectors.select("vec_id", "embedding").mapInArrow(_whitened(fits, errors), _WHITE)


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
