"""Corpus-wide look-ups by blocks of documents.

Counting or finding something across the whole corpus and bringing the answer
back to every text would shuffle one row per token.  Instead, documents are
dealt into blocks of a bounded size by a hash of their id.  Each block asks
about its distinct keys once, packed as arrays and dealt into buckets by key;
each bucket answers all blocks; and each block reads its texts again beside
the answers.  A key that occurs in every document therefore costs one entry
per block, and no task ever holds more than a block or a bucket.

All steps are one Spark plan.  The shuffle that deals the texts into blocks is
the same in each step, so Spark runs it once and reuses its files.  A lost
executor only costs the recomputation of its own tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20
BATCH_BYTES = 8 << 20
PACKED = "block long, bucket long, data binary"
_PACKED_ARROW = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("data", pa.binary())])


def in_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``texts`` (columns doc_id, text and others) with a ``block`` number, and how many there are."""
    size = texts.agg(F.sum(F.octet_length("text") + 16), F.count(F.lit(1))).first()
    count = max(1, math.ceil(((size[0] or 0) + 16 * size[1]) / block_bytes))
    return texts.withColumn("block", block_of("doc_id", count)), count


def block_of(doc_id: str, count: int) -> Column:
    return F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(count))


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Columns end to end, laid out so that shuffle compression works on them.

    Columns of type uint64 hold keys, mostly in order, and are stored as
    differences.  The first bytes of all values come first, then the second.
    """
    out = []
    for column in columns:
        column = np.ascontiguousarray(column)
        if column.dtype == np.uint64 and len(column):
            column = np.concatenate([column[:1], column[1:] - column[:-1]])
        out.append(column.view(np.uint8).reshape(len(column), column.dtype.itemsize).T.tobytes())
    return b"".join(out)


def unpack(data: bytes, kinds: Sequence[str]) -> list[np.ndarray]:
    kinds = [np.dtype(kind) for kind in kinds]
    rows = len(data) // sum(kind.itemsize for kind in kinds)
    out, at = [], 0
    for kind in kinds:
        planes = np.frombuffer(data, np.uint8, rows * kind.itemsize, at).reshape(kind.itemsize, rows)
        column = np.ascontiguousarray(planes.T).view(kind).reshape(rows)
        out.append(np.cumsum(column, dtype=np.uint64) if kind == np.uint64 else column)
        at += rows * kind.itemsize
    return out


def bucket_of(keys: np.ndarray, count: int) -> np.ndarray:
    """Bucket of each 64-bit key; larger keys never have smaller buckets."""
    return (((keys >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)


def by_bucket(block: int, buckets: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Table:
    """Pack rows that are sorted by bucket into one record per bucket.

    The table consists of batches of about ``BATCH_BYTES``, which is what Spark holds of it at once.
    """
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    cuts = [0, *cuts.tolist(), len(buckets)] if len(buckets) else [0]
    spans = list(zip(cuts, cuts[1:]))
    table = pa.Table.from_arrays(
        [pa.array([block] * len(spans), pa.int64()), pa.array([int(buckets[a]) for a, _ in spans], pa.int64()),
         pa.array([pack([column[a:b] for column in columns]) for a, b in spans], pa.binary())],
        schema=_PACKED_ARROW)
    records = max(1, len(spans) * BATCH_BYTES // max(table.nbytes, 1))
    return pa.Table.from_batches(table.to_batches(max_chunksize=records), _PACKED_ARROW)


def answered(asks: DataFrame, kinds: Sequence[str],
             answer: Callable[[list[np.ndarray]], Sequence[np.ndarray]]) -> DataFrame:
    """Answer the keys of all blocks, bucket by bucket.

    ``answer`` gets the columns of every block that asks a bucket, end to end,
    and returns columns of the same length.  Each block gets back its part.
    """
    def run(table: pa.Table) -> pa.Table:
        parts = [unpack(data.as_py(), kinds) for data in table["data"]]
        ends = np.cumsum([len(part[0]) for part in parts])[:-1]
        results = answer([np.concatenate(column) for column in zip(*parts)])
        back = zip(*[np.split(column, ends) for column in results])
        return pa.Table.from_arrays([table["block"], table["bucket"], pa.array([pack(x) for x in back], pa.binary())],
                                    schema=_PACKED_ARROW)

    return asks.groupBy("bucket").applyInArrow(run, PACKED)


def answers_in_order(table: pa.Table, kinds: Sequence[str]) -> list[np.ndarray]:
    """A block's answers in the order of its asks: by bucket, then as packed."""
    if table.num_rows == 0:
        return [np.zeros(0, kind) for kind in kinds]
    table = table.sort_by("bucket")
    return [np.concatenate(column) for column in zip(*(unpack(data.as_py(), kinds) for data in table["data"]))]


def ask(texts: DataFrame, emit: Callable[[pa.Table], tuple[np.ndarray, Sequence[np.ndarray]]],
        answers: DataFrame | None = None) -> DataFrame:
    """Let every block state its keys: ``emit`` returns their buckets, sorted, and columns.

    With ``answers`` of an earlier question, ``emit`` gets these as a second table.
    """
    def run(table: pa.Table, before: pa.Table | None = None) -> pa.Table:
        if table.num_rows == 0:
            return _PACKED_ARROW.empty_table()
        buckets, columns = emit(table) if before is None else emit(table, before)
        return by_bucket(table["block"][0].as_py(), buckets, columns)

    if answers is None:
        return texts.groupBy("block").applyInArrow(lambda table: run(table), PACKED)
    return (texts.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(lambda table, before: run(table, before), PACKED))


def fold_of(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: crc32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")
