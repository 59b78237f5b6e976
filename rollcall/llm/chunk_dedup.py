"""Removal of repeated passages by content-defined chunks.

A gear rolling hash runs over the bytes of each text, and a chunk ends where
the hash of the last 16 bytes falls under a limit.  Chunk borders thus depend
on nearby bytes only: text inserted before a passage shifts the passage but
not the chunks inside it.  Chunks are compared by digest over the whole
corpus (see ``blocks``), and a run of chunks that documents with a smaller
doc_id also have is removed when it is at least ``min_run`` bytes long.  Short
phrases that chance repeats stay.

Defined results: a null or empty text has no chunks.  Rows with equal doc_id
count as one document and remove nothing from each other.  A null doc_id
counts as the largest.  Chunks end between characters, so the remaining text
is valid UTF-8.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import blocks
from rollcall.llm.textbytes import SubstringHashes, ids_of, slices

CHUNK_BYTES = 32
MIN_RUN = 96
KEPT = "doc_id long, n_bytes long, n_chunks long, n_removed long, n_spans long, text string"
_KEPT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_chunks", pa.int64()),
                         ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("text", pa.string())])
_GEARS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_ends(data: np.ndarray, offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """End of every chunk; each row ends its last chunk."""
    gear = _GEARS[data]
    reach = 1
    while reach < 16:  # a 16-bit hash has shifted older bytes out
        older = np.zeros_like(gear)
        older[reach:] = gear[:-reach] << np.uint16(reach)
        gear = gear + older
        reach *= 2
    last = gear < (1 << 16) // chunk_bytes
    last[:-1] &= (data[1:] & 0xC0) != 0x80
    # The hash of a row's first bytes still holds bytes of the row before.
    begins = (offsets[:-1, None] + np.arange(15)).ravel()
    last[begins[begins < len(data)]] = False
    ends = offsets[1:][np.diff(offsets) > 0]
    last[ends - 1] = True
    return np.flatnonzero(last) + 1


class _Chunks:
    def __init__(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, chunk_bytes: int):
        self.ends = chunk_ends(data, offsets, chunk_bytes) if len(data) else np.zeros(0, np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)[:len(self.ends)]
        self.digests = SubstringHashes(data).between(self.starts, self.ends)
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        self.ids = ids[self.row]


def _chunks(table: pa.Table, chunk_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, _Chunks]]:
    ids = ids_of(table["doc_id"])
    for first, end, data, offsets in slices(table["text"]):
        yield data, offsets, _Chunks(data, offsets, ids[first:end], chunk_bytes)


def _first_documents(table: pa.Table, chunk_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct digests in order and the smallest doc_id of each."""
    found = [(chunks.digests, chunks.ids) for _, _, chunks in _chunks(table, chunk_bytes)]
    digests, ids = (np.concatenate(column) for column in zip(*found))
    distinct, inverse = np.unique(digests, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, ids)
    return distinct, least


def _answer(columns):
    digests, ids = columns
    distinct, inverse = np.unique(digests, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, ids)
    return [least[inverse]]


def _remove(table: pa.Table, answers: pa.Table, chunk_bytes: int, min_run: int) -> pa.Table:
    if table.num_rows == 0:
        return _KEPT_ARROW.empty_table()
    digests, _ = _first_documents(table, chunk_bytes)
    first = blocks.answers_in_order(answers, ["i8"])[0]
    out = []
    for data, offsets, chunks in _chunks(table, chunk_bytes):
        copied = first[np.searchsorted(digests, chunks.digests)] < chunks.ids if len(digests) else np.zeros(0, bool)
        new_run = np.ones(len(copied), bool)
        new_run[1:] = (copied[1:] != copied[:-1]) | (chunks.row[1:] != chunks.row[:-1])
        run = np.cumsum(new_run) - 1
        sizes = np.bincount(run, chunks.ends - chunks.starts) if len(run) else np.zeros(0)
        removed = copied & (sizes[run] >= min_run)
        gone = np.repeat(removed, chunks.ends - chunks.starts)
        per_row = np.searchsorted(chunks.row, np.arange(len(offsets)))
        for row, (low, high) in enumerate(zip(offsets, offsets[1:])):
            own = slice(per_row[row], per_row[row + 1])
            out.append((high - low, own.stop - own.start, np.count_nonzero(gone[low:high]),
                        np.count_nonzero(removed[own] & new_run[own]), data[low:high][~gone[low:high]].tobytes()))
    columns = list(zip(*out))
    return pa.Table.from_arrays([table["doc_id"].cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns[:-1]),
                                 pa.array(columns[-1], pa.binary()).cast(pa.string())], schema=_KEPT_ARROW)


def remove_repeated_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, min_run: int = MIN_RUN) -> DataFrame:
    """Each text without runs of chunks that a smaller doc_id also has.

    ``chunk_bytes`` is the mean chunk size.  Returns doc_id, n_bytes, n_chunks,
    n_removed (bytes), n_spans (removed runs) and the remaining text.
    """
    texts, count = blocks.in_blocks(docs.select("doc_id", "text"))

    def emit(table: pa.Table):
        digests, ids = _first_documents(table, chunk_bytes)
        return blocks.bucket_of(digests, count), [digests, ids]

    answers = blocks.answered(blocks.ask(texts, emit), ["u8", "i8"], _answer)
    return (texts.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(lambda table, known: _remove(table, known, chunk_bytes, min_run), KEPT))


def run_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have."""
    return remove_repeated_chunks(spark.read.parquet(f"{data_dir}/documents.parquet"))
