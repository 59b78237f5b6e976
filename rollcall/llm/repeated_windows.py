"""Removal of long byte strings that an earlier document already has.

Every ``window`` bytes long string of a text is the head of a suffix.  Sorting
all suffixes to that depth would bring equal windows together, and the equal
groups would be exactly the repeated windows.  The sort runs as
most-significant-digit passes, and each pass drops what it has settled:

1. The first digit is a short gram inside the window.  Of all grams in a
   window the one with the least hash is its anchor, so equal windows have
   equal anchors, and about one position in sixteen is an anchor.  Grams that
   occur once in the corpus end here.
2. The second digit is the whole stretch of text whose windows share an
   anchor.  Equal stretches repeat all their windows at once; inside a copied
   passage this settles everything.
3. The last digit is the full window, for stretches that share their gram but
   differ at some byte, as at the ends of copied passages.

The passes exchange hashes between blocks of documents, never the suffixes
themselves.  Strings are compared by 64-bit hashes.

Defined results: a null or empty text has no bytes and loses none.  Rows with
equal doc_id count as one document and remove nothing from each other.  A null
doc_id counts as the largest.  Texts under ``window`` bytes stay whole.  Other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import blocks
from rollcall.llm.textbytes import SubstringHashes, ids_of, slices

WINDOW = 50
GRAM = 20
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


class Stretches:
    """Runs of window starts that share an anchor, within one slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        gram = min(GRAM, window)
        self.data, self.offsets, self.window = data, offsets, window
        self.hashes = SubstringHashes(data)
        grams = self.hashes.every(gram)
        place = np.arange(len(grams), dtype=np.uint64)
        least = ((grams * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)) | place
        width, reach = window - gram + 1, 1
        while reach < width and len(least):
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # No window crosses into the next document.
        crossing = np.zeros(len(data) + 1, np.int32)
        np.add.at(crossing, np.maximum(offsets[1:] - window + 1, offsets[:-1]), 1)
        np.add.at(crossing, offsets[1:], -1)
        inside = np.cumsum(crossing)[:len(anchors)] == 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1])
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | (anchors[1:] != anchors[:-1])
        self.first, self.last = np.flatnonzero(begins), np.flatnonzero(ends)
        at = anchors[self.first]
        self.gram = self.hashes.between(at, at + gram)
        self.row = np.searchsorted(offsets, self.first, "right") - 1
        self.shift = (at - self.first).astype(np.uint64)

    def whole(self, chosen: np.ndarray) -> np.ndarray:
        """Hash of each chosen stretch's text and of its place around the anchor."""
        text = self.hashes.between(self.first[chosen], self.last[chosen] + self.window)
        return text ^ (self.shift[chosen] * np.uint64(0xD6E8FEB86659FD93))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window in the chosen stretches."""
        sizes = self.last[chosen] - self.first[chosen] + 1
        before = np.cumsum(sizes) - sizes
        starts = np.repeat(self.first[chosen] - before, sizes) + np.arange(sizes.sum())
        return starts, self.hashes.between(starts, starts + self.window)


def _stretches(table: pa.Table, window: int) -> Iterator[tuple[Stretches, np.ndarray]]:
    ids = ids_of(table["doc_id"])
    for first, end, data, offsets in slices(table["text"]):
        found = Stretches(data, offsets, window)
        yield found, ids[first:end][found.row]


def _sorted_keys(keys: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their buckets and how often each occurs."""
    distinct, times = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.uint64), return_counts=True)
    return distinct, blocks.bucket_of(distinct, count), times


class Known:
    """Answers by key; the keys are sorted."""

    def __init__(self, keys: np.ndarray, answers: np.ndarray):
        self.keys, self.answers = keys, answers

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        return self.answers[np.searchsorted(self.keys, wanted)] if len(self.keys) else np.zeros(0, self.answers.dtype)


# Pass 1: which grams occur more than once anywhere.

def _ask_grams(table: pa.Table, window: int, count: int):
    keys, buckets, times = _sorted_keys([s.gram for s, _ in _stretches(table, window)], count)
    return buckets, [keys.astype(np.uint32), times > 1]


def _answer_grams(columns):
    keys, often = columns
    _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
    return [(times[inverse] > 1) | (np.bincount(inverse, often, len(times)) > 0)[inverse]]


def _repeated_grams(table: pa.Table, answers: pa.Table, window: int, count: int) -> Known:
    keys, _, _ = _sorted_keys([s.gram for s, _ in _stretches(table, window)], count)
    return Known(keys, blocks.answers_in_order(answers, ["?"])[0])


# Pass 2: the first document of each whole stretch, and whether its gram also stands in others.

def _least_by(keys: np.ndarray, more: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each key: the smallest id and what else belongs to the key."""
    order = np.lexsort((ids, keys))
    keys, more, ids = keys[order], more[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new], more[new], ids[new]


def _gathered(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return _least_by(*(np.concatenate(column) for column in zip(*parts)))


def _ask_stretches(table: pa.Table, answers: pa.Table, window: int, count: int):
    repeated = _repeated_grams(table, answers, window, count)
    parts = []
    for found, ids in _stretches(table, window):
        chosen = np.flatnonzero(repeated(found.gram))
        parts.append((found.whole(chosen), found.gram[chosen], ids[chosen]))
    keys, grams, ids = _gathered(parts)
    buckets = blocks.bucket_of(grams, count)
    order = np.argsort(buckets, kind="stable")
    return buckets[order], [keys[order], grams[order].astype(np.uint32), ids[order]]


def _answer_stretches(columns):
    keys, grams, ids = columns
    distinct, inverse = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, ids)
    gram_of = np.zeros(len(distinct), np.uint32)
    gram_of[inverse] = grams
    _, gram, stretches = np.unique(gram_of, return_inverse=True, return_counts=True)
    return [keys, least[inverse], (stretches[gram] > 1)[inverse]]


class Settled:
    """What pass 2 knows of a block's stretches."""

    def __init__(self, answers: pa.Table):
        keys, first, mixed = blocks.answers_in_order(answers, ["u8", "i8", "?"])
        order = np.argsort(keys)
        self.keys, self.first, self.mixed = keys[order], first[order], mixed[order]

    def of(self, found: Stretches, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretches that an earlier document has whole, and those to compare window by window."""
        if len(self.keys) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        every = np.arange(len(found.first))
        whole = found.whole(every)
        at = np.minimum(np.searchsorted(self.keys, whole), len(self.keys) - 1)
        known = self.keys[at] == whole
        copied = known & (self.first[at] < ids)
        return np.flatnonzero(copied), np.flatnonzero(known & ~copied & self.mixed[at])


# Pass 3: the first document of each window that is still open.

def _open_windows(table: pa.Table, settled: Settled, window: int):
    parts = []
    for found, ids in _stretches(table, window):
        _, chosen = settled.of(found, ids)
        _, hashes = found.windows(chosen)
        each = np.repeat(ids[chosen], found.last[chosen] - found.first[chosen] + 1)
        parts.append((hashes, hashes, each))
    keys, _, ids = _gathered(parts)
    return keys, ids


def _ask_windows(table: pa.Table, answers: pa.Table, window: int, count: int):
    keys, ids = _open_windows(table, Settled(answers), window)
    return blocks.bucket_of(keys, count), [keys, ids]


def _answer_windows(columns):
    """Whether another block has the window in an earlier document than the block that asks."""
    keys, ids = columns
    distinct, inverse = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, ids)
    return [least[inverse] < ids]


def _remove(table: pa.Table, answers: pa.Table, window: int) -> pa.Table:
    """Cut the windows that an earlier document has out of a block's texts."""
    if table.num_rows == 0:
        return pa.table({name: pa.array([], kind) for name, kind in _KEPT_ARROW})
    stage = answers["stage"].to_numpy()
    settled = Settled(answers.filter(pa.array(stage == 2)))
    keys, first = _open_windows(table, settled, window)
    earlier = blocks.answers_in_order(answers.filter(pa.array(stage == 3)), ["?"])[0]
    known = Known(keys, np.where(earlier, np.iinfo(np.int64).min, first))
    ids, out = ids_of(table["doc_id"]), []
    for begin, end, data, offsets in slices(table["text"]):
        found = Stretches(data, offsets, window)
        own = ids[begin:end][found.row]
        copied, still_open = settled.of(found, own)
        starts, hashes = found.windows(still_open)
        each = np.repeat(own[still_open], found.last[still_open] - found.first[still_open] + 1)
        starts = starts[known(hashes) < each] if len(starts) else starts
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, np.concatenate([found.first[copied], starts]), 1)
        np.add.at(change, np.concatenate([found.last[copied], starts]) + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        for low, high in zip(offsets, offsets[1:]):
            cut = gone[low:high]
            runs = int(np.count_nonzero(cut[1:] & ~cut[:-1]) + (len(cut) > 0 and cut[0]))
            out.append((len(cut), int(np.count_nonzero(cut)), runs, data[low:high][~cut].tobytes()))
    columns = list(zip(*out))
    return pa.Table.from_arrays([table["doc_id"].cast(pa.int64()), *(pa.array(c, kind) for c, (_, kind) in zip(columns, _KEPT_ARROW[1:]))],
                                names=[name for name, _ in _KEPT_ARROW])


_KEPT_ARROW = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
               ("n_spans", pa.int64()), ("kept", pa.binary())]


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each text without the bytes of ``window``-byte strings that a smaller doc_id also has.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the remaining bytes.
    """
    texts, count = blocks.in_blocks(docs.select("doc_id", "text"))
    sizes = {"window": window, "count": count}
    grams = blocks.answered(blocks.ask(texts, partial(_ask_grams, **sizes)), ["u4", "?"], _answer_grams)
    stretches = blocks.answered(blocks.ask(texts, partial(_ask_stretches, **sizes), grams),
                                ["u8", "u4", "i8"], _answer_stretches)
    windows = blocks.answered(blocks.ask(texts, partial(_ask_windows, **sizes), stretches),
                              ["u8", "i8"], _answer_windows)
    both = (stretches.withColumn("stage", F.lit(2))
            .unionByName(windows.withColumn("stage", F.lit(3))))
    return (texts.groupBy("block").cogroup(both.groupBy("block"))
            .applyInArrow(lambda table, answers: _remove(table, answers, window), KEPT))


def run_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of what is left."""
    kept = remove_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
