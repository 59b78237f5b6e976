"""Finding benchmark items in documents, also slightly changed ones.

A document is read through windows as long as each item.  A window's
fingerprint is a 128-bit SimHash of its five-word shingles, weighted by how
often each occurs.  Windows that reach the similarity 0.8 differ from the item
in 19 bits on average and in more than 33 less than once in a thousand, and
the exact copy among neighbouring windows in none.  The items' fingerprints
are indexed in eight blocks of 16 bits; a fingerprint within 33 bits has by the
pigeonhole principle a block with few enough errors, and the index holds each
item under all such values, so no item within the radius is missed.  Exact
weighted shingle similarity then decides.

A document with fewer words than the item is one window as a whole.  It needs no
fingerprint: items that hold enough of its shingles are compared exactly.

Words are compared in lower case and without punctuation.

Windows without any shingle of the benchmark have similarity 0 with all items
and get no fingerprint.

The benchmark is a stated query set.  It is sent to the tasks in passes of
``ITEMS`` items, so its size is bounded whatever its table holds.

Items with under ``SHINGLE`` words have no shingle to compare.  They are found
where a document has just these words in a row, and reported once for each
document, at the first place; callers can tell them by ``n_words``, as a short
answer alone rarely shows a leak.

Defined results: null or empty texts hold nothing, and items without a word are
not searched for.  Repeated documents and items are reported each.
Empty tables give an empty result.  Other columns of the inputs are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.textbytes import mix, shingle_hashes, slices, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
ERRORS = (4, 4, 3, 3, 3, 3, 3, 3)
RADIUS = sum(errors + 1 for errors in ERRORS) - 1
ITEMS = 1000
BATCH_SHINGLES = 20_000
FOUND = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running counts of the 128 bits of shingle hashes."""
    wide = np.stack([shingles, mix(shingles + np.uint64(1))], axis=1).view(np.uint8)
    sums = np.zeros((len(shingles) + 1, 128), np.int32)
    np.cumsum(np.unpackbits(wide, axis=1), axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` shingles at ``starts``, as 16-bit blocks."""
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1).view(np.uint16)


@lru_cache(maxsize=8)
def _changes(errors: int) -> np.ndarray:
    """All 16-bit values with up to ``errors`` set bits."""
    return np.array([sum(1 << bit for bit in bits) for n in range(errors + 1) for bits in combinations(range(16), n)], np.uint16)


def _places(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a place in ``wanted`` and a place in the sorted ``values`` with equal values."""
    first = np.searchsorted(values, wanted)
    count = np.searchsorted(values, wanted, "right") - first
    place = np.repeat(np.arange(len(wanted)), count)
    return place, np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count) + first[place]


class Index:
    """Items of one length by their fingerprint blocks."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.size = len(items[0][1])
        self.prints = np.concatenate([fingerprints(bit_sums(shingles), np.array([0]), self.size) for _, shingles in items])
        self.blocks = []
        for block, errors in enumerate(ERRORS):
            values = (self.prints[:, block, None] ^ _changes(errors)).ravel()
            owners = np.repeat(np.arange(len(items), dtype=np.int32), len(_changes(errors)))
            order = np.argsort(values, kind="stable")
            self.blocks.append((values[order], owners[order]))
        owned = np.unique(np.stack([np.concatenate([shingles for _, shingles in items]),
                                    np.repeat(np.arange(len(items), dtype=np.uint64), self.size)], axis=1), axis=0)
        self.shingles, self.owners = owned[:, 0].copy(), owned[:, 1].astype(np.int64)

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items whose fingerprints differ in ``RADIUS`` bits at most."""
        found = []
        for block, (values, owners) in enumerate(self.blocks):
            window, place = _places(values, prints[:, block])
            found.append(window * len(self.items) + owners[place])
        window, item = np.divmod(np.unique(np.concatenate(found)), len(self.items))
        near = np.bitwise_count(prints[window] ^ self.prints[item]).sum(1) <= RADIUS
        return window[near], item[near]

    def holding(self, shingles: np.ndarray, owner: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents and items where shingles of the document make up at least ``share`` of the item's size."""
        place, at = _places(self.shingles, shingles)
        pairs, shared = np.unique(owner[place] * len(self.items) + self.owners[at], return_counts=True)
        return np.divmod(pairs[shared / self.size >= share], len(self.items))


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over joint occurrences of shingles."""
    shingles, owner = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.bincount(owner[:len(a)], minlength=len(shingles)), np.bincount(owner[len(a):], minlength=len(shingles))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


@lru_cache(maxsize=2)
def _indexes(items: tuple[tuple[int, str], ...]) -> tuple[list[Index], np.ndarray, dict[int, dict[int, list[int]]]]:
    """Indexes of the items by length, all their shingles in order, and short items by number and hash of their words."""
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    short: dict[int, dict[int, list[int]]] = {}
    for item, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        hashes, rows = word_hashes(data, np.array([0, len(data)]), punctuation=False)
        if len(hashes) >= SHINGLE:
            shingles, _ = shingle_hashes(hashes, rows, SHINGLE)
            by_size.setdefault(len(shingles), []).append((item, shingles))
        elif len(hashes):
            phrase = int(shingle_hashes(hashes, rows, len(hashes))[0][0])
            short.setdefault(len(hashes), {}).setdefault(phrase, []).append(item)
    every = [shingles for own in by_size.values() for _, shingles in own]
    return [Index(own) for own in by_size.values()], np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint64), short


def _phrases(hashes: np.ndarray, rows: np.ndarray, short: dict[int, dict[int, list[int]]]) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, first word and number of words where a row first holds a short item."""
    for size, items in short.items():
        phrases, begins = shingle_hashes(hashes, rows, size)
        at = np.flatnonzero(np.isin(phrases, np.fromiter(items, np.uint64)))
        row = np.searchsorted(begins, at, "right") - 1
        _, first = np.unique(np.stack([row.astype(np.uint64), phrases[at]]), axis=1, return_index=True)
        for place in first.tolist():
            for item in items[int(phrases[at[place]])]:
                yield int(row[place]), item, int(at[place] - begins[row[place]]), size


def _search(batches: Iterator[pa.RecordBatch], items: tuple[tuple[int, str], ...], similarity: float) -> Iterator[pa.RecordBatch]:
    indexes, benchmark, short = _indexes(items)
    names = [field.split()[0] for field in FOUND.split(", ")]
    for batch in batches:
        out: list[tuple] = []
        ids = batch["doc_id"].cast(pa.int64()).to_pylist()
        for first, end, data, offsets in slices(batch["text"]) if indexes or short else ():
            hashes, rows = word_hashes(data, offsets, punctuation=False)
            out += [(ids[first + row], item, word, size, 1.0) for row, item, word, size in _phrases(hashes, rows, short)]
            if not indexes:
                continue
            shingles, rows = shingle_hashes(hashes, rows, SHINGLE)
            known = benchmark[np.minimum(np.searchsorted(benchmark, shingles), len(benchmark) - 1)] == shingles
            before = np.concatenate([[0], np.cumsum(known)])
            held: list[int] = []
            for row in np.flatnonzero(before[rows[1:]] > before[rows[:-1]]).tolist():
                held.append(row)
                if sum(rows[x + 1] - rows[x] for x in held) >= BATCH_SHINGLES:
                    out += _windows(held, ids[first:end], shingles, known, rows, indexes, similarity)
                    held = []
            out += _windows(held, ids[first:end], shingles, known, rows, indexes, similarity) if held else []
        columns = list(zip(*out)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.float64() if name == "similarity" else pa.int64())
                                          for name, column in zip(names, columns)], names=names)


def _windows(held: list[int], ids: list[int], every: np.ndarray, known: np.ndarray, rows: np.ndarray,
             indexes: list[Index], similarity: float) -> list[tuple]:
    """Items found in the documents ``held``: id, item, first word, words and similarity."""
    shingles = np.concatenate([every[rows[row]:rows[row + 1]] for row in held])
    before = np.concatenate([[0], np.cumsum(np.concatenate([known[rows[row]:rows[row + 1]] for row in held]))])
    begins = np.cumsum([0, *(rows[row + 1] - rows[row] for row in held)])
    owner = np.repeat(np.arange(len(held)), np.diff(begins))
    sizes, sums, out = np.diff(begins), bit_sums(shingles), []
    for index in indexes:
        # Two sequences are at most as similar as the shorter is long in relation to the other.
        short = (sizes < index.size) & (sizes / index.size >= similarity)
        inside = np.flatnonzero(short[owner])
        for document, which in zip(*(x.tolist() for x in index.holding(shingles[inside], owner[inside], similarity))):
            share = weighted_similarity(shingles[begins[document]:begins[document + 1]], index.items[which][1])
            if share >= similarity:
                out.append((ids[held[document]], index.items[which][0], 0, sizes[document] + SHINGLE - 1, share))
        starts = np.arange(len(shingles) - index.size + 1)
        starts = starts[(before[starts + index.size] > before[starts]) & (owner[starts] == owner[starts + index.size - 1])]
        if not len(starts):
            continue
        window, item = index.within_radius(fingerprints(sums, starts, index.size))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        last: dict[int, int] = {}
        for start, which in sorted(zip(starts[window].tolist(), item.tolist())):
            share = weighted_similarity(shingles[start:start + index.size], index.items[which][1])
            if share < similarity:
                continue
            # Neighbouring windows see the same passage; the best one stands for it.
            passage = last.get(which, start)
            passage = passage if start - passage < index.size and owner[start] == owner[passage] else start
            last[which] = passage
            best[which, passage] = max(best.get((which, passage), (0.0, 0)), (share, -start))
        for (which, _), (share, start) in best.items():
            document = owner[-start]
            out.append((ids[held[document]], index.items[which][0], -start - begins[document], index.size + SHINGLE - 1, share))
    return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``docs`` that repeat an item of ``benchmark`` (columns item_id, text).

    Returns one row for each passage: doc_id, item_id, first_word, n_words and
    similarity.
    """
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("long"), F.lower("text").alias("text")).orderBy("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS))
    texts = docs.select("doc_id", F.lower("text").alias("text"))
    found = []
    for number in range(passes):
        some = tuple((row.item_id, row.text) for row in items.offset(number * ITEMS).limit(ITEMS).collect())
        found.append(texts.mapInArrow(partial(_search, items=some, similarity=similarity), FOUND))
    return reduce(DataFrame.unionByName, found)


def run_benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
