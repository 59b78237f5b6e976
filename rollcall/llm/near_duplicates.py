"""Near-duplicate documents by MinHash signatures and a multi-index join.

A document is the set of its five-word shingles.  Its signature holds 96 or
more MinHash values of one byte; two sets of similarity s agree in each value
with probability s or a little more.  The signature distance to find follows
from the similarity asked for: sets that just reach it exceed the distance at
most once in 100,000 pairs.  For 0.85 that is 31 of 96 values.

A signature is cut into chunks, and a document is indexed under every chunk
with each of its values left out in turn.  A pair shares a key if any chunk
has one error at most.  Chunks are so short that more errors than the distance
would be needed to put two into each of them, so every pair within the distance
shares a key: 6 values for 0.85, and 5 for 0.8, whose signatures are longer.

Equal sets are joined first, through a digest, so copies enter the index once.
Only keys that several sets share carry signatures on, and signatures under a
key are compared in arrays.  A key with more than ``GROUP`` members is split
into parts, and every two parts meet in a group of their own.

What comes back is not pairs but families: each member's smallest relative by
close signatures, one row for each member however many close partners it has.
A family's full shingle sets then meet once.  Exact similarities decide there,
and texts that are connected already are not compared again, so the links that
return form a forest.  A family with more than ``PART_BYTES`` of shingles is
split into parts, and every two parts meet.

Defined results: a document with under five words has its whole sequence as
its only shingle; one without words, or with null text, has none and is linked
with nothing.  Rows with equal doc_id count as one document with several
texts.  Rows with a null doc_id are told apart by their texts and are never
the smallest of a component; they get its id, or null if it has no other.
Ids from 2^62 up are kept for them.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import blocks
from rollcall.llm.components import connected_components, join_relatives
from rollcall.llm.textbytes import ids_of, mix, shingle_hashes, slices, word_hashes
from rollcall.session import work_path

SHINGLE = 5
SIMILARITY = 85
VALUES = 96
# More values, of documents that share a key only, tell near duplicates from mere relatives.
ALL_VALUES = 384
CHUNKS = (6, 5, 4, 3, 2)
MISSED = 1e-5
GROUP = 2048
PART_BYTES = 8 << 20
WITHOUT_ID = 1 << 62
# A document in a large family sends its signature under many keys, so blocks are smaller than elsewhere.
BLOCK_BYTES = 6 << 20
_SPREAD = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 32, (2, ALL_VALUES), dtype=np.uint32) | np.uint32(1)


class Reach(NamedTuple):
    """How far signatures of near duplicates lie apart, and the index that finds all pairs within that distance."""

    values: int
    distance: int
    all_distance: int
    chunk: int


def reach(similarity: int) -> Reach:
    """The reach at which both distances miss at most ``MISSED`` of the pairs of just ``similarity`` percent."""
    same = similarity / 100

    def distance(values: int) -> int:
        chance, n = same ** values, 0
        within = chance
        while 1 - within >= MISSED and n < values:
            n += 1
            chance = comb(values, n) * (1 - same) ** n * same ** (values - n)
            within += chance
        return n

    # Two errors in every chunk are one more than the distance may be.
    fits = ((values, chunk) for chunk in CHUNKS for values in range(VALUES, 2 * VALUES) if values % chunk == 0 and 2 * (values // chunk) > distance(values))
    values, chunk = next(fits, (VALUES, CHUNKS[-1]))
    return Reach(values, distance(values), distance(ALL_VALUES), chunk)


def shingle_sets(texts: pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first and end row, distinct shingles in order, and each row's first index."""
    for first, end, data, offsets in slices(texts):
        shingles, rows = shingle_hashes(*word_hashes(data, offsets), SHINGLE)
        row = np.repeat(np.arange(end - first), np.diff(rows))
        order = np.lexsort((shingles, row))
        shingles, row = shingles[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
        yield first, end, shingles[new], np.searchsorted(row[new], np.arange(end - first + 1))


def signatures(shingles: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """MinHash values of every non-empty set, one row each."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    begins = rows[:-1][np.diff(rows) > 0]
    out = np.zeros((len(begins), count), np.uint8)
    for i in range(count if len(begins) else 0):
        hashed = values * _SPREAD[0, i]
        hashed ^= _SPREAD[1, i]
        out[:, i] = mix(np.minimum.reduceat(hashed, begins).astype(np.uint64))
    return out


def index_keys(signature: np.ndarray, chunk: int) -> np.ndarray:
    """The keys of every signature, as many as it has values: each chunk without one of them."""
    chunks = signature.shape[1] // chunk
    values = signature.astype(np.uint64).reshape(-1, chunks, chunk)
    out = []
    for left_out in range(chunk):
        key = np.broadcast_to(np.arange(chunks, dtype=np.uint64) * np.uint64(8) + np.uint64(left_out), values.shape[:2])
        for i in range(chunk):
            if i != left_out:
                key = key << np.uint64(8) | values[:, :, i]
        out.append(mix(key))
    return np.concatenate(out, axis=1)


def _digests(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash for each set; 0 for an empty set."""
    sizes = np.diff(rows)
    out = np.zeros(len(sizes), np.uint64)
    if len(shingles):
        out[sizes > 0] = mix(np.add.reduceat(mix(shingles), rows[:-1][sizes > 0]) + sizes[sizes > 0].astype(np.uint64))
    return out


# Step 1: the smallest doc_id of each distinct set.

def _block_digests(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Digest and size of every row's set."""
    found = [(_digests(shingles, rows), np.diff(rows)) for _, _, shingles, rows in shingle_sets(table["text"])]
    return tuple(np.concatenate(column) for column in zip(*found))


def _least(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, ids)
    return distinct, least, inverse


def _answer_digests(columns):
    _, least, inverse = _least(*columns)
    return [least[inverse]]


def _stage(answers: pa.Table, stage: int) -> pa.Table:
    return answers.filter(pa.array(answers["stage"].to_numpy() == stage))


def _first_copies(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every row: its own id, the smallest id with an equal set, and its set's size."""
    digests, sizes = _block_digests(table)
    ids = ids_of(table["doc_id"])
    distinct = np.unique(digests)
    first = blocks.answers_in_order(answers, ["i8"])[0][np.searchsorted(distinct, digests)]
    return ids, np.where(sizes > 0, first, ids), sizes


def _copies(table: pa.Table, answers: pa.Table) -> pa.Table:
    names = ["doc_id", "n_shingles", "first"]
    if table.num_rows == 0:
        return pa.table({name: pa.array([], pa.int64()) for name in names})
    _, first, sizes = _first_copies(table, answers)
    return pa.Table.from_arrays([table["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.int64())], names=names)


# Step 2: how many distinct sets stand under each index key.

def _indexed(table: pa.Table, answers: pa.Table, far: Reach) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, rows and keys of a block's distinct non-empty sets."""
    ids, first, _ = _first_copies(table, answers)
    chosen = np.flatnonzero(ids == first)
    found = [(np.zeros(0, np.int64), np.zeros((0, far.values), np.uint8))]
    for begin, end, shingles, rows in shingle_sets(table["text"].take(pa.array(chosen))):
        found.append((chosen[begin:end][np.diff(rows) > 0], signatures(shingles, rows, far.values)))
    own, signature = (np.concatenate(column) for column in zip(*found))
    return ids[own], own, index_keys(signature, far.chunk)


def _answer_keys(columns):
    keys, times = columns
    _, inverse = np.unique(keys, return_inverse=True)
    total = np.bincount(inverse, times)
    return [np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)[inverse]]


# Step 3: compare the signatures under each shared key.

def _members(table: pa.Table, answers: pa.Table, count: int, far: Reach):
    ids, texts, keys = _indexed(table, _stage(answers, 1), far)
    distinct, inverse = np.unique(keys, return_inverse=True)
    sharing = blocks.answers_in_order(_stage(answers, 2), ["u4"])[0][inverse.reshape(keys.shape)] if len(keys) else np.zeros(keys.shape)
    row, column = np.nonzero(sharing > 1)
    some = np.unique(row)
    signature = np.zeros((len(ids), ALL_VALUES), np.uint8)
    for begin, end, shingles, begins in shingle_sets(table["text"].take(pa.array(texts[some]))):
        signature[some[begin:end]] = signatures(shingles, begins, ALL_VALUES)
    key, parts = keys[row, column], np.ceil(sharing[row, column] / GROUP).astype(np.int64)
    part = (mix(ids[row].astype(np.uint64)) % parts.astype(np.uint64)).astype(np.int64)
    # A member of part p of n meets every part, in the group of the two parts.
    repeats = np.repeat(np.arange(len(row)), parts)
    other = np.arange(len(repeats)) - np.repeat(np.cumsum(parts) - parts, parts)
    low, high = np.minimum(part[repeats], other), np.maximum(part[repeats], other)
    group = np.where(parts[repeats] > 1, _part_group(key[repeats], low, high), key[repeats])
    order = np.argsort(group)
    chosen = row[repeats][order]
    return (blocks.bucket_of(group[order], count),
            [group[order], ids[chosen], signature[chosen].view(f"V{ALL_VALUES}").reshape(len(chosen))])


class _Bucket:
    """Members of all groups in a bucket, by group and id."""

    def __init__(self, table: pa.Table):
        kinds = ["u8", "i8", f"V{ALL_VALUES}"]
        group, ids, signature = (np.concatenate(column) for column in zip(*(blocks.unpack(x.as_py(), kinds) for x in table["data"])))
        order = np.lexsort((ids, group))
        self.ids, group = ids[order], group[order]
        self.signature = signature[order].view(np.uint8).reshape(-1, ALL_VALUES)
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(np.append(begins, len(group)))
        self.after = np.repeat(begins + size, size) - np.arange(len(group)) - 1

    def close(self, far: Reach) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of pairs within the distance."""
        for step in range(1, int(self.after.max(initial=0)) + 1):
            left = np.flatnonzero(self.after >= step)
            for some in np.array_split(left, len(left) // 20_000 + 1):
                some = some[np.count_nonzero(self.signature[some, :far.values] != self.signature[some + step, :far.values], axis=1) <= far.distance]
                some = some[np.count_nonzero(self.signature[some] != self.signature[some + step], axis=1) <= far.all_distance]
                yield some, some + step


def _relatives(table: pa.Table, far: Reach) -> pa.Table:
    """Each member of a bucket that has close signatures, and the smallest id it is connected with by them."""
    bucket = _Bucket(table)
    nodes, places = np.unique(bucket.ids, return_inverse=True)
    parent = np.arange(len(nodes))
    for left, right in bucket.close(far):
        a, b = places[left], places[right]
        new = parent[a] != parent[b]
        if new.any():
            parent = join_relatives(parent, a[new], b[new])
    moved = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[moved], "parent": nodes[parent[moved]]})


def _part_group(key: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Group in which two parts of a very common key meet."""
    return mix(key + (low * 65536 + high).astype(np.uint64))


# Step 4: compare the full sets of a family.

def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, shingles, rows in shingle_sets(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first, end - first), batch["family"].slice(first, end - first),
                                              pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(shingles.view(np.int64)))],
                                             names=["id", "family", "shingles"])


def _common(own: np.ndarray, shingles: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles of ``own`` each of the other sets holds, all sets being in order."""
    ends = np.cumsum(sizes)
    others = shingles[np.arange(ends[-1]) + np.repeat(begins - (ends - sizes), sizes)]
    return np.add.reduceat(own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others, ends - sizes, dtype=np.int64)


def _linked(table: pa.Table, far: Reach, similarity: int) -> pa.Table:
    """Links that connect all members of a family whose full sets are similar enough."""
    ids, lists = table["id"].to_numpy(), table["shingles"].combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    shingles, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(sizes)
    begins = ends - sizes
    signature = signatures(shingles, np.append(0, ends), ALL_VALUES)
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        others = others[np.count_nonzero(signature[others, :far.values] != signature[i, :far.values], axis=1) <= far.distance]
        others = others[np.count_nonzero(signature[others] != signature[i], axis=1) <= far.all_distance]
        if len(others):
            common = _common(shingles[begins[i]:ends[i]], shingles, begins[others], sizes[others])
            others = others[100 * common >= similarity * (sizes[i] + sizes[others] - common)]
            joined, first = np.unique(group[others], return_index=True)
            links += [(ids[i], ids[other]) for other in others[first]]
            group[np.isin(group, joined)] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _links(docs: DataFrame, relatives: DataFrame, far: Reach, similarity: int) -> DataFrame:
    """Links between documents of the same family."""
    spark = docs.sparkSession
    families = connected_components(relatives)
    families = (families.select(F.col("node").alias("id"), F.col("parent").alias("family"))
                .unionByName(families.select(F.col("parent").alias("id"), F.col("parent").alias("family")).distinct()))
    path = work_path(spark, "family-sets")
    docs.select(F.col("doc_id").alias("id"), "text").join(families, "id").mapInArrow(_sets, "id long, family long, shingles array<long>").write.parquet(path)
    sets = spark.read.parquet(path)
    parts = sets.groupBy("family").agg(F.ceil(F.sum(F.size("shingles").cast("long")) * 8 / PART_BYTES).alias("parts"))
    part = F.pmod(F.xxhash64("id"), "parts")
    others = F.when(F.col("parts") > 1, F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("part"))).otherwise(F.array("part"))
    return (sets.join(parts.filter("parts > 0"), "family").withColumn("part", part).withColumn("other", F.explode(others))
            .groupBy("family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
            .applyInArrow(lambda table: _linked(table.select(["id", "shingles"]), far, similarity), "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Each document's component under links of at least ``similarity`` percent.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable)
    and kept (whether that is the document itself).
    """
    far = reach(similarity)
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(WITHOUT_ID))
    docs = docs.select(own_id.alias("doc_id"), "text")
    texts, count = blocks.in_blocks(docs, BLOCK_BYTES)

    def ask_digests(table: pa.Table):
        digests, least, _ = _least(_block_digests(table)[0], ids_of(table["doc_id"]))
        return blocks.bucket_of(digests, count), [digests, least]

    def ask_keys(table: pa.Table, answers: pa.Table):
        keys, times = np.unique(_indexed(table, answers, far)[2], return_counts=True)
        return blocks.bucket_of(keys, count), [keys, times.astype(np.uint32)]

    firsts = blocks.answered(blocks.ask(texts, ask_digests), ["u8", "i8"], _answer_digests)
    shared = blocks.answered(blocks.ask(texts, ask_keys, firsts), ["u8", "u4"], _answer_keys)
    both = firsts.withColumn("stage", F.lit(1)).unionByName(shared.withColumn("stage", F.lit(2)))
    members = blocks.ask(texts, lambda table, answers: _members(table, answers, count, far), both)
    relatives = members.groupBy("bucket").applyInArrow(lambda table: _relatives(table, far), "node long, parent long")
    parents = connected_components(_links(docs, relatives, far, similarity))

    copies = texts.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(_copies, "doc_id long, n_shingles long, first long")
    return (copies.join(parents, F.col("first") == F.col("node"), "left")
            .select(_known("doc_id").alias("doc_id"), "n_shingles", _known(F.coalesce("parent", "first")).alias("component_id"),
                    (F.col("doc_id") == F.coalesce("parent", "first")).alias("kept")))


def _known(row_id: Column | str) -> Column:
    """A row's doc_id; null if it was made up for a row without one."""
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.when(row_id < WITHOUT_ID, row_id)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
