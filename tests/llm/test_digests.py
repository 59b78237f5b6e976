"""Exact duplicates, the Merkle manifest and whitening against plain-Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import exact_dedup, manifest, whitening

SCHEMA = "doc_id long, source string, text string, key string, bucket long, members string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def texts() -> list[tuple]:
    """Many copies of one text, pairs, near-equal texts, empty and null ones, and repeated and null ids."""
    rows = [(i, "a", "the same text again") for i in range(300)] + [(1000 + i, "b", f"text {i // 2}") for i in range(400)]
    rows += [(2000, None, None), (2001, "c", ""), (2002, "c", " "), (2003, "ü", "Text 1"), (2004, "é", "x" * 200_000), (2005, "é", "x" * 200_000)]
    rows += [(2006, "c", "twice"), (2006, "c", "twice"), (None, "c", "twice"), (None, "d", "no id")]
    return [(*row, "k", 1, "m") for row in rows]


@pytest.mark.parametrize("bucket_bytes", [600, exact_dedup.BUCKET_BYTES])
def test_exact_duplicates(spark, bucket_bytes):
    docs = spark.createDataFrame(texts(), SCHEMA).repartition(4)
    groups = defaultdict(list)
    for row in texts():
        groups[row[2] or ""].append(row[0])
    want = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), sha(text))
                  for text, ids in groups.items() for i in ids)
    found = exact_dedup.exact_duplicates(docs, bucket_bytes).collect()
    assert sorted((str(row.doc_id), str(row.keep_id), row.group_size, row.text_sha256) for row in found) == want
    stays = [(row.text_sha256, row.doc_id) for row in found if row.kept]
    assert len(stays) == len(groups) and all(row.doc_id == row.keep_id for row in found if row.kept)
    assert {digest for digest, _ in stays} == {sha(text) for text in groups}


def test_full_buckets_are_split_until_they_fit(spark, tmp_path):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"), F.lit(10).cast("long").alias("bytes"))
    slots, depth = exact_dedup.build_directory(keys, 400, f"file:{tmp_path}")
    assert slots.count() == slots.select("slot").distinct().count() == 1 << depth
    sizes = keys.join(slots, exact_dedup._slot("key", depth) == slots["slot"]).groupBy("bucket").agg(F.sum("bytes").alias("bytes"))
    largest, total = sizes.agg(F.max("bytes"), F.sum("bytes")).first()
    assert largest <= 400 and total == 50_000


def grown(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_manifest_proves_every_row(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, sha(str(i))) for i in range(900)] + [(5, "s2", sha("again")), (5000, "alone", sha("x"))]
    rows += [(10_000 + i, "s1", sha("hot", str(i))) for i in range(17 * 16)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, digest string")
    by_source = defaultdict(list)
    for doc_id, source, digest in rows:
        by_source[source].append((doc_id, digest))
    order = sorted(by_source, key=lambda source: (source is not None, source or ""))
    trees = {source: grown([digest for _, digest in sorted(by_source[source])]) for source in order}
    top = grown([trees[source][-1][0] for source in order])
    found = manifest.prove(leaves).withColumn("folded", manifest.folded(F.col("digest"), F.col("path"))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.subroot == trees[row.source][-1][0] and row.root == row.folded == top[-1][0]
        place, siblings = sorted(by_source[row.source]).index((row.doc_id, row.digest)), []
        for levels, at in ((trees[row.source], place), (top, order.index(row.source))):
            for level in levels[:-1]:
                run = at // 16 * 16
                siblings.append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
                at //= 16
        assert [tuple(side) for side in row.path] == siblings


def test_manifest_of_nothing_and_of_one_row(spark):
    schema = "doc_id long, source string, digest string"
    assert manifest.prove(spark.createDataFrame([], schema)).collect() == []
    [only] = manifest.prove(spark.createDataFrame([(None, None, sha("a"))], schema)).collect()
    assert (only.subroot, only.root, only.path) == (sha("a"), sha("a"), [])


def test_leaf_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([("a", "bé"), ("ab", "é"), (None, "-"), ("-", None), ("", None)], "x string, y string")
    digests = [row[0] for row in rows.select(manifest.leaf_digest(F.col("x"), F.col("y"))).collect()]
    assert digests == [sha("1:a3:bé"), sha("2:ab2:é"), sha("-1:-"), sha("1:--"), sha("0:-")]


def test_scatter_equals_a_plain_product():
    random = np.random.default_rng(3)
    for values in (random.integers(-90, 40, (201, 7)), random.integers(-2**42, 2**42, (5, 3)), np.zeros((3, 2), np.int64), np.zeros((0, 2), np.int64)):
        plain = values.astype(object)
        assert (whitening.scatter(values) == plain.T @ plain).all()


def test_whitening(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(500, 6)) @ random.normal(size=(6, 6))
    flat = np.column_stack([vectors[:50, 0], np.ones(50)])
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(1000 + i, vector.tolist()) for i, vector in enumerate(flat)]
    rows += [(-1, None), (-1, [1.0, None]), (-1, [float("nan")] * 6), (-1, [float("inf")] * 2), (-1, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("component", F.lit("x")).repartition(5)
    found = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    own = found[found.vec_id < 1000]
    grid = np.floor(64 * vectors).astype(int)
    white = own.whitened.to_numpy().reshape(-1, 6)
    assert np.abs(white.T @ white / 500 - np.eye(6)).max() < 1e-9 and own.identity_error.max() < 1e-9
    assert (own.deviation.to_numpy().reshape(-1, 6)[:, 0] == ((500 * grid - grid.sum(0)) ** 2).sum(1)).all()
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    projected = (grid - grid.mean(0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert np.allclose(np.abs(white), np.abs(projected)) and np.allclose(own.explained[:6], values[::-1] / values.sum())
    other = found[found.vec_id >= 1000]
    assert len(other) == 100 and other[other.component == 2].whitened.isna().all() and other[other.component == 1].whitened.notna().all()
    assert len(found) == 500 * 6 + 100
    assert whitening.whiten(table.limit(0)).collect() == []
