"""Redelivered messages by ranges of offsets, against a plain set of every message, on made-up topics."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rollcall.session import work_path
from rollcall.streaming import seen

MESSAGES = "topic string, partition int, offset long, value string"


def test_copies_are_found_many_batches_later(spark, monkeypatch):
    monkeypatch.setattr(seen, "BLOCK", 64)
    rng = random.Random(4)
    topic = [(name, part, offset, f"{name}{part}{offset}") for name, part, many in (("a", 0, 900), ("a", 1, 40), ("b", 0, 300))
             for offset in range(many) if (name, offset) not in {("a", 500), ("b", 7), ("b", 8)}]
    state = seen.SeenOffsets(spark, work_path(spark, "seen"))
    delivered = []
    for batch_id in range(8):
        new = [row for i, row in enumerate(topic) if i % 8 == batch_id]
        copies = rng.sample(delivered, 60) if delivered else []
        batch = new + copies + rng.sample(new, 20) + copies[:5]
        rng.shuffle(batch)
        rows = spark.createDataFrame(batch, MESSAGES)
        first = sorted(tuple(row) for row in state.read(rows, batch_id).collect())
        assert first == sorted(new)
        # A batch that runs again after a failure finds the same.
        assert sorted(tuple(row) for row in state.read(rows, batch_id).collect()) == first
        delivered += new
    ranges = {tuple(row) for row in state.before().collect()}
    assert ranges == {("a", 0, 0, 499), ("a", 0, 501, 899), ("a", 1, 0, 39), ("b", 0, 0, 6), ("b", 0, 9, 299)}


def test_state_grows_with_gaps_not_with_messages(spark):
    state = seen.SeenOffsets(spark, work_path(spark, "seen-long"))
    for batch_id in range(3):
        rows = spark.range(batch_id * 200_000, (batch_id + 1) * 200_000).select(
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("v").alias("value"))
        assert state.read(rows, batch_id).count() == 200_000
        assert [tuple(row) for row in state.before().collect()] == [("t", 0, 0, (batch_id + 1) * 200_000 - 1)]
