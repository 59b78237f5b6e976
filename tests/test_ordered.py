"""Chunked per-key ordering helpers agree with plain per-key windows, hot keys included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall.operators.ordered import max_before, next_value
from tests.compare import rows_of


def sample(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(3000):
        # One key holds most rows; change times repeat so ties occur.
        key = "hot" if rng.random() < 0.7 else f"k{rng.randrange(40)}"
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(2000))
        # Sequence numbers far apart, so one key's arrivals span many chunks.
        rows.append((key, ts, seq * 10_000, rng.choice([None, rng.randrange(100)])))
    return spark.createDataFrame(rows, "id string, cdc_ts timestamp, seq long, v int")


def test_next_value_matches_lead(spark):
    df = sample(spark)
    w = Window.partitionBy("id").orderBy("cdc_ts", "seq")
    plain = df.withColumn("nxt", F.lead("cdc_ts").over(w))
    assert rows_of(next_value(df, ["id"], ["cdc_ts", "seq"], "cdc_ts", "nxt")) == rows_of(plain)


def test_max_before_matches_running_max(spark):
    df = sample(spark)
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("m", F.max("cdc_ts").over(w))
    assert rows_of(max_before(df, ["id"], ["seq"], "cdc_ts", "m")) == rows_of(plain)
    plain_v = df.withColumn("m", F.max("v").over(w))
    assert rows_of(max_before(df, ["id"], ["seq"], "v", "m")) == rows_of(plain_v)


def test_null_keys_are_kept_and_matched(spark):
    rows = [(None, 1, dt.datetime(2024, 1, d)) for d in range(1, 6)] + \
           [("a", None, dt.datetime(2024, 1, d)) for d in range(1, 4)]
    df = spark.createDataFrame(rows, "k1 string, k2 int, t timestamp")
    w = Window.partitionBy("k1", "k2").orderBy("t")
    plain = df.withColumn("n", F.lead("t").over(w))
    assert rows_of(next_value(df, ["k1", "k2"], ["t"], "t", "n")) == rows_of(plain)
