"""Properties of version resolution and snapshot capture on generated changelogs."""

from __future__ import annotations

import datetime as dt
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators.snapshot import snapshot_diff
from rollcall.operators.versions import current_state, latest_per_key, states_by_day
from tests.compare import rows_of

ENTITY = schemas.SCHEDULE_ENTITY
SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

versions = st.lists(
    st.tuples(st.integers(1, 4),                     # id
              st.sampled_from(["r", "c", "u", "d"]),  # op
              st.integers(0, 5),                     # change day (ties are common)
              st.sampled_from(["2,4", "3", None])),  # a row column
    min_size=1, max_size=25)


def as_changelog(spark, rows, copies=()):
    data = [(str(i), "1", "1", None, None, days, op,
             dt.datetime(2025, 1, 1) + dt.timedelta(days=day), "schedule", seq)
            for seq, (i, op, day, days) in enumerate(rows)]
    data += [data[k % len(data)] for k in copies]
    return spark.createDataFrame(data, ENTITY.changelog_schema)


@SETTINGS
@given(rows=versions, seed=st.integers(0, 1000), copies=st.lists(st.integers(0, 50), max_size=5))
def test_newest_version_ignores_order_and_copies(spark, rows, seed, copies):
    log = as_changelog(spark, rows)
    shuffled = list(as_changelog(spark, rows, copies).collect())
    random.Random(seed).shuffle(shuffled)
    other = spark.createDataFrame(shuffled, ENTITY.changelog_schema).repartition(3)
    assert rows_of(latest_per_key(log)) == rows_of(latest_per_key(other))
    expected = {}
    for seq, (i, op, day, days) in enumerate(rows):
        if str(i) not in expected or (day, seq) > expected[str(i)][:2]:
            expected[str(i)] = (day, seq, op)
    live = {r.id: r.seq for r in current_state(other).collect()}
    assert live == {i: seq for i, (_, seq, op) in expected.items() if op != "d"}


@SETTINGS
@given(rows=versions)
def test_state_by_day_equals_state_as_of_each_cutoff(spark, rows):
    log = as_changelog(spark, rows)
    first, last = dt.date(2025, 1, 1), dt.date(2025, 1, 6)
    by_day = states_by_day(log, first, last)
    for offset in range(6):
        day = first + dt.timedelta(days=offset)
        cutoff = dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)
        want = rows_of(current_state(log.where(F.col("cdc_ts") < F.lit(cutoff))))
        got = rows_of(by_day.where(F.col("day") == F.lit(day)).drop("day"))
        assert got == want


snapshots = st.dictionaries(st.integers(1, 8), st.tuples(st.integers(0, 3),
                                                          st.sampled_from(["2,4", "", None])),
                            max_size=8)


@SETTINGS
@given(old=snapshots, new=snapshots)
def test_applying_the_diff_to_the_old_snapshot_gives_the_new_one(spark, old, new):
    schema = "id long, course_id long, course_days string"
    old_df = spark.createDataFrame([(k, *v) for k, v in old.items()], schema)
    new_df = spark.createDataFrame([(k, *v) for k, v in new.items()], schema)
    state = dict(old)
    for r in snapshot_diff(old_df, new_df, "id").collect():
        if r.op == "d":
            state.pop(r.id)
        else:
            after = json.loads(r.after_json)
            state[r.id] = (after["course_id"], after["course_days"])
        assert r.op == ("c" if r.id not in old else "d" if r.id not in new else "u")
    assert state == new
