"""Streaming jobs against batch results and plain-Python restatements."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rollcall import schemas
from rollcall.operators.envelope import lake_changelog
from rollcall.operators.versions import current_state
from rollcall.plans import refresh
from rollcall.sources.tables import read_table
from rollcall.streaming import ingest, monitor, state
from rollcall.streaming import refresh as stream_refresh
from tests import brute
from tests.compare import assert_same, rows_of


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.001" else odd_dir


def distinct_messages(data_dir: str, name: str) -> list[dict]:
    seen = {}
    for m in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist():
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return list(seen.values())


def expected_flat(data_dir: str) -> Counter:
    out = Counter()
    for m in distinct_messages(data_dir, "cdc_messages"):
        status, _, merged, image = brute.classify(m["topic"], m["key"], m["value"])
        if status == "valid":
            rec = brute.flat_record(merged, image)
            out[(merged["source"]["table"], m["partition"], m["offset"], image.get("id"),
                 merged["op"], merged["ts_ms"], json.dumps(rec, sort_keys=True))] += 1
    return out


def flat_rows(df) -> Counter:
    return Counter((r.destination, r.topic_partition, r.topic_offset, r.id, r.op, r.cdc_ts,
                    json.dumps(json.loads(r.record), sort_keys=True)) for r in df.collect())


def test_flatten_stream_matches_rules(spark, data_dir):
    assert flat_rows(ingest.run_cdc_flatten_stream(spark, data_dir)) == expected_flat(data_dir)


def test_keyed_sink_one_topic_per_table(spark, data_dir):
    got = Counter((r.topic, bytes(r.key), r.id, r.op, r.cdc_ts)
                  for r in ingest.run_keyed_stream_sink(spark, data_dir).collect())
    want = Counter(("l1_lake_" + k[0], k[0].encode(), k[3], k[4], k[5])
                   for k in expected_flat(data_dir).elements())
    assert got == want


def test_bounded_read_takes_at_most_n(spark, data_dir):
    rows = flat_rows(ingest.run_bounded_stream_read(spark, data_dir, n=5))
    assert sum(rows.values()) <= 5
    assert not rows - expected_flat(data_dir)


def expected_schedule_log(data_dir: str, source: str) -> Counter:
    epoch = dt.date(1970, 1, 1)
    entity = schemas.SCHEDULE_ENTITY
    out = Counter()

    def row(rec: dict, op, ts, table, seq):
        vals = []
        for name, kind in entity.fields:
            v = rec.get(name)
            if v is not None and kind == schemas.INT:
                v = str(v)
            elif v is not None and kind == schemas.DATE:
                v = epoch + dt.timedelta(days=v)
            vals.append(v)
        return (*vals, op, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts), table, seq)

    if source == "lake":
        for m in pq.read_table(f"{data_dir}/lake_messages.parquet").to_pylist():
            rec = brute.decode_flat(m["value"], entity) if m["topic"] == "l1_lake_schedule" else None
            if rec is not None:
                out[row(rec, rec["op"], rec["cdc_ts"], rec["source_table"], m["offset"])] += 1
    else:
        for m in distinct_messages(data_dir, "cdc_messages"):
            status, _, merged, image = brute.classify(m["topic"], m["key"], m["value"])
            if status == "valid" and merged["source"]["table"] == "schedule":
                out[row(image, merged["op"], merged["ts_ms"], "schedule", m["offset"])] += 1
    return out


def test_lake_ingest(spark, data_dir):
    assert_same(rows_of(ingest.run_cdc_lake_ingest(spark, data_dir)),
                expected_schedule_log(data_dir, "lake"))


def test_raw_to_changelog(spark, data_dir):
    assert_same(rows_of(ingest.run_cdc_raw_to_changelog(spark, data_dir)),
                expected_schedule_log(data_dir, "raw"))


def test_stream_current_state_equals_batch(spark, data_dir):
    entity = schemas.SCHEDULE_ENTITY
    batch = current_state(lake_changelog(read_table(spark, data_dir, "lake_messages"), entity))
    assert_same(rows_of(state.run_stream_current_state(spark, data_dir)),
                rows_of(batch.select(*entity.columns, "cdc_ts", "seq")))


def test_stream_daily_headcount_equals_batch(spark, data_dir):
    from pyspark.sql import functions as F
    live = current_state(read_table(spark, data_dir, "attendance_changelog"))
    batch = (live.where(F.col("schedule_id").isNotNull() & F.col("attend_dt").isNotNull()
                        & F.col("student_id").isNotNull())
             .groupBy("schedule_id", "attend_dt")
             .agg(F.count_distinct("student_id").alias("student_attending")))
    assert_same(rows_of(state.run_stream_daily_headcount(spark, data_dir)), rows_of(batch))


def parsed_lake(data_dir: str) -> list[tuple[dict, dict]]:
    out = []
    for m in distinct_messages(data_dir, "lake_messages"):
        table = m["topic"][len("l1_lake_"):]
        if table in schemas.ENTITIES:
            rec = brute.decode_flat(m["value"], schemas.ENTITIES[table])
            if rec is not None:
                out.append((m, rec))
    return out


def test_stream_change_counts(spark, data_dir):
    want = Counter()
    for _, rec in parsed_lake(data_dir):
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=rec["cdc_ts"])
        want[(rec["source_table"], rec["op"], ts.replace(minute=0, second=0, microsecond=0))] += 1
    got = {(r.source_table, r.op, r.hour_start): r.changes
           for r in monitor.run_stream_change_counts(spark, data_dir).collect()}
    assert got == dict(want)


def test_stream_quarantine_rate(spark, data_dir):
    want = defaultdict(Counter)
    for m in distinct_messages(data_dir, "cdc_messages"):
        status, _, _, _ = brute.classify(m["topic"], m["key"], m["value"])
        day = m["timestamp"].astimezone(dt.timezone.utc).date()
        want[(m["topic"], day)][status] += 1
    got = {(r.topic, r.day): (r.valid, r.quarantined, r.tombstones, r.filtered, r.total)
           for r in monitor.run_stream_quarantine_rate(spark, data_dir).collect()}
    assert got == {k: (c["valid"], c["quarantined"], c["tombstone"], c["filtered"], sum(c.values()))
                   for k, c in want.items()}


def test_stream_late_change_audit(spark, data_dir):
    by_row = defaultdict(list)
    for m, rec in parsed_lake(data_dir):
        by_row[(rec["source_table"], rec["id"])].append((m["partition"], m["offset"], rec["cdc_ts"]))
    want = set()
    for (table, rid), msgs in by_row.items():
        max_seen = None
        for part, offset, ts in sorted(msgs):
            if max_seen is not None and ts <= max_seen:
                want.add((table, rid, part, offset, ts, max_seen, "late" if ts < max_seen else "tie"))
            max_seen = ts if max_seen is None else max(max_seen, ts)
    got = {tuple(r) for r in monitor.run_stream_late_change_audit(spark, data_dir).collect()}
    assert got == want


def test_stream_dedup(spark, data_dir):
    got = rows_of(monitor.run_stream_dedup_redelivered(spark, data_dir))
    assert sum(got.values()) == len(distinct_messages(data_dir, "cdc_messages"))
    assert max(got.values()) == 1


def test_stream_report_refresh_equals_batch_refresh(spark, data_dir):
    got = rows_of(stream_refresh.run_stream_report_refresh(spark, data_dir))
    batch = refresh.run_report_refresh(spark, data_dir).select(*schemas.REPORT_KEY, "attendance_pct")
    assert_same(got, rows_of(batch))


def scrambled_folder(spark, df, parts: int = 4) -> str:
    """Land rows as several files so one record's versions arrive in different batches."""
    from pyspark.sql import functions as F
    from rollcall.session import work_path
    path = work_path(spark, "scrambled")
    for part in range(parts):
        (df.where(F.pmod(F.xxhash64("seq"), F.lit(parts)) == part).coalesce(1)
         .write.mode("append").parquet(path))
    return path


def test_state_jobs_across_scrambled_micro_batches(spark, odd_dir):
    from pyspark.sql import functions as F
    from rollcall.session import work_path
    from rollcall.sources.messages import file_stream

    entity = schemas.ATTENDANCE_ENTITY
    log = read_table(spark, odd_dir, entity.changelog_name)
    landing = scrambled_folder(spark, log)

    root = work_path(spark, "scrambled_headcount")
    live = current_state(log)
    batch = (live.where(F.col("schedule_id").isNotNull() & F.col("attend_dt").isNotNull()
                        & F.col("student_id").isNotNull())
             .groupBy("schedule_id", "attend_dt")
             .agg(F.count_distinct("student_id").alias("student_attending")))
    table = state.CurrentStateTable(spark, f"{root}/current", entity.changelog_schema)
    state.maintain_current_state(
        spark, file_stream(spark, landing, entity.changelog_schema, max_files_per_trigger=1),
        table, f"{root}/current_checkpoint")
    assert_same(rows_of(table.read_live()), rows_of(live))
    assert_same(rows_of(state.live_headcount(table)), rows_of(batch))


def test_incremental_stream_refresh_across_micro_batches(spark, odd_dir):
    import os

    from rollcall.functions.calendar import utc_datetime
    from rollcall.plans.refresh import seeded_table
    from rollcall.plans.report import report_from_changelogs
    from rollcall.session import work_path
    from rollcall.sources.messages import file_stream

    entity = schemas.ATTENDANCE_ENTITY
    landing = scrambled_folder(spark, read_table(spark, odd_dir, entity.changelog_name))
    table = seeded_table(spark, odd_dir, "stream_refresh_batches")
    others = {e.source_table: read_table(spark, odd_dir, e.changelog_name)
              for e in schemas.ENTITIES.values() if e is not entity}
    stream_refresh.refresh_per_batch(
        spark, file_stream(spark, landing, entity.changelog_schema, max_files_per_trigger=1),
        others, table, work_path(spark, "stream_refresh_work"))

    # Expected: a full report after each file, in the order the stream takes them.
    files = sorted((f for f in os.listdir(landing) if f.endswith(".parquet")),
                   key=lambda f: (os.path.getmtime(os.path.join(landing, f)), f))
    expected = seeded_table(spark, odd_dir, "stream_refresh_expected")
    start = utc_datetime("2025-07-01 00:00:00")
    for k in range(len(files)):
        seen = spark.read.schema(entity.changelog_schema).parquet(
            *[os.path.join(landing, f) for f in files[:k + 1]])
        logs = dict(others, **{entity.source_table: seen})
        expected.append(report_from_changelogs(logs), start + dt.timedelta(seconds=k))
    cols = [*schemas.REPORT_KEY, "attendance_pct"]
    assert_same(rows_of(table.read_latest().select(*cols)),
                rows_of(expected.read_latest().select(*cols)))


def test_current_state_compaction_keeps_delete_markers(spark, odd_dir):
    from rollcall.session import work_path
    from rollcall.sources.messages import file_stream

    entity = schemas.SCHEDULE_ENTITY
    root = work_path(spark, "compact_state")
    table = state.CurrentStateTable(spark, f"{root}/table", entity.changelog_schema)
    log = file_stream(spark, f"{odd_dir}/{entity.changelog_name}.parquet", entity.changelog_schema)
    state.maintain_current_state(spark, log, table, f"{root}/checkpoint")
    compacted = table.compact(f"{root}/compacted")
    assert_same(rows_of(compacted.read_versions()), rows_of(table.read_versions()))
    assert compacted.read_versions().where("op = 'd'").count() > 0
    assert_same(rows_of(compacted.read_live()),
                rows_of(current_state(read_table(spark, odd_dir, entity.changelog_name))))
