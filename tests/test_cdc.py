"""Batch change-message jobs against plain-Python restatements of their rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollcall import schemas
from rollcall.plans import cdc
from tests import brute


def messages(data_dir: str, name: str = "cdc_messages") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.001" else odd_dir


def test_table_filter(spark, data_dir):
    got = Counter((r.topic, r.partition, r.offset) for r in cdc.run_cdc_table_filter(spark, data_dir).collect())
    want = Counter((m["topic"], m["partition"], m["offset"]) for m in messages(data_dir)
                   if brute.topic_table(m["topic"]) in brute.LISTED)
    assert got == want


def test_topic_route(spark, data_dir):
    got = Counter(tuple(r) for r in cdc.run_cdc_topic_route(spark, data_dir).collect())
    want = Counter()
    for m in messages(data_dir):
        t = m["topic"]
        hit = __import__("re").match(r"^(.*)\.school_data\.(.*)$", t)
        want[(t, m["partition"], m["offset"], hit.group(2) if hit else t)] += 1
    assert got == want


def test_quarantine_reasons(spark, data_dir):
    got = {(r.topic, r.topic_partition, r.topic_offset): r.reason
           for r in cdc.run_cdc_quarantine(spark, data_dir).collect()}
    want = {}
    for m in distinct(messages(data_dir)):
        status, reason, _, _ = brute.classify(m["topic"], m["key"], m["value"])
        if status == "quarantined":
            want[(m["topic"], m["partition"], m["offset"])] = reason
    assert got == want and want
    if data_dir.rstrip("/").endswith("odd"):
        assert set(want.values()) == {"not_utf8", "bad_json", "missing_field", "bad_type"}


def test_flatten_enrollment(spark, data_dir):
    got = Counter(tuple(r) for r in cdc.run_cdc_flatten(spark, data_dir).collect())
    entity = schemas.ENROLLMENT_ENTITY
    want = Counter()
    for m in distinct(messages(data_dir)):
        status, _, merged, image = brute.classify(m["topic"], m["key"], m["value"])
        if status == "valid" and merged["source"]["table"] == "enrollment":
            want[tuple(image.get(c) for c in entity.columns)
                 + (merged["op"], merged["ts_ms"], "enrollment", m["partition"], m["offset"])] += 1
    assert got == want and want


def test_typed_projection(spark, data_dir):
    got = Counter(tuple(r) for r in cdc.run_cdc_typed_projection(spark, data_dir).collect())
    entity = schemas.ENROLLMENT_ENTITY
    want = Counter()
    epoch = dt.date(1970, 1, 1)
    for m in messages(data_dir, "lake_messages"):
        if m["topic"] != "l1_lake_enrollment":
            continue
        rec = brute.decode_flat(m["value"], entity)
        if rec is None:
            continue
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=rec["cdc_ts"])
        enroll_dt = None if rec.get("enroll_dt") is None else epoch + dt.timedelta(days=rec["enroll_dt"])
        ids = [None if rec.get(c) is None else str(rec[c]) for c in ("id", "student_id", "schedule_id")]
        want[(*ids, rec.get("academic_year"), rec.get("semester"), enroll_dt, rec["op"], ts,
              rec["source_table"], m["offset"])] += 1
    assert got == want and want


def test_flat_message_decode(spark, data_dir):
    rows = cdc.run_flat_message_decode(spark, data_dir).collect()
    entity = schemas.ATTENDANCE_ENTITY
    want = Counter()
    for m in messages(data_dir, "lake_messages"):
        if m["topic"] != "l1_lake_course_attendance":
            continue
        rec = brute.decode_flat(m["value"], entity, strict=False)
        if rec is None:
            want[(m["offset"], False)] += 1
        else:
            want[(m["offset"], True, *[rec.get(c) for c in entity.columns],
                  rec.get("op"), rec.get("cdc_ts"), rec.get("source_table"))] += 1
    got = Counter((r.topic_offset, False) if not r.parsed else
                  (r.topic_offset, True, r.id, r.student_id, r.schedule_id, r.attend_dt, r.op,
                   r.cdc_ts, r.source_table) for r in rows)
    assert got == want
    assert all((r.raw is None) == r.parsed for r in rows)


def test_rekey_serialize_round_trips(spark, data_dir):
    got = Counter((r.topic, bytes(r.key), json.dumps(json.loads(bytes(r.value)), sort_keys=True))
                  for r in cdc.run_cdc_rekey_serialize(spark, data_dir).collect())
    want = Counter()
    for m in messages(data_dir, "lake_messages"):
        obj = brute._obj(m["value"])
        if obj is None or obj.get("source_table") is None:
            continue
        want[("l1_lake_" + obj["source_table"], obj["source_table"].encode(),
              json.dumps(obj, sort_keys=True))] += 1
    assert got == want


def test_key_value_merge(spark, data_dir):
    got = {(r.topic, r.partition, r.offset): (tuple(r.field_names), json.loads(r.merged))
           for r in cdc.run_message_key_value_merge(spark, data_dir).collect()}
    want = {}
    for m in messages(data_dir):
        k, v = brute._obj(m["key"]), brute._obj(m["value"])
        if k is None or v is None:
            continue
        merged = {**k, **v}
        want[(m["topic"], m["partition"], m["offset"])] = (tuple(sorted(merged)), merged)
    assert got == want


def test_envelope_encode_inverts_flatten(spark, data_dir):
    rows = cdc.run_cdc_envelope_encode(spark, data_dir).collect()
    log = {r["seq"]: r for r in pq.read_table(f"{data_dir}/schedule_changelog.parquet").to_pylist()}
    entity = schemas.SCHEDULE_ENTITY
    epoch = dt.date(1970, 1, 1)
    assert len(rows) == pq.read_metadata(f"{data_dir}/schedule_changelog.parquet").num_rows
    for r in rows:
        status, _, merged, image = brute.classify("x.school_data.schedule", bytes(r.key), bytes(r.value))
        assert status == "valid"
        src = log[r.seq]
        assert merged["op"] == src["op"]
        assert merged["ts_ms"] == int(src["cdc_ts"].timestamp() * 1000)
        for name, kind in entity.fields:
            want = src[name]
            if want is not None and kind == schemas.DATE:
                want = (want - epoch).days
            elif want is not None and kind == schemas.INT:
                want = int(want)
            assert image.get(name) == want, (name, r.seq)
