"""Churn, missed sessions, retention and message rules on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from rollcall import schemas
from rollcall.operators import engagement, envelope
from rollcall.streaming import ingest, monitor
from rollcall.streaming.sinks import read_batches

D = dt.date


def test_enrollment_churn(spark):
    def at(day):
        return dt.datetime(2024, 5, day, 12, tzinfo=dt.timezone.utc)

    rows = [("1", "7", "2024", "1", "c", at(6), 1), ("1", "7", "2024", "1", "u", at(7), 2),
            ("1", "7", "2024", "2", "u", at(8), 3), ("1", "7", "2024", "2", "u", at(8), 3),
            ("1", "7", None, "2", "u", at(14), 9), ("1", "7", None, "2", "d", at(15), 10),
            ("2", None, "2024", "1", "u", at(6), 4), ("2", None, "2024", "1", "c", at(9), 5),
            ("3", "8", "2024", "1", "r", at(6), 6), ("3", "8", "2025", "1", "u", at(12), 2_000_000)]
    log = spark.createDataFrame(rows, "id string, schedule_id string, academic_year string, semester string, "
                                      "op string, cdc_ts timestamp, seq long")
    got = {tuple(r) for r in engagement.enrollment_churn(log).collect()}
    assert got == {("7", D(2024, 5, 5), 1, 1, 0), ("7", D(2024, 5, 12), 0, 1, 1),
                   (None, D(2024, 5, 5), 1, 0, 0), ("8", D(2024, 5, 12), 0, 1, 0)}


def test_missed_session_streaks(spark):
    # Mondays (code 2) from 1 to 29 January 2024: 1, 8, 15, 22 and 29.
    schedule = spark.createDataFrame(
        [(7, D(2024, 1, 1), D(2024, 1, 31), " 2,2,x"), (8, D(2024, 1, 1), D(2024, 1, 31), None)],
        "id long, start_dt date, end_dt date, course_days string")
    enrollment = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 7), (4, 8), (None, 7), (5, 9)],
                                       "student_id long, schedule_id long")
    came = [(1, 7, D(2024, 1, 15)), (1, 7, D(2024, 1, 15)), (1, 7, D(2024, 1, 23)), (None, 7, D(2024, 1, 8))]
    came += [(3, 7, D(2024, 1, day)) for day in (1, 8, 15, 22, 29)]
    attendance = spark.createDataFrame(came, "student_id long, schedule_id long, attend_dt date")
    got = {tuple(r) for r in engagement.missed_session_streaks(schedule, enrollment, attendance).collect()}
    assert got == {(1, 7, 5, 4, 2, D(2024, 1, 1), D(2024, 1, 8)), (2, 7, 5, 5, 5, D(2024, 1, 1), D(2024, 1, 29)),
                   (3, 7, 5, 0, 0, None, None)}


def test_roster_retention_curve(spark):
    enrollment = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 7), (None, 7), (1, 8)],
                                       "student_id long, schedule_id long")
    attendance = spark.createDataFrame(
        [(1, 7, D(2024, 1, 1)), (1, 7, D(2024, 1, 16)), (2, 7, D(2024, 1, 2)), (9, 7, D(2024, 1, 30)), (3, 7, None)],
        "student_id long, schedule_id long, attend_dt date")
    got = sorted(tuple(r) for r in engagement.roster_retention_curve(enrollment, attendance).collect())
    assert got == [(7, 1, 3, 2, 100 * 2 / 3), (7, 2, 3, 1, 100 / 3), (7, 3, 3, 0, 0.0)]


def _change(offset: int, table: str = "schedule", start: int | None = 19000) -> tuple:
    value = {"before": None, "after": {"id": offset, "start_dt": start}, "op": "c", "ts_ms": 5, "source": {"table": table}}
    return ("x.school_data.schedule", 0, offset, b"{}", json.dumps(value).encode(), dt.datetime(2024, 1, 1))


def test_no_valid_message_is_lost_and_large_dates_are_quarantined(spark, tmp_path):
    rows = [_change(1), _change(2, "schedule_old"), _change(3, start=99_999_999_999), _change(4, start=None)]
    for row in rows:  # one file, and so at least one micro-batch, for each message
        spark.createDataFrame([row], schemas.MESSAGE).write.mode("append").parquet(f"{tmp_path}/topic")
    stream = ingest.message_stream(spark, f"{tmp_path}/topic", max_files_per_trigger=1)
    ingest.flatten_stream(spark, stream, f"{tmp_path}/flat", f"{tmp_path}/flat-progress")
    flat = ingest.read_flat_records(spark, f"{tmp_path}/flat").collect()
    assert {(r.topic, r.id) for r in flat} == {("l1_lake_schedule", 1), ("l1_lake_schedule_old", 2), ("l1_lake_schedule", 4)}
    bad = spark.read.schema(ingest.QUARANTINE).parquet(f"{tmp_path}/flat/quarantine").collect()
    assert [(r.topic_offset, r.reason) for r in bad] == [(3, envelope.BAD_TYPE)]


def test_a_bounded_read_stops_when_it_has_its_messages(spark, tmp_path):
    messages = spark.createDataFrame([_change(i) for i in (1, 1, *range(2, 40))], schemas.MESSAGE)
    messages.repartition(20).write.parquet(f"{tmp_path}/topic")
    stream = ingest.message_stream(spark, f"{tmp_path}/topic", max_files_per_trigger=1)
    found = ingest.bounded_flatten(spark, stream, 3, f"{tmp_path}/flat", f"{tmp_path}/progress").collect()
    assert 2 <= len({r.topic_offset for r in found}) == len(found) <= 3
    assert len(list((tmp_path / "progress" / "commits").glob("[0-9]*"))) < 10


def test_late_changes_do_not_depend_on_batches(spark, tmp_path):
    def message(partition, offset, ts):
        value = {"id": 1, "op": "u", "cdc_ts": ts, "source_table": "schedule"}
        return ("l1_lake_schedule", partition, offset, None, json.dumps(value).encode(), dt.datetime(2024, 1, 1))

    rows = [message(1, 0, 20), message(0, 5, 10), message(0, 2, 30), message(0, 5, 10), message(0, 9, 30)]
    for row in rows:
        spark.createDataFrame([row], schemas.MESSAGE).write.mode("append").parquet(f"{tmp_path}/topic")
    stream = ingest.message_stream(spark, f"{tmp_path}/topic", max_files_per_trigger=1)
    monitor.write_once(stream, monitor.arrivals, f"{tmp_path}/arrivals", f"{tmp_path}/progress")
    found = monitor.late_changes(read_batches(spark, f"{tmp_path}/arrivals", monitor.ARRIVALS)).collect()
    assert {(r.topic_partition, r.topic_offset, r.max_seen_cdc_ts, r.kind) for r in found} == {
        (0, 5, 30, "late"), (0, 9, 30, "tie"), (1, 0, 30, "late")}
