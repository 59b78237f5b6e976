"""Hand-built cases for the behaviour rules of the mart, the report and change capture.

Every input here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import sunday_week, timestamp_from_epoch_millis
from rollcall.operators import envelope
from rollcall.operators.report_table import ReportTable
from rollcall.operators.versions import current_state
from rollcall.plans import report
from rollcall.session import work_path

D = dt.date


def frames(spark, course=(), schedule=(), enrollment=(), attendance=()):
    return (spark.createDataFrame(list(course), schemas.COURSE),
            spark.createDataFrame(list(schedule), schemas.COURSE_SCHEDULE),
            spark.createDataFrame(list(enrollment), schemas.ENROLLMENT),
            spark.createDataFrame(list(attendance), schemas.COURSE_ATTENDANCE))


def _order(row):
    return tuple((x is None, x) for x in row)


def report_rows(spark, **kw):
    return sorted((tuple(r) for r in report.attendance_report(*frames(spark, **kw)).collect()),
                  key=_order)


def test_sunday_week_numbers(spark):
    days = [D(2019, 9, 8), D(2019, 12, 31), D(2020, 1, 4), D(2020, 1, 5), D(2023, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(sunday_week("d")).collect()] == [36, 52, 0, 1, 53]


COURSE = [(1, "Algebra")]
TERM = (1, 1, 7, D(2019, 9, 1), D(2019, 12, 20), "2,4,6")


def test_roster_nobody_attended_gives_null_week_and_zero(spark):
    kw = dict(course=COURSE, schedule=[TERM], enrollment=[(1, 10, 1, "2019/2020", 1, None)])
    assert report_rows(spark, **kw) == [("2019/2020_S1", None, "Algebra", 0.0)]


def message(spark, rows):
    data = [(t, 0, i, None if k is None else k.encode() if isinstance(k, str) else k,
             None if v is None else v.encode() if isinstance(v, str) else v,
             dt.datetime(2025, 4, 12)) for i, (t, k, v) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.MESSAGE)


def envelope_json(op, before, after, table="schedule", ts=1744481523700):
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": ts,
                       "source": {"schema": "school_data", "table": table}})


ROW = {"id": 61, "course_id": 17, "lecturer_id": 9, "start_dt": 19610, "end_dt": 19733,
       "course_days": "3,6,7"}


def test_delete_uses_before_and_tombstone_is_skipped(spark):
    topic = "srv.school_data.schedule"
    msgs = message(spark, [(topic, '{"id":61}', envelope_json("d", ROW, None)),
                           (topic, '{"id":61}', None)])
    classified = envelope.classify_envelopes(msgs)
    flat = envelope.flatten(classified).collect()
    assert [(r.id, r.op, r.start_dt) for r in flat] == [(61, "d", 19610)]
    assert sorted(r.status for r in classified.collect()) == ["tombstone", "valid"]


def test_four_kinds_of_broken_messages_are_quarantined(spark):
    topic = "srv.school_data.schedule"
    bad_type = dict(ROW, lecturer_id="n/a")
    no_op = json.loads(envelope_json("c", None, ROW))
    del no_op["op"]
    # Deliberately corrupted messages, made up for this test.
    msgs = message(spark, [(topic, '{"id":61}', envelope_json("c", None, ROW)[:40]),
                           (topic, '{"id":61}', b"\xff\xfe" + envelope_json("c", None, ROW).encode()),
                           (topic, '{"id":61}', envelope_json("c", None, bad_type)),
                           (topic, '{"id":61}', json.dumps(no_op)),
                           (topic, '{"id":61}', envelope_json("c", None, ROW))])
    classified = envelope.classify_envelopes(msgs)
    reasons = sorted(r.reason for r in envelope.quarantined(classified).collect())
    assert reasons == ["bad_json", "bad_type", "missing_field", "not_utf8"]
    assert envelope.flatten(classified).count() == 1


def test_change_time_is_read_as_milliseconds(spark):
    df = spark.createDataFrame([(1744481523700,)], "ms long")
    got = df.select(timestamp_from_epoch_millis("ms").alias("t"),
                    F.date_format(timestamp_from_epoch_millis("ms"), "yyyy-MM-dd HH:mm:ss.SSS")
                    .alias("text")).first()
    assert got.text == "2025-04-12 18:12:03.700"


def test_unlisted_tables_and_schemas_are_dropped(spark):
    rows = [(f"srv.school_data.{t}", '{"id":1}', envelope_json("c", None, {"id": 1}, table=t))
            for t in ("course", "schedule", "enrollment", "course_attendance", "room_booking")]
    rows.append(("srv.staging.course", '{"id":1}', envelope_json("c", None, {"id": 1}, "course")))
    flat = envelope.flatten(envelope.classify_envelopes(message(spark, rows))).collect()
    assert sorted(r.destination for r in flat) == ["course", "course_attendance", "enrollment",
                                                   "schedule"]


def changelog(spark, rows):
    entity = schemas.SCHEDULE_ENTITY
    full = [(i, "1", "1", None, None, "2", op, dt.datetime(2025, 1, day), "schedule", seq)
            for i, op, day, seq in rows]
    return spark.createDataFrame(full, entity.changelog_schema)


def test_versions_resolve_before_deletes_and_ties_go_to_arrival(spark):
    log = changelog(spark, [("1", "c", 1, 1), ("1", "u", 2, 2), ("1", "d", 3, 3),
                            ("1", "u", 2, 4),   # late update, older change time
                            ("2", "c", 5, 5), ("2", "u", 5, 6), ("2", "u", 5, 6)])
    live = current_state(log).collect()
    assert [(r.id, r.op, r.seq) for r in live] == [("2", "u", 6)]


def test_deleted_attendance_does_not_count_in_the_report(spark):
    course, schedule, enrollment, attendance = frames(
        spark, course=COURSE, schedule=[TERM], enrollment=[(1, 10, 1, "2019/2020", 1, None)],
        attendance=[(1, 10, 1, D(2019, 9, 2))])
    gone = attendance.where(F.lit(False))
    assert [r[3] for r in report.attendance_report(course, schedule, enrollment, gone).collect()] == [0.0]


def test_rerun_replaces_keys_it_produces_and_keeps_the_rest(spark):
    table = ReportTable(spark, work_path(spark, "rules_report")).create_if_absent()
    first = spark.createDataFrame([("2019/2020_S1", 1, "Algebra", 50.0),
                                   ("2019/2020_S1", None, "Algebra", 0.0)],
                                  "semester_id string, week_id int, course_name string, attendance_pct double")
    second = spark.createDataFrame([("2019/2020_S1", 1, "Algebra", 75.0)], first.schema)
    table.append(first, "2025-06-01 00:00:00")
    table.append(second, "2025-06-02 00:00:00")
    got = sorted((r.week_id is None, r.attendance_pct) for r in table.read_latest().collect())
    assert got == [(False, 75.0), (True, 0.0)]


def test_only_a_json_object_alone_is_an_object(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} trailing', '{"a":1},{"b":2}', '{"a":1,"a":2}', "[1]", "{", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = rows.select("n", envelope.json_object(F.col("text")).isNotNull().alias("ok")).orderBy("n").collect()
    assert [r.ok for r in found] == [True, True, False, False, True, False, False, False]
