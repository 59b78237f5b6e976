"""Report table upkeep: refresh, insert, latest read, run diff, compaction, backfill, incremental."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators.report_table import ReportTable, latest_rows
from rollcall.operators.versions import current_state
from rollcall.plans import cdc, incremental, refresh, report
from rollcall.session import work_path
from rollcall.sources.tables import changelogs, read_table
from tests.compare import assert_same, rows_of

KEY = list(schemas.REPORT_KEY)


def stored_rows(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/weekly_report.parquet").to_pylist()


def newest_by_key(rows) -> dict:
    best = {}
    for r in rows:
        k = (r["semester_id"], r["week_id"], r["course_name"])
        cand = (r["calculation_time"], r["attendance_pct"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return best


def test_latest_read_and_compaction(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        want = {k: (t.astimezone(dt.timezone.utc).replace(tzinfo=None), p)
                for k, (t, p) in newest_by_key(stored_rows(data_dir)).items()}
        for df in (refresh.run_report_latest_read(spark, data_dir),
                   refresh.run_report_compaction(spark, data_dir)):
            got = {(r.semester_id, r.week_id, r.course_name): (r.calculation_time, r.attendance_pct)
                   for r in df.collect()}
            assert got == want
            assert df.count() == len(want)


def test_run_diff(spark, odd_dir):
    runs = defaultdict(dict)
    for r in stored_rows(odd_dir):
        k = (r["semester_id"], r["week_id"], r["course_name"])
        t = r["calculation_time"]
        runs[k][t] = max(runs[k].get(t, float("-inf")), r["attendance_pct"])
    want = {}
    for k, by_time in runs.items():
        if len(by_time) >= 2:
            (t1, p1), (t2, p2) = sorted(by_time.items())[-2:]
            want[k] = (p1, p2, p2 - p1)
    got = {(r.semester_id, r.week_id, r.course_name): (r.previous_pct, r.latest_pct, r.delta)
           for r in refresh.run_report_run_diff(spark, odd_dir).collect()}
    assert got == want


def test_insert_select_appends_only(spark, sf001):
    out = refresh.run_report_insert_select(spark, sf001)
    new = report.run_attendance_report(spark, sf001)
    assert out.count() == len(stored_rows(sf001)) + new.count()
    stamped = out.where(F.col("calculation_time") == F.lit(dt.datetime(2025, 7, 1)))
    assert_same(rows_of(stamped.drop("calculation_time")), rows_of(new))


def test_refresh_new_keys_win_and_old_keys_stay(spark, odd_dir):
    out = {(r.semester_id, r.week_id, r.course_name): (r.attendance_pct, r.calculation_time)
           for r in refresh.run_report_refresh(spark, odd_dir).collect()}
    new = {(r.semester_id, r.week_id, r.course_name): r.attendance_pct
           for r in report.run_attendance_report(spark, odd_dir).collect()}
    old = newest_by_key(stored_rows(odd_dir))
    assert set(out) == set(new) | set(old)
    for k, (pct, ts) in out.items():
        if k in new:
            assert (pct, ts) == (new[k], dt.datetime(2025, 7, 1))
        else:
            assert pct == old[k][1]


def test_rerun_changes_only_calculation_time(spark, sf001):
    table = refresh.seeded_table(spark, sf001, "rerun_check")
    logs = changelogs(spark, sf001)
    refresh.refresh(table, logs, "2025-07-01 00:00:00")
    first = rows_of(table.read_latest().drop("calculation_time"))
    refresh.refresh(table, logs, "2025-07-02 00:00:00")
    assert rows_of(table.read_latest().drop("calculation_time")) == first


def test_backfill_last_run_wins(spark, sf001):
    out = refresh.run_report_daily_backfill(spark, sf001, "2025-06-28", "2025-06-30")
    logs = changelogs(spark, sf001)
    cutoff = dt.datetime(2025, 7, 1)
    last = report.report_from_changelogs(
        {t: log.where(F.col("cdc_ts") < F.lit(cutoff)) for t, log in logs.items()})
    got = {(r.semester_id, r.week_id, r.course_name): (r.attendance_pct, r.calculation_time)
           for r in out.collect()}
    for r in last.collect():
        assert got[(r.semester_id, r.week_id, r.course_name)] == (r.attendance_pct, cutoff)


def test_incremental_equals_full_refresh_and_rerun_is_a_no_op(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        logs = changelogs(spark, data_dir)
        table = refresh.seeded_table(spark, data_dir, "incremental_check")
        state = incremental.IncrementalReport(spark, work_path(spark, "incremental_state"))
        state.bootstrap(logs, "2025-06-01 00:00:00", table)
        assert state.refresh(logs, "2025-07-01 00:00:00", table)
        full = refresh.run_report_refresh(spark, data_dir).drop("calculation_time")
        after = rows_of(table.read_latest())
        assert_same(rows_of(table.read_latest().drop("calculation_time")), rows_of(full))
        assert not state.refresh(logs, "2025-07-02 00:00:00", table)
        assert rows_of(table.read_latest()) == after


def test_report_from_raw_messages_matches_streamed_changelogs(spark, sf001):
    from rollcall.streaming import ingest
    out = work_path(spark, "raw_check")
    ingest.raw_changelog_stream(spark, ingest.message_stream(spark, f"{sf001}/cdc_messages.parquet"),
                                f"{out}/logs", f"{out}/ck")
    logs = {e.source_table: ingest.read_changelog(spark, f"{out}/logs", e)
            for e in schemas.ENTITIES.values()}
    assert_same(rows_of(cdc.run_report_from_raw_messages(spark, sf001)),
                rows_of(report.report_from_changelogs(logs)))


def test_report_table_replaced_run_is_not_duplicated(spark, sf001):
    table = ReportTable(spark, work_path(spark, "replay_check")).create_if_absent()
    rows = report.run_attendance_report(spark, sf001)
    table.append(rows, "2025-07-01 00:00:00", run_id="daily-1")
    table.append(rows, "2025-07-01 00:00:00", run_id="daily-1")
    assert table.read_all().count() == rows.count()
    assert Counter(read_table(spark, sf001, "weekly_report").columns) == Counter(table.read_all().columns)


def test_two_pass_backfill_equals_day_by_day_replay(spark, odd_dir):
    logs = changelogs(spark, odd_dir)
    fast = refresh.backfill(refresh.seeded_table(spark, odd_dir, "backfill_fast"), logs,
                            "2025-06-01", "2025-06-30")
    slow = refresh.replay_days(refresh.seeded_table(spark, odd_dir, "backfill_slow"), logs,
                               "2025-06-01", "2025-06-30")
    assert_same(rows_of(fast.read_latest()), rows_of(slow.read_latest()))


def test_late_versions_reach_a_later_incremental_run(spark, sf001):
    """Versions with old change times that arrive before the second run are folded in."""
    logs = changelogs(spark, sf001)
    late = (F.pmod(F.xxhash64("id"), F.lit(5)) == 0) & (F.col("cdc_ts") < "2025-05-01")
    early = {name: log.where(~late) if name == "course_attendance" else log for name, log in logs.items()}
    table = refresh.seeded_table(spark, sf001, "late_versions")
    state = incremental.IncrementalReport(spark, work_path(spark, "late_versions_state"))
    state.bootstrap(early, "2025-06-01 00:00:00", table)
    state.refresh(early, "2025-07-01 00:00:00", table)
    assert state.refresh(logs, "2025-07-02 00:00:00", table)
    assert not state.refresh(logs, "2025-07-03 00:00:00", table)
    got = {tuple(r[:3]): r[3] for r in latest_rows(table.read_all()).select(*schemas.REPORT_KEY, "attendance_pct").collect()}
    for row in report.run_attendance_report(spark, sf001).select(*schemas.REPORT_KEY, "attendance_pct").collect():
        assert got[tuple(row[:3])] == pytest.approx(row[3])


def test_a_refresh_reads_and_replaces_only_touched_parts(spark, sf001, monkeypatch):
    """One new attendance record costs the parts of its schedule and report keys."""
    from rollcall.sources.parts import PartedTable, numbered_folders

    logs = changelogs(spark, sf001)
    table = refresh.seeded_table(spark, sf001, "touched_parts")
    state = incremental.IncrementalReport(spark, work_path(spark, "touched_parts_state"))
    state.bootstrap(logs, "2025-07-01 00:00:00", table)
    state.refresh(logs, "2025-07-01 00:00:00", table)
    read, plain = [], PartedTable.read
    monkeypatch.setattr(PartedTable, "read", lambda self, version, parts=None: read.append(plain(self, version, parts)) or read[-1])
    enrolled = current_state(logs["enrollment"]).where("student_id is not null and schedule_id is not null")
    new = {name: log.limit(0) for name, log in logs.items()}
    new["course_attendance"] = (enrolled.orderBy("id").limit(1)
                                .selectExpr("'new' as id", "student_id", "schedule_id", "date'2024-03-04' as attend_dt", "'c' as op",
                                            "timestamp'2025-06-30 12:00:00' as cdc_ts", "'course_attendance' as source_table", "999999999L as seq"))
    logs["course_attendance"] = logs["course_attendance"].unionByName(new["course_attendance"])
    version = state.version
    assert state.refresh(logs, "2025-07-02 00:00:00", table, new=new)
    assert len(numbered_folders(spark, f"{state.path}/pairs/data/v={version + 1}", "part")) == 1
    pairs = [df for df in read if "schedule_id" in df.columns]
    assert pairs and all(len({file.rsplit("/", 2)[1] for file in df.inputFiles()}) == 1 for df in pairs)
    moved = spark.read.parquet(f"{state.path}/moved/v={version + 1}")
    assert set(numbered_folders(spark, f"{state.path}/sums/data/v={version + 1}", "part")) <= state.sums.parts_of(moved)
    got = {tuple(r[:3]): r[3] for r in latest_rows(table.read_all()).select(*schemas.REPORT_KEY, "attendance_pct").collect()}
    for row in report.report_from_changelogs(logs).select(*schemas.REPORT_KEY, "attendance_pct").collect():
        assert got[tuple(row[:3])] == row[3]


def test_backfill_expands_only_what_lost_keys_need(spark, monkeypatch):
    """Made-up school: of two rosters with three weeks each, one week of one roster is deleted on the second day."""
    old, later = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 2, 12)
    weeks = [dt.date(2025, 3, 4), dt.date(2025, 3, 11), dt.date(2025, 3, 18)]
    seen = [(f"{s}{i}", "9", s, day, "c", old) for s in "12" for i, day in enumerate(weeks)] + [("10", "9", "1", weeks[0], "d", later)]
    rows = {"course": [(s, f"course {s}", "c", old) for s in "12"],
            "schedule": [(s, s, "5", weeks[0], weeks[2], "3", "c", old) for s in "12"],
            "enrollment": [(s, "9", s, "2024/2025", 2, weeks[0], "c", old) for s in "12"],
            "course_attendance": seen}
    logs = {t: spark.createDataFrame([(*r, t, i) for i, r in enumerate(rows[t])], schemas.ENTITIES[t].changelog_schema) for t in rows}
    expanded = []
    by_day = refresh.by_day
    monkeypatch.setattr(refresh, "by_day", lambda ranges: expanded.append(ranges) or by_day(ranges))
    days = ("2025-06-01", "2025-06-05")
    fast = refresh.backfill(ReportTable(spark, work_path(spark, "lost_fast")), logs, *days)
    slow = refresh.replay_days(ReportTable(spark, work_path(spark, "lost_slow")), logs, *days)
    assert_same(rows_of(fast.read_latest()), rows_of(slow.read_latest()))
    assert fast.read_latest().count() == 6
    (attendance,) = [x.collect() for x in expanded if "attend_dt" in x.columns]
    assert [(r.id, r.from_day, r.to_day) for r in attendance] == [("10", dt.date(2025, 6, 1), dt.date(2025, 6, 1))]
