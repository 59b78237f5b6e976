"""Sketch-based monitors against exact answers computed in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq

from rollcall.plans import monitoring
from tests import brute


def test_lag_quantiles_within_rank_error(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        lags = defaultdict(list)
        seen = set()
        for m in pq.read_table(f"{data_dir}/cdc_messages.parquet").to_pylist():
            key = (m["topic"], m["partition"], m["offset"])
            if key in seen:
                continue
            seen.add(key)
            status, _, merged, _ = brute.classify(m["topic"], m["key"], m["value"])
            if status == "valid":
                broker_ms = int(m["timestamp"].timestamp() * 1000)
                lags[m["topic"]].append(broker_ms - merged["ts_ms"])
        rows = monitoring.run_cdc_lag_quantiles(spark, data_dir).collect()
        assert {r.topic for r in rows} == set(lags)
        for r in rows:
            values = sorted(lags[r.topic])
            n = len(values)
            assert r.n == n
            for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
                exact_rank = max(1, math.ceil(q * n))
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks, (r.topic, q, got)
                assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_weekly_distinct_attendees_approx(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        exact = defaultdict(set)
        for a in pq.read_table(f"{data_dir}/course_attendance.parquet").to_pylist():
            if a["schedule_id"] is None or a["student_id"] is None or a["attend_dt"] is None:
                continue
            d = a["attend_dt"]
            week = int(d.strftime("%U"))
            exact[(a["schedule_id"], d.year, week)].add(a["student_id"])
        rows = monitoring.run_weekly_distinct_attendees_approx(spark, data_dir).collect()
        assert {(r.schedule_id, r.year, r.week_id) for r in rows} == set(exact)
        close = sum(1 for r in rows
                    if abs(r.approx_students - len(exact[(r.schedule_id, r.year, r.week_id)]))
                    <= 0.05 * len(exact[(r.schedule_id, r.year, r.week_id)]))
        assert all(r.approx_students > 0 for r in rows)
        assert close >= 0.95 * len(rows)
