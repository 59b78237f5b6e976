"""Column functions: weekday lists, labels, and UTC conversions whatever the session zone."""

from __future__ import annotations

import datetime as dt

from rollcall.functions.calendar import (timestamp_from_epoch_millis, utc_date, utc_hour_start,
                                         utc_timestamp)
from rollcall.functions.days import day_codes, invalid_day_count
from rollcall.functions.labels import semester_label


def test_day_codes_clean_lists(spark):
    lists = ["2, 4", " 2,4 ", "4,2,4", "", None, "3,x,9", "1,7,8", "2,,4"]
    df = spark.createDataFrame([(s,) for s in lists], "course_days string")
    got = [(r.codes, r.bad) for r in df.select(day_codes("course_days").alias("codes"),
                                                  invalid_day_count("course_days").alias("bad")).collect()]
    assert got == [([2, 4], 0), ([2, 4], 0), ([2, 4], 0), ([], 0), ([], 0), ([3], 2),
                   ([1, 7], 1), ([2, 4], 0)]


def test_semester_label_keeps_spelling_and_nulls(spark):
    df = spark.createDataFrame([("2019/2020", 1), ("2019-2020 ", 2), (None, 1), ("2019/2020", None)],
                               "academic_year string, semester int")
    assert [r[0] for r in df.select(semester_label()).collect()] == [
        "2019/2020_S1", "2019-2020 _S2", None, None]


def test_utc_conversions_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1744502400000 - 1,)], "ms long")  # 2025-04-12 23:59:59.999 UTC
        row = df.select(utc_date(timestamp_from_epoch_millis("ms")).alias("d"),
                        (utc_hour_start(timestamp_from_epoch_millis("ms")).cast("long")).alias("h"),
                        utc_timestamp("2025-04-13 00:00:00").cast("long").alias("t")).first()
        assert row.d == dt.date(2025, 4, 12)
        assert row.h == (1744502400000 - 3_600_000) // 1000
        assert row.t == 1744502400000 // 1000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
