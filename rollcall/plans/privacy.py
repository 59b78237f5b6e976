"""Anonymising students who left long ago, in the whole history of the lake.

The change history is append-only, so a student's id stands in outdated and
deleted versions too.  All of them get the same pseudonym, in enrollments and
attendance alike, so joins and distinct counts keep their values.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import work_path
from rollcall.sources.tables import read_table

KEEP_FROM = "2022-09-01"
PREFIX = "anon-"
EVENT_DATES = {"enrollment_changelog": "enroll_dt", "attendance_changelog": "attend_dt"}


def keyed_pseudonym(student_id: Column, secret: bytes) -> Column:
    """A keyed hash of each id.  It runs in Python, as a literal key would show in plans and event logs."""
    def pseudonyms(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: PREFIX + hmac.new(secret, x.encode(), "sha256").hexdigest())

    return F.pandas_udf(pseudonyms, "string")(student_id)


def anonymize_students(logs: dict[str, DataFrame], out_root: str, keep_from: str = KEEP_FROM,
                       secret: bytes | None = None) -> dict[str, DataFrame]:
    """Write both changelogs anew, without the ids of students last seen before ``keep_from``.

    Students without any date keep their id.  ``secret`` keeps pseudonyms
    equal between runs; by default each run draws its own and forgets it.
    The written tables have a further column ``anonymized``.
    """
    dates = [log.select("student_id", F.col(EVENT_DATES[name]).alias("seen")) for name, log in logs.items()]
    inactive = (dates[0].unionByName(dates[1]).where(F.col("student_id").isNotNull())
                .groupBy("student_id").agg(F.max("seen").alias("seen"))
                .where(F.col("seen") < F.lit(keep_from).cast("date")))
    names = inactive.select("student_id", keyed_pseudonym(F.col("student_id"), secret or secrets.token_bytes(32)).alias("_pseudonym"))
    out = {}
    for name, log in logs.items():
        path = f"{out_root}/{name}"
        (log.join(names, "student_id", "left")
         .withColumns({"student_id": F.coalesce("_pseudonym", "student_id"), "anonymized": F.col("_pseudonym").isNotNull()})
         .select(*log.columns, "anonymized").write.parquet(path))
        out[name] = log.sparkSession.read.parquet(path)
    return out


def run_student_anonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of both anonymised changelogs."""
    logs = {name: read_table(spark, data_dir, name) for name in EVENT_DATES}
    written = anonymize_students(logs, work_path(spark, "anonymized"))
    enrollments, attendance = (
        written[name].select("source_table", "seq", "id", "student_id", "schedule_id", F.col(date).alias("event_dt"),
                             "op", "cdc_ts", "anonymized") for name, date in EVENT_DATES.items())
    return enrollments.unionByName(attendance)
