"""Audit jobs over the school tables (see :mod:`rollcall.operators.quality` and ``engagement``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import engagement, quality
from rollcall.sources.tables import read_table, school_tables


def run_course_days_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.course_days_exploded(read_table(spark, data_dir, "course_schedule"))


def run_schedule_days_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_days(read_table(spark, data_dir, "course_schedule"))


def run_unenrolled_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unenrolled_attendance(read_table(spark, data_dir, "course_attendance"),
                                         read_table(spark, data_dir, "enrollment"))


def run_out_of_range_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_range_attendance(read_table(spark, data_dir, "course_attendance"),
                                           read_table(spark, data_dir, "course_schedule"))


def run_off_weekday_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.off_weekday_attendance(read_table(spark, data_dir, "course_attendance"),
                                          read_table(spark, data_dir, "course_schedule"))


def run_rosters_without_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rosters_without_attendance(read_table(spark, data_dir, "enrollment"),
                                              read_table(spark, data_dir, "course_attendance"))


def run_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = school_tables(spark, data_dir)
    return quality.orphan_references(t["course"], t["course_schedule"], t["enrollment"],
                                     t["course_attendance"])


def run_duplicate_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_attendance(read_table(spark, data_dir, "course_attendance"))


def run_course_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.course_name_variants(read_table(spark, data_dir, "course"))


def run_session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.session_coverage(read_table(spark, data_dir, "course_schedule"),
                                    read_table(spark, data_dir, "course_attendance"))


def run_student_term_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = school_tables(spark, data_dir)
    return quality.student_term_attendance(t["course_schedule"], t["enrollment"],
                                           t["course_attendance"])


def run_enrollment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.enrollment_churn(read_table(spark, data_dir, "enrollment_changelog"))


def run_missed_session_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = school_tables(spark, data_dir)
    return engagement.missed_session_streaks(t["course_schedule"], t["enrollment"], t["course_attendance"])


def run_roster_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = school_tables(spark, data_dir)
    return engagement.roster_retention_curve(t["enrollment"], t["course_attendance"])
