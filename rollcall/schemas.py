"""Declared schemas of the school tables, their change feeds and the report.

One definition per entity; the changelog, flat-record and envelope shapes are
derived from it so that the four tables are handled by the same code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Static copies of the source tables (what the mart reads).
COURSE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])
COURSE_SCHEDULE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("course_id", T.LongType()),
    T.StructField("lecturer_id", T.LongType()),
    T.StructField("start_dt", T.DateType()),
    T.StructField("end_dt", T.DateType()),
    T.StructField("course_days", T.StringType()),
])
ENROLLMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("schedule_id", T.LongType()),
    T.StructField("academic_year", T.StringType()),
    T.StructField("semester", T.IntegerType()),
    T.StructField("enroll_dt", T.DateType()),
])
COURSE_ATTENDANCE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("schedule_id", T.LongType()),
    T.StructField("attend_dt", T.DateType()),
])

# Raw messages as a broker (or its file stand-in) delivers them.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The versioned warehouse report.
WEEKLY_REPORT = T.StructType([
    T.StructField("semester_id", T.StringType()),
    T.StructField("week_id", T.IntegerType()),
    T.StructField("course_name", T.StringType()),
    T.StructField("attendance_pct", T.DoubleType()),
    T.StructField("calculation_time", T.TimestampType()),
])
REPORT_KEY = ("semester_id", "week_id", "course_name")

# Metadata columns every changelog row carries after its row columns.
CHANGE_META = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("cdc_ts", T.TimestampType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("seq", T.LongType()),
])

# Kinds of row fields as they travel on the wire:
# "int" is a JSON integer (ids and counters), "date" a JSON integer of days
# since 1970-01-01, "text" a JSON string.
INT, DATE, TEXT = "int", "date", "text"


@dataclass(frozen=True)
class Entity:
    """One captured source table."""

    source_table: str           # table name in the source database
    static_name: str            # name of its static copy
    changelog_name: str         # name of its typed changelog table
    fields: tuple[tuple[str, str], ...]  # (column, kind) in declared order

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    def kind(self, column: str) -> str:
        return dict(self.fields)[column]

    @property
    def static_schema(self) -> T.StructType:
        return STATIC_SCHEMAS[self.static_name]

    @property
    def changelog_schema(self) -> T.StructType:
        """Ids and references as text, dates as DATE, then the change metadata."""
        out = []
        for name, kind in self.fields:
            static_type = self.static_schema[name].dataType
            if kind == INT and name.endswith("id"):
                out.append(T.StructField(name, T.StringType()))
            elif kind == DATE:
                out.append(T.StructField(name, T.DateType()))
            else:
                out.append(T.StructField(name, static_type))
        return T.StructType(out + list(CHANGE_META.fields))

    @property
    def wire_schema(self) -> T.StructType:
        """Row columns as flat records carry them: integers and epoch days."""
        out = []
        for name, kind in self.fields:
            if kind == DATE:
                out.append(T.StructField(name, T.IntegerType()))
            elif kind == INT:
                static_type = self.static_schema[name].dataType
                out.append(T.StructField(name, static_type))
            else:
                out.append(T.StructField(name, T.StringType()))
        return T.StructType(out)


STATIC_SCHEMAS = {
    "course": COURSE,
    "course_schedule": COURSE_SCHEDULE,
    "enrollment": ENROLLMENT,
    "course_attendance": COURSE_ATTENDANCE,
}

COURSE_ENTITY = Entity("course", "course", "course_changelog",
                       (("id", INT), ("name", TEXT)))
SCHEDULE_ENTITY = Entity("schedule", "course_schedule", "schedule_changelog",
                         (("id", INT), ("course_id", INT), ("lecturer_id", INT),
                          ("start_dt", DATE), ("end_dt", DATE), ("course_days", TEXT)))
ENROLLMENT_ENTITY = Entity("enrollment", "enrollment", "enrollment_changelog",
                           (("id", INT), ("student_id", INT), ("schedule_id", INT),
                            ("academic_year", TEXT), ("semester", INT), ("enroll_dt", DATE)))
ATTENDANCE_ENTITY = Entity("course_attendance", "course_attendance", "attendance_changelog",
                           (("id", INT), ("student_id", INT), ("schedule_id", INT),
                            ("attend_dt", DATE)))

# The four captured tables, by source table name.
ENTITIES = {e.source_table: e for e in
            (COURSE_ENTITY, SCHEDULE_ENTITY, ENROLLMENT_ENTITY, ATTENDANCE_ENTITY)}

# The schema whose tables are captured.
CAPTURED_SCHEMA = "school_data"

# Prefix of the flat per-table lake topics.
LAKE_TOPIC_PREFIX = "l1_lake_"


def changelog_entity(changelog_name: str) -> Entity:
    for entity in ENTITIES.values():
        if entity.changelog_name == changelog_name:
            return entity
    raise KeyError(changelog_name)
