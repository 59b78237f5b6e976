"""Headed CSV: loading table exports and publishing the mart.

Exports have an upper-case header, CRLF line ends, ``dd-MMM-yy`` dates with
English month names and quoted text where needed.  The mart is
published as one headed UTF-8 file in report order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.schemas import COURSE_SCHEDULE

SHORT_DATE = "dd-MMM-yy"
# Marks a quoted empty field ("") while reading, so it can load as empty text
# while an unquoted empty field loads as NULL.
_QUOTED_EMPTY = "\u0001"

# The mart file's header line, names quoted as in the saved mart result.
MART_HEADER = '"SEMESTER","WEEK_ID","COURSE_NAME","ATTENDANCE_PERCENTAGE"'
MART_FILE_SCHEMA = T.StructType([
    T.StructField("semester", T.IntegerType()),
    T.StructField("week_id", T.IntegerType()),
    T.StructField("course_name", T.StringType()),
    T.StructField("attendance_percentage", T.DoubleType()),
])


def _fields(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The fields of headed CSV exports as text, in the order of ``schema``; unquoted empty ones are NULL."""
    raw = (spark.read
           .option("header", True)
           .option("multiLine", True)
           .option("lineSep", "\r\n")
           .option("quote", '"')
           .option("escape", '"')
           .option("enforceSchema", True)
           .option("emptyValue", _QUOTED_EMPTY)
           .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
           .csv(path))
    return raw.select(*[F.when(F.col(c) != F.lit(_QUOTED_EMPTY), F.col(c)).when(F.col(c).isNotNull(), F.lit("")).alias(c)
                        for c in schema.fieldNames()])


def _typed(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.DateType):
        return F.try_to_date(F.col(field.name), SHORT_DATE)
    return F.col(field.name).try_cast(field.dataType)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load headed CSV exports of a table into its declared columns.

    Dates are ``dd-MMM-yy`` (two-digit years fall in 2000-2099); header names
    are matched by position.  A field that cannot be read is NULL.
    """
    return _fields(spark, path, schema).select(*[_typed(f).alias(f.name) for f in schema])


def unreadable_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows, as text, in which some field does not fit its declared type."""
    bad = F.lit(False)
    for field in schema:
        bad = bad | (F.col(field.name).isNotNull() & _typed(field).isNull())
    return _fields(spark, path, schema).where(bad)


def read_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load headed schedule CSV exports into the declared schedule columns."""
    return read_export(spark, path, COURSE_SCHEDULE)


def _csv_text(c: Column) -> Column:
    """A CSV field: quoted only when it holds a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(c.rlike('[",\r\n]'), quoted).otherwise(c), F.lit(""))


def write_mart_csv(mart: DataFrame, path: str) -> None:
    """Write the mart as exactly one headed CSV file in report order.

    Lines are sorted by semester, course name, week (ascending, NULLs first,
    text by code point); NULLs are empty fields and percentages use the
    shortest decimal text that reads back to the same double.  The mart has
    one row per (semester, study week, course name), which does not grow
    with the attendance rows, so funnelling it into one file is safe.
    """
    spark = mart.sparkSession
    line = F.concat_ws(
        ",",
        F.coalesce(F.col("semester").cast("string"), F.lit("")),
        F.coalesce(F.col("week_id").cast("string"), F.lit("")),
        _csv_text(F.col("course_name")),
        F.coalesce(F.col("attendance_percentage").cast("string"), F.lit("")))
    body = mart.select(F.lit(1).alias("_block"), "semester", "course_name", "week_id",
                       line.alias("value"))
    header = spark.range(1).select(
        F.lit(0).alias("_block"), F.lit(None).cast("int").alias("semester"),
        F.lit(None).cast("string").alias("course_name"),
        F.lit(None).cast("int").alias("week_id"), F.lit(MART_HEADER).alias("value"))
    lines = (header.unionByName(body)
             # One file is asked for, so its lines are sorted where they are written.
             .repartition(1)
             .sortWithinPartitions("_block", F.col("semester").asc_nulls_first(),
                                   F.col("course_name").asc_nulls_first(), F.col("week_id").asc_nulls_first()))
    lines.select("value").write.option("lineSep", "\n").text(path)


def read_mart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a mart file back: one row per data line with its 1-based line number."""
    rows = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .schema(MART_FILE_SCHEMA).csv(path)
            .withColumn("_pos", F.monotonically_increasing_id()))
    # One file in one sorted order; numbering it needs its rows in order,
    # which is bounded by the mart's size (see write_mart_csv).
    return rows.select(F.row_number().over(Window.orderBy("_pos")).alias("line_no"),
                       "semester", "week_id", "course_name", "attendance_percentage")
