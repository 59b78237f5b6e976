"""Weekday lists of schedules (``course_days`` such as ``'2,4,6'``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_days(course_days: Column | str = "course_days") -> Column:
    """Split a comma-separated list into its raw text elements.

    The separator is a literal comma; elements keep their spaces and an
    empty list gives one empty element.
    """
    c = F.col(course_days) if isinstance(course_days, str) else course_days
    return F.split(c, ",")


def explode_days(df: DataFrame, course_days: str = "course_days") -> DataFrame:
    """One row per listed element with its 1-based position.

    A NULL list keeps its row with NULL position and element, so every
    schedule appears.  Repeated codes give repeated rows.
    """
    return (df.select("*", F.posexplode_outer(split_days(course_days)).alias("_pos", "element"))
            .withColumn("position", (F.col("_pos") + 1).cast("int"))
            .drop("_pos"))


def _is_code(e: Column) -> Column:
    """True for a trimmed element that is an integer from 1 to 7."""
    return F.coalesce(e.rlike("^[0-9]+$") & e.try_cast("int").between(1, 7), F.lit(False))


def day_codes(course_days: Column | str = "course_days") -> Column:
    """Sorted distinct weekday codes (1..7) listed in ``course_days``.

    Elements are trimmed; empty elements and anything that is not an integer
    from 1 to 7 are ignored.  A NULL list gives an empty array.
    """
    elements = F.transform(split_days(course_days), lambda e: F.trim(e))
    valid = F.filter(elements, _is_code)
    codes = F.transform(valid, lambda e: e.try_cast("int"))
    return F.coalesce(F.array_sort(F.array_distinct(codes)), F.array().cast("array<int>"))


def invalid_day_count(course_days: Column | str = "course_days") -> Column:
    """Number of non-empty trimmed elements that are not a code from 1 to 7."""
    elements = F.transform(split_days(course_days), lambda e: F.trim(e))
    nonempty = F.filter(elements, lambda e: F.length(e) > 0)
    bad = F.filter(nonempty, lambda e: ~_is_code(e))
    return F.coalesce(F.size(bad), F.lit(0)).cast("int")


def nonempty_day_count(course_days: Column | str = "course_days") -> Column:
    elements = F.transform(split_days(course_days), lambda e: F.trim(e))
    return F.coalesce(F.size(F.filter(elements, lambda e: F.length(e) > 0)), F.lit(0))
