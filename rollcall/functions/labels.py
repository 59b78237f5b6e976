"""Labels built from enrollment attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def semester_label(academic_year: Column | str = "academic_year",
                   semester: Column | str = "semester") -> Column:
    """Label such as ``2019/2020_S1``; NULL when either part is NULL.

    The academic year is used exactly as stored, so spelling variants such as
    ``2019-2020`` or a trailing space give distinct labels.
    """
    year = F.col(academic_year) if isinstance(academic_year, str) else academic_year
    sem = F.col(semester) if isinstance(semester, str) else semester
    return F.concat(year, F.lit("_S"), sem.cast("string"))
