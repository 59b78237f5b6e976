"""Headed CSV publication of the mart: one file, report order, minimal quoting."""

from __future__ import annotations

import glob
import os

from rollcall.session import work_path
from rollcall.sources.csv import MART_FILE_SCHEMA, read_mart_csv, write_mart_csv


def test_mart_file_format_and_read_back(spark):
    # Made-up mart rows, including names that need quoting and a NULL course.
    rows = [(2, 1, "Algebra", 100.0), (1, 2, 'Says "hi", twice', 83.33333333333333),
            (1, 1, 'Says "hi", twice', 50.0), (None, 1, None, None), (1, 1, "Ökonomie\nII", 200.0)]
    path = work_path(spark, "mart_csv_check")
    write_mart_csv(spark.createDataFrame(rows, MART_FILE_SCHEMA), path)
    files = [f for f in glob.glob(os.path.join(path.replace("file:", ""), "part-*"))]
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        text = fh.read()
    assert text.split("\n")[0] == '"SEMESTER","WEEK_ID","COURSE_NAME","ATTENDANCE_PERCENTAGE"'
    assert text.split("\n")[1] == ",1,,"
    assert '1,1,"Says ""hi"", twice",50.0' in text
    assert '1,2,"Says ""hi"", twice",83.33333333333333' in text
    back = [tuple(r) for r in read_mart_csv(spark, path).collect()]
    assert back == [(1, None, 1, None, None), (2, 1, 1, 'Says "hi", twice', 50.0),
                    (3, 1, 2, 'Says "hi", twice', 83.33333333333333),
                    (4, 1, 1, "Ökonomie\nII", 200.0), (5, 2, 1, "Algebra", 100.0)]
