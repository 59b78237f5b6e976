"""Misspelt course names, found without comparing every name with every other.

Two names within ``EDITS`` edits (letters put in, left out or replaced) share
nearly all of their letter pairs: an edit touches two at most.  So with each
name's letter pairs in order from rare to common, the first
``2 * EDITS + 1`` of both names have one in common, and only names that share
one there are compared.

Numbers tell courses apart ("Algebra 1" and "Algebra 2", "Ethics I" and
"Ethics II"), so similar names hold the same ones.  In names of fewer than
``LETTERS`` letters so few edits make another word; they are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.quality import normalized_name

EDITS = 2
LETTERS = 8


def name_corrections(course: DataFrame, edits: int = EDITS, letters: int = LETTERS) -> DataFrame:
    """Each name that has a more common near spelling, with the most common of these.

    Names are compared trimmed and in lower case.  Of equally common spellings
    the first in order is taken as right.
    """
    names = (course.where("name is not null").groupBy(normalized_name().alias("name")).agg(F.count_distinct("id").alias("courses"))
             .where(F.length("name") >= max(letters, 2))
             .withColumn("numbers", F.array_join(F.regexp_extract_all("name", F.lit(r"(?U)\b(\d+|[ivx]+)\b"), F.lit(1)), " ")))
    pairs = F.transform(F.sequence(F.lit(1), F.length("name") - 1), lambda i: F.substring("name", i, F.lit(2)))
    grams = names.select("name", F.explode(F.array_distinct(pairs)).alias("gram"))
    ordered = (grams.join(grams.groupBy("gram").agg(F.count("*").alias("times")), "gram")
               .groupBy("name").agg(F.array_sort(F.collect_list(F.struct("times", "gram"))).alias("grams")))
    # Names made of very few different pairs may share none of them, so they share an empty one.
    few = F.when(F.size("grams") <= 2 * edits, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    keys = ordered.select("name", F.explode(F.concat(F.slice("grams", 1, 2 * edits + 1)["gram"], few)).alias("key"))
    index = keys.join(names, "name")
    other = index.select("key", "numbers", F.col("name").alias("correction"), F.col("courses").alias("correction_courses"))
    better = (F.col("correction_courses") > F.col("courses")) | ((F.col("correction_courses") == F.col("courses")) & (F.col("correction") < F.col("name")))
    close = F.abs(F.length("name") - F.length("correction")) <= edits
    found = (index.join(other, ["key", "numbers"]).where(better & close & (F.col("name") != F.col("correction")))
             .select("name", "courses", "correction", "correction_courses").distinct()
             .withColumn("edits", F.levenshtein("name", "correction")).where(F.col("edits") <= edits))
    best = F.min(F.struct((-F.col("correction_courses")).alias("order"), "edits", "correction", "correction_courses")).alias("best")
    return found.groupBy("name", "courses").agg(best).select("name", "courses", "best.correction", "best.correction_courses", "best.edits")
