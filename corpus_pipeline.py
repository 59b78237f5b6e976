"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns how much of each the mix takes.
``run`` writes every stage's result under the shared work folder and reads it
again, so a lost executor costs no more than a part of one stage.

Defined results: a null or empty text has no letter, so its document goes in the
first stage.  Decisions follow doc_id and text together, so documents that share
a doc_id, or have none, are judged each for itself; of rows equal in both, one
stays.  An empty table gives an empty result.  Other columns are carried along
up to the mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import decontaminate, language_id, mixing, near_duplicates, sanitize
from rollcall.session import work_path

# Percent of shared five-word shingles from which documents count as near duplicates.
NEAR = 80


def _row_id(docs: DataFrame) -> Column:
    """The same for rows with equal doc_id and text, and for no others."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` but for those that ``find`` returns by doc_id; it is given ids that tell all texts apart."""
    found = find(docs.withColumn("doc_id", _row_id(docs))).select("doc_id").distinct()
    return docs.join(found, _row_id(docs) == found["doc_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter of any language."""
    return _without(docs, lambda rows: language_id.identify_languages(rows).filter(F.col("lang_pred") == language_id.UNKNOWN))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows whose doc_id is null or repeated are told apart by their text, one of
    those with equal text stays, and rows with a doc_id of their own go before them.
    """
    again = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("again"))
    repeated = docs["doc_id"].eqNullSafe(again["again"])
    row = "_".join(["row", *docs.columns])  # longer than any column's name, so it clashes with none
    rows = docs.withColumn(row, F.col("doc_id").cast("long"))
    if not again.isEmpty():  # the joins send all texts over the network, so they are made only where needed
        more = docs.join(again, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
        rows = (rows.join(again, repeated, "left_anti")
                .unionByName(more.withColumn(row, F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2))))
    found = near_duplicates.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), NEAR)
    return rows.join(found.filter(~F.col("kept")).select(F.col("doc_id").alias(row)), row, "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Items under five words, such as a one-word answer, also stand in clean
    documents and drop none.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, lambda rows: decontaminate.find_benchmark_items(rows, benchmark).filter(F.col("n_words") >= decontaminate.SHINGLE))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    clean = sanitize.sanitize(docs)
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), size).otherwise(F.col("n_chars")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
