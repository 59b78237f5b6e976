"""Merkle manifest of a dataset, with nested-interval labels.

Every row is a leaf.  The leaves of a source are ranked by doc_id, and each
node of the source's tree is labelled with the interval of leaf ranks that it
covers.  Sixteen consecutive nodes of a level have one parent, whose digest is
that of their digests end to end.  The sources' roots are the leaves of one
more tree, whose root stands for the whole dataset.

Labels make ancestors a join: a node lies below the one of the next level
whose interval contains its own, and both fall into the same bucket of that
level's width.  The parent's other intervals are the node's siblings, those
before and those after it.  Each level is joined once from the root down, so
a leaf receives its whole path without a row for every ancestor.

Ranks come from one range sort of (source, doc_id) and the sizes of its
partitions, so a source that holds most rows is spread over many tasks.

Defined results: a null source is a source of its own, the first.  Rows with
equal doc_id are ordered by digest; equal rows are separate, equal leaves.  An
empty table has no leaf and no root.  Columns that are not named in
``COLUMNS`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.blocks import fold_of
from rollcall.session import work_path

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows read the same."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def ranked(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``tree`` (a number of the group, in the groups' order), ``low``, ``high`` and ``total``.

    ``low`` is the leaf's rank in its group, from 0, and ``high`` the next one.
    """
    spark, path = leaves.sparkSession, work_path(leaves.sparkSession, "ranked-leaves")
    (leaves.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    # The place counts rows within a partition, from a multiple of 2^33 that rises with the partition.
    placed = spark.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    whole = Window.partitionBy("group")
    runs = (placed.groupBy(F.col(group).alias("group"), F.col("part").alias("run"))
            .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
            .select("group", "run", "first", F.min("first").over(whole).alias("tree"), F.sum("size").over(whole).alias("total"),
                    F.coalesce(F.sum("size").over(whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    low = F.col("place") - F.col("first") + F.col("before")
    return (placed.join(runs, (F.col("part") == F.col("run")) & F.col(group).eqNullSafe(F.col("group")))
            .select(*leaves.columns, "tree", "total", low.alias("low"), (low + 1).alias("high")))


def _bucket(level: int) -> Column:
    """Bucket of an interval among those of a level's width."""
    return F.floor(F.col("low") / FANOUT ** level)


def grow(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, total, low, high and digest), the leaves first.

    A higher node also has its ``children`` in order.  A tree's root is where one node is left.
    """
    spark, path = leaves.sparkSession, work_path(leaves.sparkSession, "tree-levels")
    levels, largest = [leaves], leaves.agg(F.max("total")).first()[0] or 0
    while FANOUT ** (len(levels) - 1) < largest:
        level = len(levels)
        (levels[-1].filter(F.col("total") > FANOUT ** (level - 1))
         .groupBy("tree", "total", _bucket(level).alias("bucket"))
         .agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
         .select("tree", "total", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
                 F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children")
         .write.parquet(f"{path}/{level}"))
        levels.append(spark.read.parquet(f"{path}/{level}"))
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's root."""
    tops = [nodes.filter(F.col("total") <= FANOUT ** level).select("tree", "digest") for level, nodes in enumerate(levels)]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``path``: at each level up to the root, the digests ``before`` and ``after`` their own side.

    ``tops`` has each tree's path beyond its own root, and columns that all its leaves receive.
    """
    spark, folder = tops.sparkSession, work_path(tops.sparkSession, "tree-paths")
    given = [name for name in tops.columns if name not in ("tree", "path")]

    def joined(text: Column) -> Column:
        return F.array_join(F.transform(text, lambda child: child["digest"]), "")

    above = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        own = nodes.filter(F.col("total") <= FANOUT ** level).join(tops, "tree")
        if above is not None:
            parents = above.select(F.col("tree").alias("of_tree"), _bucket(level + 1).alias("bucket"), F.col("low").alias("from"), F.col("high").alias("to"),
                                   F.col("children").alias("family"), F.col("path").alias("beyond"), *given)
            contained = ((F.col("tree") == F.col("of_tree")) & (_bucket(level + 1) == F.col("bucket"))
                         & (F.col("low") >= F.col("from")) & (F.col("high") <= F.col("to")))
            before = joined(F.filter("family", lambda child: child["high"] <= F.col("low")))
            after = joined(F.filter("family", lambda child: child["low"] >= F.col("high")))
            path = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "beyond")
            own = own.unionByName(nodes.filter(F.col("total") > FANOUT ** level).join(parents, contained)
                                  .select(*nodes.columns, path.alias("path"), *given))
        if level == 0:
            return own
        # Written level by level, so that the plan does not grow with the trees' height.
        own.write.parquet(f"{folder}/{level}")
        above = spark.read.parquet(f"{folder}/{level}")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings along its path."""
    return F.aggregate(path, leaf, lambda digest, side: F.sha2(F.concat(side["before"], digest, side["after"]), 256))


def prove(leaves: DataFrame) -> DataFrame:
    """Each leaf's ``path`` in the manifest, with the ``subroot`` of its source and the ``root``.

    ``leaves`` has doc_id, source, digest and further columns, which stay.
    """
    sources = grow(ranked(leaves, "source", "doc_id", "digest"))
    subroots = roots(sources).select(F.lit(0).alias("all"), F.col("tree").alias("source_tree"), "digest")
    dataset = grow(ranked(subroots, "all", "source_tree"))
    root = roots(dataset).select("digest").first()
    start = dataset[0].select("tree").distinct().withColumn("path", F.expr("cast(array() as array<struct<before string, after string>>)"))
    tops = with_paths(dataset, start).select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "path")
    return with_paths(sources, tops).withColumn("root", F.lit(root and root[0]).cast("string")).select(*leaves.columns, "subroot", "root", "path")


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document, and show that a changed one no longer leads to the root.

    A fifth of the documents is read again with its capitals A to Z made small, as a faulty copy would have them.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(*COLUMNS)
    copied = F.when(fold_of(F.col("doc_id"), 5) == 0, F.translate("text", CAPITALS, SMALL)).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", leaf_digest(*map(F.col, COLUMNS)).alias("digest"),
                         leaf_digest(*map(F.col, COLUMNS[:-1]), copied).alias("copy"))
    siblings = F.array_join(F.transform("path", lambda side: F.concat(side["before"], side["after"])), "")
    return (prove(leaves)
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded(F.col("copy"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
