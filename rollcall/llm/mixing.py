"""Mixing sources to target weights by subset-sum budget fitting.

Sources share a budget of words by weight, and none may exceed a multiple of
its own size; what such a cap cuts off is shared again among the others.  A
source then passes its documents as many whole times as its target allows.
The rest of the target is fitted exactly where possible: documents are counted
by their length in words, most of the rest is spread evenly over the lengths,
and a bounded-knapsack dynamic programme over the remaining counts closes the
gap.  Which documents of a length are taken follows from a seeded hash, so
reruns agree.

The fit works on counts by length, not on documents, and only its last gap,
which is as wide as a few documents, goes through the dynamic programme.

Defined results: a null or empty text has size 0 and takes nothing.  A null
source is a source of its own, the last.  Repeated rows count each; rows with
equal doc_id and length are told apart by nothing and taken in any order.  An
empty table gives an empty result.  Other columns of the input are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
LARGEST_REPEAT = 2
SEED = 17
SLOTS = 1024
# Steps of the exact fit between two saved ones; memory grows with the root of their number.
STRIDE = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = BUDGET_SHARE,
                   largest_repeat: float = LARGEST_REPEAT) -> list[float]:
    """Target words of each source, given their sizes in order."""
    left, targets = share * sum(sizes), [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0}
    while free:
        total = sum(weights[i % len(weights)] for i in free)
        capped = {i for i in free if left * weights[i % len(weights)] / total >= largest_repeat * sizes[i]}
        for i in capped or free:
            targets[i] = largest_repeat * sizes[i] if capped else left * weights[i % len(weights)] / total
        if not capped:
            break
        left -= sum(targets[i] for i in capped)
        free -= capped
    return targets


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words sum to ``budget`` or just under."""
    total = int(np.dot(lengths, counts))
    if total <= budget:
        return counts.copy()
    # The last stretch, as wide as a few of the longest documents, is left to the exact fit.
    exact = 4 * int(lengths.max())
    taken = np.array([int(c) * max(budget - exact, 0) // total for c in counts], np.int64)
    gap = budget - int(np.dot(lengths, taken))
    for i in np.argsort(-lengths):
        wide = gap - exact
        if wide <= 0:
            break
        more = min(int(counts[i] - taken[i]), wide // int(lengths[i]))
        taken[i] += more
        gap -= more * int(lengths[i])
    # Bounded knapsack over what is left: bit s of ``sums`` says that the sum s can be reached.
    mask, sums, steps, saved = (1 << (gap + 1)) - 1, 1, [], []
    for i in np.argsort(lengths):
        spare, batch = int(counts[i] - taken[i]), 1
        spare = min(spare, gap // int(lengths[i]))
        while spare > 0 and not sums >> gap & 1:
            size = min(batch, spare)
            if len(steps) % STRIDE == 0:
                saved.append(sums)
            steps.append((i, size))
            sums |= (sums << (size * int(lengths[i]))) & mask
            spare, batch = spare - size, batch * 2
    at = sums.bit_length() - 1
    # The way back needs the sums before every step.  They are made again from the saved ones, a stretch at a time.
    while saved:
        stretch, before = steps[(len(saved) - 1) * STRIDE:len(saved) * STRIDE], [saved.pop()]
        for i, size in stretch[:-1]:
            before.append(before[-1] | (before[-1] << (size * int(lengths[i]))) & mask)
        for i, size in reversed(stretch):
            if not before.pop() >> at & 1:
                at -= size * int(lengths[i])
                taken[i] += size
    return taken


def _fit(table: pa.Table) -> pa.Table:
    budget = table["rest"][0].as_py()
    taken = fit_counts(table["size"].to_numpy(), table["documents"].to_numpy(), budget)
    return pa.table({"source": table["source"].cast(pa.string()), "size": table["size"], "chosen": pa.array(taken, pa.int64())})


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Words that the mix takes of every document.

    Returns doc_id, size, source_size, target (of the source) and taken, which
    is ``size`` times the number of passes over the document.
    """
    spark = docs.sparkSession
    lengths = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                          F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    # The number of sources is small, as each one has a weight.
    sizes = lengths.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sizes.sort(key=lambda row: (row.source is None, (row.source or "").encode()))
    targets = source_targets([row.source_size for row in sizes])
    plan = [(row.source, row.source_size, float(target), int(target // max(row.source_size, 1)),
             round(target) - int(target // max(row.source_size, 1)) * row.source_size)
            for row, target in zip(sizes, targets)]
    plan = F.broadcast(spark.createDataFrame(plan, "source string, source_size long, target double, passes long, rest long"))

    slotted = lengths.withColumn("slot", F.pmod("draw", F.lit(SLOTS)).cast("int"))
    by_slot = slotted.filter("size > 0").groupBy("source", "size", "slot").agg(F.count(F.lit(1)).alias("documents"))
    counts = (by_slot.groupBy("source", "size").agg(F.sum("documents").alias("documents"))
              .join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select("source", "size", "documents", "rest"))
    chosen = counts.groupBy("source").applyInArrow(_fit, "source string, size long, chosen long").filter("chosen > 0")
    # Slots order the documents of a length, so that even one very common length needs no global order.
    before = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    cut = (by_slot.withColumn("before", F.coalesce(F.sum("documents").over(before), F.lit(0)))
           .alias("s").join(chosen.alias("c"), (F.col("s.size") == F.col("c.size")) & F.col("s.source").eqNullSafe(F.col("c.source")))
           .select(F.col("s.source").alias("source"), F.col("s.size").alias("size"), "slot", (F.col("chosen") - F.col("before")).alias("open"))
           .filter("open > 0"))
    within = Window.partitionBy("source", "size", "slot").orderBy("draw", "doc_id")
    ranked = slotted.withColumn("rank", F.row_number().over(within)).alias("d")
    picked = ranked.join(cut.alias("k"), (F.col("d.size") == F.col("k.size")) & (F.col("d.slot") == F.col("k.slot"))
                         & F.col("d.source").eqNullSafe(F.col("k.source")), "left")
    extra = F.coalesce((F.col("rank") <= F.col("open")).cast("long"), F.lit(0))
    return (picked.select("doc_id", F.col("d.source").alias("from"), F.col("d.size").alias("size"), extra.alias("extra"))
            .join(plan, F.col("from").eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("passes") + F.col("extra"))).alias("taken")))


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to the default source weights."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
