"""Mixing sources to target weights.

Every document gets a hash-random key.  Documents are range-sorted by source
and key, distributed prefix sums of their sizes give each document its stretch
of its source, and each source is cut at its exact budget.  A budget above the
source's size repeats the source: whole epochs first, then the cut.

A source of any share of the corpus spreads over as many partitions as its
rows need, because the key is part of the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.shared import settle


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def budgets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` times the total size by weight, no source above ``most`` times its size.

    What a full source can't take is shared among the others by weight, until
    no source is above its limit.
    """
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0]
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * per_weight > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * per_weight
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def cycle_weights(pattern: Sequence[float]) -> Callable[[int], float]:
    """Weights that repeat ``pattern`` over the sources in their order."""
    return lambda position: pattern[position % len(pattern)]


def mix_sources(docs: DataFrame, weight: Callable[[int], float], share: float = 1.5, most: float = 2.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                seed: int = 17) -> DataFrame:
    """How much of each document a mix takes.

    ``weight(i)`` weighs the i-th source in code point order, null last.  The
    mix holds ``share`` times the words of all documents, at most ``most``
    times those of any source.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``taken``: the words the mix takes of it,
    repeats counted.  A source's ``taken`` adds up to its target rounded to a
    whole number; at most one document per source is taken in part.  The same
    rows give the same mix on every run.  Null texts have size 0.  Only one row
    per source reaches the driver.
    """
    spark = docs.sparkSession
    # crc32 tells apart rows that repeat an id, so that reruns agree on their order.
    sized = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).cast("string").alias("source"),
        word_count(F.col(text_column)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("key"),
        F.crc32(F.coalesce(F.col(text_column), F.lit(""))).alias("sum"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("source").asc_nulls_last(), "key", "doc_id", "size", "sum"]
    sized = settle(sized, "mix_sizes")
    ranged = settle(sized.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part")), "mix_order")

    # One row per partition and source: where the partition's share of the source begins.
    shares = ranged.groupBy("part", "source").agg(F.sum("size").alias("part_size"))
    begins = shares.select("part", "source", F.coalesce(F.sum("part_size").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("begin"))
    totals = shares.groupBy("source").agg(F.sum("part_size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = budgets([r["size"] for r in totals], [weight(i) for i in range(len(totals))], share, most)
    plan = spark.createDataFrame(
        [(r["source"], r["size"], t) for r, t in zip(totals, targets, strict=True)],
        "source string, source_size long, target double")
    begins = begins.alias("b").join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source"))).select(
        "part", F.col("b.source").alias("source"), "begin", "source_size", "target")

    within = Window.partitionBy("part", "source").orderBy("key", "doc_id", "size", "sum").rowsBetween(
        Window.unboundedPreceding, -1)
    before = ranged.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size")
    start = F.col("begin") + F.col("before")
    return before.alias("d").join(begins.alias("b"), (F.col("d.part") == F.col("b.part"))
                                  & F.col("d.source").eqNullSafe(F.col("b.source"))).select(
        "doc_id", "d.source", "size", "source_size", "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))).alias("taken"))
