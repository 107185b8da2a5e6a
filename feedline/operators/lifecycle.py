"""Operators over lifecycle notices: contacts archived, restored, erased or merged away.

The change feed never shows these events.  A notice delivered twice repeats
its whole row; every operator here is a maximum or an "any", so repeats and
the order of arrival change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import work_dir


def survivors(notices: DataFrame) -> DataFrame:
    """Where the merges of each merged contact end: ``id, survivor_id, merges``.

    An id's last merge counts (largest ``occurred_ms``, ties: largest
    ``event_id``).  ``survivor_id`` is the first contact along the merges that
    was not merged itself, and ``merges`` how many were followed; both are
    null when the merges run in a circle.  Ids that were never merged are not
    listed.

    Every round lets each id jump as far as its target has got, so a chain of
    n merges takes about log2(n) rounds.  Each round finishes some id as long
    as any can be finished; what is left after one that finishes none runs in
    a circle.
    """
    work_dir(notices.sparkSession)
    merged = notices.where((F.col("kind") == "merged") & (F.col("merged_into") != F.col("id")))
    hops = merged.groupBy("id").agg(
        F.max(F.struct("occurred_ms", "event_id", "merged_into")).alias("_last")).select(
        "id", F.col("_last.merged_into").alias("to"), F.lit(1).cast("long").alias("merges"), F.lit(False).alias("ended"))
    under_way = None
    while True:
        onward = hops.select(F.col("id").alias("to"), F.col("to").alias("_to"), F.col("merges").alias("_merges"),
                             F.col("ended").alias("_ended"))
        hops = hops.join(onward, "to", "left").select(
            "id", F.coalesce("_to", "to").alias("to"),
            (F.col("merges") + F.coalesce("_merges", F.lit(0))).alias("merges"),
            F.coalesce("_ended", F.lit(True)).alias("ended")).checkpoint()
        before, under_way = under_way, hops.where(~F.col("ended")).count()
        if under_way in (0, before):
            break
    return hops.select("id", F.when(F.col("ended"), F.col("to")).alias("survivor_id"),
                       F.when(F.col("ended"), F.col("merges")).cast("int").alias("merges"))


def versions_by_survivor(versions: DataFrame, notices: DataFrame) -> DataFrame:
    """Every distinct version under the contact that survives: ``version_id, id, survivor_id, merges``.

    A contact that was never merged survives itself after 0 merges.
    """
    ends = survivors(notices).withColumn("_merged", F.lit(True))
    own = F.col("_merged").isNull()
    return versions.select("version_id", "id").distinct().join(ends, "id", "left").select(
        "version_id", "id", F.when(own, F.col("id")).otherwise(F.col("survivor_id")).alias("survivor_id"),
        F.when(own, F.lit(0)).otherwise(F.col("merges")).alias("merges"))
