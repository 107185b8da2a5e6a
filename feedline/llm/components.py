"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps turn every component into a star
around its smallest node.  Each step is a minimum per node (pre-aggregated
before its shuffle) joined back to the links, so neither the links of a hub
nor a component are ever gathered in one place, and adaptive execution can
split a hub's share of the join.  The links are settled after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import settle


def _star(arcs: DataFrame, forward) -> DataFrame:
    """Point the far end of each arc that ``forward`` selects at the smallest node next to its near end."""
    least = arcs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return arcs.where(forward).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has node columns ``a`` and ``b`` (long, not null).

    Returns ``(node, component)`` for every node of a component of two or
    more; ``component`` is its smallest node.  Loops and repeated links change
    nothing.
    """
    links = settle(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, F.col("b") > F.col("a")).where("a != b").distinct()
        # Every arc now points at a smaller node: each near end joins its smallest neighbour too.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
        links = settle(small.where("a != b").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
