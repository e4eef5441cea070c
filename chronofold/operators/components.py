"""Graph searches over a table of links, as repeated Spark joins: connected
components, and shortest chains from given starts.

Every round is saved in the checkpoint folder, so that plans stay small and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofold.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b of any type with an order): root is
    the smallest node reachable, the node itself included.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Trees
    flatten into stars in a number of rounds that grows with the logarithm of
    the longest path. Every round combines per node before it shuffles and is
    saved in the checkpoint folder. Links with a null end and links of a node
    to itself are ignored."""

    def hand_over(e: DataFrame, both: bool) -> DataFrame:
        """e has u > v. Links each u's neighbours to the smallest of them."""
        near = e.select("u", "v")
        if both:
            near = near.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        kept = near.join(least, "u")
        if both:
            kept = kept.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            kept = kept.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
                least.select("u", F.col("m").alias("v"))
            )
        return kept.where("u > v").distinct()

    def state(e: DataFrame):
        return e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    e = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = state(e)
    while True:
        e = checkpointed(hand_over(hand_over(e, both=True), both=False))
        now = state(e)
        if now == before:
            break
        before = now
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def shortest_chains(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Rows (node, start, steps, via) for every node that a chain of ``links`` (a, b,
    read in both directions) joins to one of ``starts`` (node): the fewest links of
    such a chain and the node before this one on it, the least if there are several.
    A start has 0 steps and no ``via``. No two starts may be connected.

    Searches breadth first. A round joins only the nodes found in the last one, so
    all rounds together read each link once from either end."""
    both = checkpointed(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    none = F.lit(None).cast(both.schema["a"].dataType)
    last = checkpointed(starts.select("node", F.col("node").alias("start"), F.lit(0).alias("steps"), none.alias("via")))
    found = last
    while not last.isEmpty():
        reached = both.join(last, both["a"] == last["node"]).groupBy("b", "start").agg(F.min("a").alias("via"), F.min("steps").alias("steps"))
        fresh = reached.select(F.col("b").alias("node"), "start", (F.col("steps") + 1).alias("steps"), "via")
        last = checkpointed(fresh.join(found.select("node"), "node", "left_anti"))
        found = found.union(last)
    return found
