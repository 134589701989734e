"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bastion.llm.shared import cut_lineage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_on_least(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link every neighbour of a node to the least node next to it.

    With ``smaller_only`` only a node's smaller neighbours (and itself) move,
    otherwise only its larger ones. Both keep the components as they are.
    """
    ends = links if smaller_only else _both_ways(links)
    least = ends.groupBy("a").agg(F.min("b").alias("least"))
    if smaller_only:
        moved = ends.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        moved = (ends.join(least, "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def least_reachable(links: DataFrame) -> DataFrame:
    """For every linked node, the least node reachable from it.

    ``links`` has integer columns ``a`` and ``b``, in any direction, repeated or
    not. Returns ``node`` and ``component`` for nodes that are not themselves
    the least of their component. Alternating large-star and small-star steps
    turn each component into a star around its least node in a number of rounds
    that grows with the logarithm of its size; each round is written to the
    shared checkpoint folder, so a lost executor repeats one round at most.
    """
    links = cut_lineage(links.filter(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        links = cut_lineage(_hang_on_least(_hang_on_least(links, smaller_only=False), smaller_only=True))
