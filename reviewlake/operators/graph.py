"""Connected components of an edge list, by repeated contraction.

Each round every node that still has an edge picks a head: the node of its
closed neighbourhood (itself included) that comes first in an order drawn anew
for the round.  Edges are then rewritten to run between heads, and loops and
repeats drop out.  Because the order is random, a long chain loses a constant
share of its nodes each round whatever its ids are, so the number of rounds
grows with the logarithm of the largest component.

A node is sent on to its head's head afterwards, last round first, which joins
ever larger tables only once each.  Both tables of a round are written to
the shared folder: lineage stays short and a lost executor costs one round.
Only "is an edge left?" reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import saved


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _heads(edges: DataFrame, draw: int) -> DataFrame:
    def ranked(c: str):
        return F.struct(F.xxhash64(F.lit(draw), F.col(c)).alias("rank"), F.col(c).alias("node"))

    nearest = edges.groupBy("src").agg(F.min(ranked("dst")).alias("near"))
    return nearest.select(F.col("src").alias("node"),
                          F.least(ranked("src"), F.col("near"))["node"].alias("head"))


def _contract(edges: DataFrame, heads: DataFrame) -> DataFrame:
    by_src = heads.select(F.col("node").alias("src"), F.col("head").alias("a"))
    by_dst = heads.select(F.col("node").alias("dst"), F.col("head").alias("b"))
    return (edges.join(by_src, "src").join(by_dst, "dst").where(F.col("a") != F.col("b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())


def contraction_rounds(edges: DataFrame) -> list[DataFrame]:
    """The (node, head) table of every round until no edge is left."""
    rest, rounds = saved(undirected(edges)), []
    while not rest.isEmpty():
        heads = saved(_heads(rest, len(rounds)))
        rounds.append(heads)
        rest = saved(_contract(rest, heads))
    return rounds


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = least node of its component.

    ``nodes`` has a column ``node`` and must include every edge endpoint;
    ``edges`` has ``src`` and ``dst`` of the same orderable type.
    """
    nodes = nodes.select("node").distinct()
    rounds = contraction_rounds(edges)
    if not rounds:
        return nodes.withColumn("component", F.col("node"))
    roots = rounds[-1]
    for heads in reversed(rounds[:-1]):
        onward = roots.select(F.col("node").alias("head"), F.col("head").alias("_root"))
        roots = heads.join(onward, "head", "left").select(
            "node", F.coalesce("_root", "head").alias("head"))
    roots = saved(roots)
    least = roots.groupBy("head").agg(F.min("node").alias("component"))
    linked = roots.join(least, "head").select("node", "component")
    return nodes.join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
