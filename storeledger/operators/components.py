"""Connected components by alternating large-star and small-star steps.

The edge list is rewritten until it no longer changes.  A large-star step
links each node's greater neighbours to the smallest node it knows, a
small-star step does the same for its smaller neighbours.  Every step keeps
the components and shortens the paths, so the number of rounds grows with the
logarithm of a chain's length.  At the end every node is linked to the
smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.workspace import Workspace


def _star(pairs: DataFrame, keep_greater: bool) -> DataFrame:
    """Links the neighbours of each node ``a`` to the smallest node around it."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = pairs.join(least, "a")
    if keep_greater:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    others = linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return own.union(others)


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges with a > b."""
    both_ways = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _star(_star(both_ways, True).distinct(), False).distinct()


def _digest(edges: DataFrame) -> tuple:
    part = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(part)).first())


def smallest_reachable(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges`` that is not the smallest of its own.

    ``a`` and ``b`` name the columns holding an edge's two ends; null ends and
    loops are ignored.  ``component`` is the smallest node that can be reached;
    the smallest nodes themselves have no row.
    """
    work = Workspace(edges.sparkSession, "components")
    current = work.keep(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a > b")
        .distinct()
    )
    before = _digest(current)
    while before[0]:
        after_round = work.keep(_round(current))
        work.discard(current)
        current, after = after_round, _digest(after_round)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(edges: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """(node_col, component) for nodes that are linked when they share a link key.

    ``component`` is the smallest node of the group.  Each link key ties its
    nodes to the smallest of them, so a key with many nodes adds one edge per
    node, never one per pair.
    """
    pairs = edges.select(node_col, link_col).distinct()
    least = pairs.groupBy(link_col).agg(F.min(node_col).alias("_least"))
    found = smallest_reachable(pairs.join(least, link_col), node_col, "_least")
    nodes = pairs.select(node_col).distinct()
    return nodes.join(found.withColumnRenamed("node", node_col), node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
