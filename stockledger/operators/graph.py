"""Connected components of large graphs by alternating star contraction.

Every round hangs the neighbours of each node below the smallest of them, first
those above the node, then those below it. Edges only ever move towards smaller
nodes, so a graph collapses into one star per component in a number of rounds
that grows with the logarithm of the longest chain. Edge counts never grow, the
smallest neighbours are found with map-side combine, and each round's edges are
stored in the shared folder, so plans stay short and executor loss costs a
re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.session import Stages


def _lowest(edges: DataFrame, node: str, other: str) -> DataFrame:
    return edges.groupBy(node).agg(F.min(other).alias("_low"))


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges (high, low) with high > low."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    # Neighbours above a node move below the smallest node of its neighbourhood.
    raised = (
        edges.select(F.col("low").alias("node"), "high")
        .join(_lowest(both, "node", "near"), "node")
        .select("high", F.least("node", "_low").alias("low"))
        .distinct()
    )
    # Neighbours below a node, and the node itself, hang below the smallest of them.
    joined = raised.join(_lowest(raised, "high", "low"), "high")
    pairs = F.array(
        F.struct(F.col("high").alias("high"), F.col("_low").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("_low").alias("low")),
    )
    return joined.select(F.explode(pairs).alias("e")).select("e.high", "e.low").where("high != low").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each node that has an edge with the smallest node of its component.

    ``edges`` holds pairs of nodes of one orderable type, in any direction and
    repeated at will; pairs with a NULL are ignored, and so are loops. Returns
    (node, component), one row per node.
    """
    stages = Stages(edges.sparkSession)
    found = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    current = stages.keep(found.distinct())
    mark = _fingerprint(current)
    while mark[0]:
        following = stages.keep(_contract(current))
        before, mark = mark, _fingerprint(following)
        stages.drop(current)
        current = following
        if mark == before:
            break
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node of its component.

    ``edges`` holds (left, right) pairs; left nodes without edges can be given
    with a NULL right node. Left nodes that share a right node are linked
    through the smallest of them. Returns (left, component).
    """
    known = edges.where(F.col(left).isNotNull())
    hubs = known.where(F.col(right).isNotNull()).groupBy(right).agg(F.min(left).alias("_hub"))
    found = connected_components(known.join(hubs, right).select(left, "_hub"), left, "_hub")
    return (
        known.select(left)
        .distinct()
        .join(found.withColumnRenamed("node", left), left, "left")
        .select(left, F.coalesce("component", left).alias("component"))
    )
