"""Connected components of a graph whose edges no single machine can hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import stored


def _order(node: str) -> Column:
    """A random order of nodes, in which chains of ever smaller nodes are short."""
    return F.xxhash64(node)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (two long columns ``a`` and
    ``b``): nodes have the same root exactly if a path of edges joins them.

    Each round merges every node into the first of its neighbours and itself,
    by a fixed random order, and carries the edges over to what is left.  The
    graph shrinks by a constant factor, so there are few rounds.  A node's
    neighbours only ever meet in an aggregate, so a hub is no burden.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    merges = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", _order("b")).alias("other"))
        merged = stored(
            first.select("node", F.when(_order("other") < _order("node"), F.col("other")).otherwise(F.col("node")).alias("into")),
            "merged-nodes",
        )
        merges.append(merged)
        edges = stored(
            edges.join(merged.toDF("a", "into_a"), "a")
            .join(merged.toDF("b", "into_b"), "b")
            .where("into_a <> into_b")
            .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
            .distinct(),
            "edges",
        )
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merges.pop().toDF("node", "root")
    while merges:
        earlier = merges.pop()
        roots = earlier.join(roots.toDF("into", "root"), "into", "left").select("node", F.coalesce("root", "into").alias("root"))
    return roots
