"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.operators.lineage import cut


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a step changed anything."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent")),
                           F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())


def _towards_smallest(neighbours: DataFrame, only_larger: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest of the node and its neighbours."""
    smallest = neighbours.groupBy("node").agg(F.min("other").alias("_least")) \
        .select("node", F.least("node", "_least").alias("parent"))
    linked = neighbours.join(smallest, "node")
    if only_larger:
        linked = linked.filter(F.col("other") > F.col("node")).select(F.col("other").alias("node"), "parent")
    else:
        linked = linked.select(F.col("other").alias("node"), "parent").union(smallest)
    return linked.filter(F.col("node") != F.col("parent")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge to another node.

    Returns ``node`` and ``component``, the smallest node of its component.
    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of steps grows with the logarithm of the longest path, and a
    step never gathers a node's neighbours in one place, so nodes with very
    many edges are fine.  Steps are checkpointed to ``spark.checkpoint.dir``.
    Edges with a NULL end and edges from a node to itself are ignored.
    """
    pairs = edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("parent"),
                         (F.col(left) != F.col(right)).alias("_real")).filter("_real").drop("_real")
    pairs = cut(pairs.distinct())
    before = _state(pairs)
    while True:
        both = pairs.select("node", F.col("parent").alias("other")) \
            .union(pairs.select(F.col("parent").alias("node"), F.col("node").alias("other")))
        outward = _towards_smallest(both, only_larger=True)
        pairs = cut(_towards_smallest(outward.select("node", F.col("parent").alias("other")), only_larger=False))
        after = _state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("parent").alias("node")).distinct()
    return pairs.select("node", F.col("parent").alias("component")) \
        .union(roots.select("node", F.col("node").alias("component")))
