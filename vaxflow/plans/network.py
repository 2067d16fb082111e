"""The shipment network: stations joined by shipment legs.

Both jobs iterate with DataFrame joins and checkpoint each round to the
shared checkpoint folder, so the plan stays one round long and a lost
executor repeats one round.  The per-round convergence check brings two
numbers to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.operators.graphs import connected_components
from vaxflow.operators.lineage import cut
from vaxflow.sources.raw import Campaign

DAMPING = 0.85


def _legs(c: Campaign) -> DataFrame:
    return (c["transportation_log"].filter(F.col("departure").isNotNull() & F.col("arrival").isNotNull())
            .select(F.col("departure").alias("src"), F.col("arrival").alias("dst")))


def station_transport_components(spark: SparkSession, base: str) -> DataFrame:
    """Stations grouped into connected components of the shipment network:
    each station's component (its smallest station name) and its size."""
    c = Campaign(spark, base)
    legs = _legs(c)
    nodes = (c["vaccinationstations"].filter(F.col("name").isNotNull()).select(F.col("name").alias("node"))
             .unionByName(legs.select(F.col("src").alias("node")))
             .unionByName(legs.select(F.col("dst").alias("node")))
             .distinct())
    labels = (nodes.join(connected_components(legs, "src", "dst"), "node", "left")
              .select("node", F.coalesce("component", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("station"), F.col("label").alias("component"), "size"))


def weighted_rank(nodes: DataFrame, weights: DataFrame, damping: float = DAMPING,
                  tolerance: float = 1e-12, max_rounds: int = 500) -> DataFrame:
    """Stationary ranking of a weighted directed graph (PageRank with the
    mass of nodes without out-weight spread evenly).

    ``nodes`` has ``node``; ``weights`` has ``src``, ``dst``, ``w``.  Ranks
    sum to 1.  Iterates until the largest change is below ``tolerance``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("_out"))
    probs = cut(weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")))
    ends = nodes.join(out_w, nodes.node == out_w.src, "left")
    ranks = cut(ends.select("node", F.lit(1.0 / n).alias("rank"), F.col("_out").isNull().alias("_dangling")))
    held = F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("rank"))), F.lit(0.0))
    dangling = ranks.agg(held).first()[0]
    for _ in range(max_rounds):
        # A broadcast would pass all ranks through the driver in every round.
        inflow = (probs.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                  .select(F.col("dst").alias("node"), (F.lit(damping) * F.col("rank") * F.col("p")).alias("_part"),
                          F.lit(0.0).alias("_old"), F.lit(False).alias("_dangling")))
        evenly = F.lit((1.0 - damping + damping * dangling) / n)
        new = cut(ranks.select("node", evenly.alias("_part"), F.col("rank").alias("_old"), "_dangling").unionByName(inflow)
                  .groupBy("node").agg(F.sum("_part").alias("rank"), F.sum("_old").alias("_old"), F.max("_dangling").alias("_dangling")))
        delta, dangling = new.agg(F.max(F.abs(F.col("rank") - F.col("_old"))), held).first()
        ranks = new.select("node", "rank", "_dangling")
        if delta is None or delta < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")


def station_flow_rank(spark: SparkSession, base: str) -> DataFrame:
    """Stations ranked by centrality in the shipment network: a weighted
    stationary ranking of leg flows (damping 0.85), ranks summing to 1."""
    legs = _legs(Campaign(spark, base))
    nodes = legs.select(F.col("src").alias("node")).unionByName(legs.select(F.col("dst").alias("node"))).distinct()
    weights = (legs.filter(F.col("src") != F.col("dst")).groupBy("src", "dst")
               .agg(F.count(F.lit(1)).cast("double").alias("w")))
    return weighted_rank(nodes, weights).select(F.col("node").alias("station"), "rank")
