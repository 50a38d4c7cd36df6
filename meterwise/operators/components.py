"""Connected components of a node-key graph by contraction to stars.

Nodes (e.g. accounts) link through shared keys (e.g. an email or a phone).  First every key links its nodes to the
smallest of them, so no pairs of nodes are ever formed.  Then two steps alternate: every node links its larger
neighbours to its smallest one, and then its smaller neighbours.  Paths shorten by a factor in each round, so a chain of a
thousand links takes about ten rounds, and in the end every node hangs on the smallest of its component.

The smallest neighbour comes from a grouped aggregation with partial aggregation before the shuffle, so a hub with a large
share of all links collapses to one row per task; the join back to the links is left to adaptive skew-join
splitting.  Lineage is cut by a reliable checkpoint (``spark.checkpoint.dir``) in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.sources.store import shared_root


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("low", "high"))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).where("high <> low").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").union(least.select("high", "least")).distinct()


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) for every node of ``edges`` (pairs of node and key).

    ``component`` is the smallest node ID of the node's component, in Spark's
    binary string order.  Pairs without a node or a key link nothing.
    """
    shared_root(edges.sparkSession)
    pairs = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).where("node IS NOT NULL").distinct().checkpoint()
    hubs = pairs.groupBy("key").agg(F.min("node").alias("low"))
    links = (pairs.join(hubs, "key").select(F.col("node").alias("high"), "low").where("high <> low").distinct().checkpoint())
    state = None
    while True:
        # Two sets of links are the same if their number and the sum of their hashes are.
        now = links.select(F.xxhash64("high", "low").cast("decimal(20,0)").alias("h")).agg(F.count("*"), F.sum("h")).first()
        if now == state or not now[0]:
            break
        state, links = now, _small_star(_large_star(links)).checkpoint()
    nodes = pairs.select("node").distinct()
    return nodes.join(links.withColumnRenamed("high", "node"), "node", "left").select(
        F.col("node").alias(node), F.coalesce("low", "node").alias("component"))
