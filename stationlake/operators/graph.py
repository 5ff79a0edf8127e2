"""Connected components of an undirected graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``, both
    ends among the nodes. Labels are parent pointers that only ever fall. In
    each round every edge offers its end's grandparent to the other end and to
    that end's parent, and every node offers itself its own grandparent, so
    trees hook onto each other and flatten at once and a chain takes a number
    of rounds that grows with the logarithm of its length. It ends when a
    round changes nothing.

    Offers are reduced by a grouped ``min`` before they are shuffled, and the
    lookup of a parent's parent is an inner equi-join whose hot side (all the
    nodes of a giant component share one parent) adaptive execution splits.
    Labels are checkpointed every round, so a lost executor costs one round.
    """
    both = (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
            .where(F.col("u") != F.col("v")).distinct().checkpoint())
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        known = labels.join(parents, "label").select("node", "label", "grand")
        offers = (both.join(known.select(F.col("node").alias("v"), F.col("grand").alias("offer")), "v")
                  .groupBy(F.col("u").alias("node")).agg(F.min("offer").alias("offer")))
        hooks = (labels.join(offers, "node").groupBy(F.col("label").alias("node"))
                 .agg(F.min("offer").alias("offer")))
        lowered = (labels.select("node", F.col("label").alias("offer"), F.col("label").alias("old"))
                   .unionByName(known.select("node", F.col("grand").alias("offer")), allowMissingColumns=True)
                   .unionByName(offers, allowMissingColumns=True)
                   .unionByName(hooks, allowMissingColumns=True)
                   .groupBy("node").agg(F.min("offer").alias("label"), F.max("old").alias("old"))
                   .checkpoint())
        labels = lowered.select("node", "label")
        if lowered.where("label != old").isEmpty():
            return labels
