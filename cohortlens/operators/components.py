"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """The smallest node reachable from every linked node: ``node``, ``component``.

    Links have no direction; those with a null end are ignored and may repeat. Each pass
    points the neighbours of every node to the smallest of them, first upwards and then
    downwards, until every node points straight to its component's smallest node. Passes
    grow with the logarithm of the number of nodes, not with the length of chains, and
    each is written to the checkpoint folder, so a lost executor costs one pass at most.
    """
    edges = (links.select(F.greatest(first, second).alias("node"),
                          F.least(first, second).alias("lower"))
             .where(F.col(first).isNotNull() & F.col(second).isNotNull()).distinct())
    edges = edges.checkpoint()
    state = None
    while True:
        # Larger neighbours of a node point to its smallest neighbour, or to the node itself.
        both = edges.where("node != lower").unionByName(
            edges.where("node != lower").select(F.col("lower").alias("node"),
                                                F.col("node").alias("lower")))
        least = both.groupBy("node").agg(F.least(F.min("lower"), F.first("node")).alias("least"))
        up = (both.where("lower > node").join(least, "node")
              .select(F.col("lower").alias("node"), F.col("least").alias("lower")).distinct())
        # A node and its smaller neighbours point to the smallest of them.
        least = up.groupBy("node").agg(F.min("lower").alias("least"))
        down = up.join(least, "node")
        pointed = (down.where("lower != least").select(F.col("lower").alias("node"), "least")
                   .unionByName(least).distinct().withColumnRenamed("least", "lower").checkpoint())
        now = pointed.agg(F.count("*"), F.sum(F.xxhash64("node", "lower").cast("decimal(38,0)"))).first()
        if now == state:
            break
        edges, state = pointed, now
    nodes = links.select(F.explode(F.array(first, second)).alias("node")).where("node IS NOT NULL")
    return (nodes.distinct().join(pointed, "node", "left")
            .select("node", F.coalesce("lower", "node").alias("component")))
