"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.session import checkpoint_root


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of nodes, in any order and with repeats; nulls
    and links of a node to itself say nothing.  Returns ``node`` and
    ``component``, one row for each node with a link to another.  Every pass
    points each node's neighbours at the smallest of them, first the larger
    ones, then the smaller, until all point at their component's smallest;
    the number of passes grows with the logarithm of the longest path.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where((a != b)).distinct().checkpoint())
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.where(F.col("to") > F.col("node")).join(lowest, "node")
                  .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node")
        edges = (smaller.where(F.col("to") > F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .unionByName(lowest.select("node", F.col("low").alias("to"))).distinct().checkpoint())
    return edges.groupBy("node").agg(F.min("to").alias("component"))
