"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one smallest node and no smallest node hangs on another."""
    ends = (links.select("node", F.lit(1).alias("below"), F.lit(0).alias("above"))
            .unionAll(links.select(F.col("other"), F.lit(0), F.lit(1))))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).filter(
        (F.col("below") > 1) | ((F.col("below") == 1) & (F.col("above") == 1))).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named by its smallest node.

    ``links`` has two columns of one orderable type. Links from a node to itself
    and links with a NULL end are ignored. Each pass aggregates per node before
    it joins, so a node with very many links never sits in one task, and passes
    grow with the logarithm of the longest chain.
    """
    a, b = links.columns
    current = (links.filter(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint())
    while not _settled(current):
        both = current.unionAll(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        # Larger neighbours move to the smallest one ...
        large = (both.filter(F.col("other") > F.col("node")).join(least, "node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        large = large.filter(F.col("node") != F.col("other")).distinct()
        # ... then smaller ones, together with the node itself.
        low = large.groupBy("node").agg(F.min("other").alias("least"))
        small = (large.join(low, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionAll(low.select("node", F.col("least").alias("other"))))
        current = small.filter(F.col("node") != F.col("other")).distinct().checkpoint()
    return (current.select("node", F.col("other").alias("component"))
            .unionAll(current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
