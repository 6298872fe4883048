"""Links between members of shared buckets, found through star-shaped candidate pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components

# With at most so many pairs left per member of a bucket, all are compared at once.
PAIRS_PER_MEMBER = 4


def shared_buckets(members: DataFrame) -> DataFrame:
    """(bucket, node, size) of the buckets of ``members`` (bucket, node) that hold several rows."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return members.join(sizes, "bucket").checkpoint()


def link_by_stars(shared: DataFrame, confirm: Callable[[DataFrame], DataFrame], sketches: DataFrame | None = None,
                  may_link: Callable[[Column, Column], Column] | None = None,
                  pairs_among: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The links (a, b) that ``confirm`` finds inside shared buckets, enough to connect what belongs together.

    ``shared`` comes from ``shared_buckets``. In every bucket all members
    are compared with one hub, the member that meets most others over all its
    buckets: a text that many copies derive from is the most similar to each of
    them. So a bucket of n members gives n - 1 candidate pairs, not n * n / 2.
    Buckets whose members still lie in several components get their next hub,
    until few pairs are left or a round confirms no link. Then members in
    different components are compared, so no link between components is lost.

    ``confirm`` takes distinct pairs (a, b) and returns those that are linked.
    ``may_link`` tells from two values of ``sketches`` (node, sketch) which
    pairs are worth that; it must hold for every linked pair. ``pairs_among``
    gets the members (node, component) that are left at the end, and returns
    every pair (a, b) of different components that can be linked; without it, all
    pairs that share a bucket are taken.
    """
    facts = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    kept = ["bucket", "node", "weight"]

    def worth(pairs: DataFrame) -> DataFrame:
        if sketches is None:
            return pairs
        return (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
                .filter(may_link(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b"))

    open_ = shared.select("bucket", "node").join(facts, "node").select(*kept, F.col("node").alias("component")).checkpoint()
    links = shared.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    few = PAIRS_PER_MEMBER * open_.count()
    while True:
        hubs = open_.groupBy("bucket").agg(
            F.max_by(F.struct("node", "component"), F.struct("weight", -F.col("node"))).alias("hub")).checkpoint()
        pairs = (open_.join(hubs, "bucket").filter(F.col("component") != F.col("hub.component"))
                 .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct())
        found = confirm(worth(pairs)).select("a", "b").checkpoint()
        stuck = found.isEmpty()
        left = open_.join(hubs, "bucket").filter(F.col("node") != F.col("hub.node")).select(*kept, "component")
        if not stuck:
            links = links.unionAll(found)
            components = connected_components(links).checkpoint()
            left = left.select(kept).join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        parts = left.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"))
        mixed = (parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
                 .select("bucket", ((F.col("n") * F.col("n") - F.col("within")) / 2).alias("pairs")).filter("pairs > 0").checkpoint())
        n_pairs = mixed.agg(F.sum("pairs")).first()[0]
        if n_pairs is None:
            return links
        open_ = left.join(mixed.select("bucket"), "bucket").select(*kept, "component").checkpoint()
        if stuck or n_pairs <= few:
            if pairs_among is not None:
                pairs = pairs_among(open_.select("node", "component").distinct())
            else:
                members = open_.withColumn("sketch", F.lit(0)) if sketches is None else open_.join(sketches, "node")
                pairs = _pairs_between_components(members, may_link or (lambda a, b: F.lit(True)))
            return links.unionAll(confirm(pairs).select("a", "b"))


def _pairs_between_components(members: DataFrame, may_link: Callable[[Column, Column], Column]) -> DataFrame:
    """Distinct pairs (a, b) of members that share a bucket but no component."""
    a, b = (members.select("bucket", F.struct("node", "component", "sketch").alias(side)) for side in "ab")
    return (a.join(b, "bucket").filter("a.node < b.node and a.component != b.component")
            .filter(may_link(F.col("a.sketch"), F.col("b.sketch")))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
