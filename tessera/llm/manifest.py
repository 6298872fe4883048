"""Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

Every row is a leaf of its group's tree. On each level, runs of up to
``WIDTH`` neighbours are hashed to one parent, until one node is left, the
group's subroot. Subroots form a tree in the same way, whose last node is the
root. A row's path holds the digests beside it on every level, which is all one
needs to work the root out again from the row alone.

Digests are SHA-256 in lower-case hex, and a parent hashes the hex text of its run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import ordered_position

WIDTH = 8
NO_PATH = "cast(array() as array<struct<left: string, right: string>>)"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values one after the other, each with its number of UTF-8 bytes in front; NULL is a hyphen."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _runs(nodes: DataFrame) -> DataFrame:
    """Add to (tree, place, digest): ``parent``, and the digests ``left`` and ``right`` of a node in its run.

    Neighbours come from lags and leads by every offset in a run, masked by the
    node's slot and by the run's length.
    """
    run = "over (partition by tree, parent order by place)"
    before = [f"if(slot >= {j}, lag(digest, {j}) {run}, '')" for j in range(WIDTH - 1, 0, -1)]
    after = [f"if(slot + {j} < length, lead(digest, {j}) {run}, '')" for j in range(1, WIDTH)]
    return (nodes.selectExpr("*", f"place div {WIDTH} as parent", f"place % {WIDTH} as slot")
            .selectExpr("*", "count(*) over (partition by tree, parent) as length")
            .selectExpr("*", f"concat({', '.join(before)}) as left", f"concat({', '.join(after)}) as right"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows (tree, ...) with their ``place`` in their tree, from 0."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = ordered_position(rows, ["tree"], order, "place", ranges)
    return placed.withColumn("place", F.col("place") - 1).checkpoint()


def _with_paths(leaves: DataFrame, ends: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Grow all trees from their ``leaves`` (tree, place, digest, ...) and add every leaf's way to the root.

    ``ends`` gets the last node of each tree (tree, level, digest) and adds its
    own ``path``, ``subroot`` and ``root``, which all leaves below it take over.
    """
    levels, tops = [leaves], []
    while True:
        per_tree = levels[-1].groupBy("tree").agg(F.count("*").alias("nodes"), F.min("digest").alias("digest"))
        tops.append(per_tree.filter("nodes = 1").select("tree", F.lit(len(levels) - 1).alias("level"), "digest"))
        parents = (_runs(levels[-1]).filter("slot = 0 and not (parent = 0 and length = 1)")
                   .select("tree", F.col("parent").alias("place"), F.sha2(F.concat("digest", "right"), 256).alias("digest"))
                   .checkpoint())
        if parents.isEmpty():
            break
        levels.append(parents)
    known = ends(reduce(DataFrame.unionAll, tops)).checkpoint()
    handed, above = ["subroot", "root"], None
    for level in reversed(range(len(levels))):
        over = known.filter(F.col("level") == level).select(
            "tree", F.lit(0).cast("long").alias("parent"), F.col("path").alias("_path"), *handed, F.lit(True).alias("_top"))
        if above is not None:
            over = over.unionAll(above.select("tree", F.col("place").alias("parent"), F.col("path").alias("_path"),
                                              *handed, F.lit(False).alias("_top")))
        above = _runs(levels[level]).join(over, ["tree", "parent"])
        above = above.withColumn("path", F.when(F.col("_top"), F.col("_path")).otherwise(
            F.concat(F.array(F.struct("left", "right")), "_path")))
        above = above.select("tree", "place", "path", *handed).checkpoint() if level else above
    return above


def build_manifest(rows: DataFrame, columns: list[str], group_col: str, id_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, leaf, subroot, root, path) and the columns ``keep`` for every row.

    A leaf hashes ``columns``. Leaves of a group are ordered by id, NULL first,
    and by digest where ids repeat; subroots by group, NULL first. NULL is a
    value like any other, repeated rows are leaves of their own, a group of one
    row has its leaf as subroot, and an empty table gives no rows. No task sees
    more than a range of a group. Names in ``keep`` must differ from the output's.
    """
    # Text in front of every group's name gives NULL a place before the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("_id"), row_digest([F.col(c) for c in columns]).alias("digest"),
                         F.struct(F.lit(0), *keep).alias("_kept"))

    def over_all(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("_group"), F.col("level").alias("_level"), "digest").checkpoint()
        found = _with_paths(_numbered(nodes, ["_group"]), lambda last: last.select(
            "tree", "level", F.expr(NO_PATH).alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root")))
        return found.select(F.col("_group").alias("tree"), F.col("_level").alias("level"), "path",
                            F.col("digest").alias("subroot"), "root")

    proven = _with_paths(_numbered(leaves, ["_id", "digest"]), over_all)
    return proven.select(F.col("_id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "path",
                         *[F.col("_kept")[c].alias(c) for c in keep])


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the digests beside its path lead to; any change of the row changes it."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests beside a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
