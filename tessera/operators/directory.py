"""Directory-entry operators: DN normalisation, merging, subtree search and uid index."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tessera.operators.ordering import Ordered


def normalise_dn(dn: Column) -> Column:
    """Lower-cased DN without spaces next to ',' and '='."""
    return F.regexp_replace(F.lower(dn), " *([,=]) *", "$1")


def under_base(dn: Column, base: str) -> Column:
    """The entry is ``base`` itself or below it (suffix test on a ',' boundary)."""
    b = re.sub(" *([,=]) *", r"\1", base.lower())
    norm = normalise_dn(dn)
    return (norm == F.lit(b)) | norm.endswith(F.lit("," + b))


def organisation(dn: Column) -> Column:
    """The ``dc=`` parts at the end of a normalised DN, such as ``dc=example,dc=test``; '' if it doesn't end in one."""
    return F.regexp_extract(dn, r"(?:\A|,)(dc=[^,]*+(?:,dc=[^,]*+)*+)\z", 1)


def search(entries: DataFrame, base: str, attr: str | None = None, value: str | None = None) -> DataFrame:
    """Entries under ``base``; with ``attr``, only those carrying it (equal to ``value`` ignoring case)."""
    found = entries.where(under_base(F.col("dn"), base))
    if attr is not None:
        values = F.col("attrs").getItem(attr.lower())
        if value is None:
            found = found.where(values.isNotNull())
        else:
            found = found.where(F.exists(values, lambda v: F.lower(v) == F.lit(value.lower())))
    return found


def uid_index(entries: DataFrame) -> DataFrame:
    """Per lower-cased uid value: entries carrying it, distinct normalised DNs, first file_id."""
    uids = entries.select("file_id", normalise_dn(F.col("dn")).alias("ndn"),
                          F.explode(F.array_distinct(F.transform(F.col("attrs").getItem("uid"), F.lower))).alias("uid"))
    return uids.groupBy("uid").agg(F.count(F.lit(1)).alias("entries"),
                                   F.count_distinct("ndn").alias("dns"),
                                   F.min("file_id").alias("first_file_id"))


def first_per_dn(entries: DataFrame, order: list[str], priority: Column | None = None) -> DataFrame:
    """One row per normalised DN: the entry first in ``order`` (after ``priority``), and copies.

    A partially aggregated ``min_by``: a DN repeated in many files never
    gathers its entries in one task.
    """
    rank = F.struct(*([priority] if priority is not None else []), *[F.col(c) for c in order])
    return (entries.withColumn("_ndn", normalise_dn(F.col("dn")))
                   .groupBy("_ndn")
                   .agg(F.min_by(F.struct("file_id", "entry_no", "attrs"), rank).alias("_w"),
                        F.sum("copies").alias("copies"))
                   .select(F.col("_ndn").alias("dn"), "_w.file_id", "_w.entry_no", "_w.attrs", "copies"))


def _published(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest finished merge under ``root``, if there is any."""
    try:
        merges = spark.read.schema("number long, folder string").parquet(f"{root}/merges")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return merges.agg(F.max_by("folder", "number")).first()[0]


def merge_into(spark: SparkSession, root: str, files: DataFrame, parse) -> DataFrame:
    """Merge LDIF files into the directory table kept under ``root``; returns the new table.

    Files whose path was merged before are left out, so loading them again
    changes nothing. Entries already in the table are never replaced: existing
    DNs keep their entry and only new files' copies are added.

    A merge writes the table and the paths in it to a folder of its own, then
    adds one row that names the folder to ``root/merges``. Until that row is
    there, readers see the table of the merge before, and a merge that stopped
    half-way is done again from the start. Merges must not run side by side.
    """
    before = _published(spark, root)
    new_files = files
    if before is not None:
        current, loaded = spark.read.parquet(f"{root}/{before}/entries"), spark.read.parquet(f"{root}/{before}/files")
        new_files = files.join(loaded, files["path"].eqNullSafe(loaded["path"]), "left_anti")
        if new_files.isEmpty():
            return current
    incoming = parse(new_files).select("dn", "file_id", "entry_no", "attrs", F.lit(1).cast("bigint").alias("copies"),
                                       F.lit(1).alias("_prio"), "path")
    paths = new_files.select("path").distinct()
    if before is not None:
        incoming = current.withColumns({"_prio": F.lit(0), "path": F.lit("")}).unionByName(incoming)
        paths = loaded.union(paths)
    folder = f"merge-{uuid.uuid4().hex}"
    first_per_dn(incoming, ["path", "entry_no"], F.col("_prio")).write.parquet(f"{root}/{folder}/entries")
    paths.write.parquet(f"{root}/{folder}/files")
    number = 1 if before is None else spark.read.parquet(f"{root}/merges").agg(F.max("number")).first()[0] + 1
    (spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"))
     .coalesce(1).write.mode("append").parquet(f"{root}/merges"))
    return spark.read.parquet(f"{root}/{folder}/entries")


def entry_changes(entries: DataFrame) -> DataFrame:
    """Every attribute value added to or removed from a DN's entry since the entry before it.

    ``entries`` has path, file_id, entry_no, dn and attrs; that is also the
    order of a DN's history. Values form sets: order and repeats don't matter.
    """
    def pairs(attrs: str) -> Column:
        return F.flatten(F.transform(F.map_entries(attrs), lambda e: F.transform(
            e["value"], lambda v: F.struct(e["key"].alias("attribute"), v.alias("value")))))

    named = entries.withColumn("dn", normalise_dn(F.col("dn")))
    history = Ordered(named, ["dn"], ["path", "file_id", "entry_no"]).with_previous(["attrs"]).result()
    sets = history.where("previous.attrs is not null").select(
        "dn", "file_id", "entry_no", pairs("attrs").alias("now"), pairs("previous.attrs").alias("before"))
    changed = F.explode(F.array(F.struct(F.array_except("now", "before").alias("pairs"), F.lit("added").alias("change")),
                                F.struct(F.array_except("before", "now").alias("pairs"), F.lit("removed").alias("change"))))
    return (sets.select("dn", "file_id", "entry_no", changed.alias("c"))
            .select("dn", "file_id", "entry_no", F.explode("c.pairs").alias("p"), "c.change")
            .select("dn", "file_id", "entry_no", "p.attribute", "p.value", "change"))
