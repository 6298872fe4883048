"""Directory exports (``directory_files``: one LDIF file per row) as tables of entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import directory as ops
from tessera.sources.ldif import parse_entries, read_ldif_entries, render_entry
from tessera.sources.stored_files import write_joined
from tessera.sources.tables import read_table, run_dir

SEARCH_BASE = "dc=example,dc=test"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_files")


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every file: file_id, entry_no, dn, attrs."""
    return parse_entries(_files(spark, data_dir))


def directory_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk-load all LDIF files into an entries table; returns the table read back."""
    out = out_dir or run_dir(spark, "directory_ingest")
    entries(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def directory_merge_entries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all exported entries into the directory table at ``root``, first DN occurrence winning."""
    target = root or run_dir(spark, "directory")
    return ops.merge_into(spark, target, _files(spark, data_dir),
                          lambda f: parse_entries(f, keep=("file_id", "path")))


def directory_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged directory as one LDIF file per organisation, ordered by DN; returns the entries read back.

    The files suit another directory server's import. Exporting again to
    ``out_dir`` replaces them.
    """
    out = out_dir or run_dir(spark, "directory_export")
    merged = directory_merge_entries(spark, data_dir)
    organisation = ops.organisation(F.col("dn"))
    # Names that storage may refuse are percent-encoded, very long ones hashed; no two organisations share one.
    encoded = F.when(organisation.rlike(r"\A[a-z0-9=,. _-]+\z"), organisation).otherwise(F.url_encode(organisation))
    name = (F.when(organisation == "", "others").when(F.length(encoded) > 200, F.sha2(organisation, 256)).otherwise(encoded))
    write_joined(merged.select("dn", F.concat(name, F.lit(".ldif")).alias("name"),
                               render_entry(F.col("dn"), F.col("attrs")).alias("content")), out, ["dn"])
    return read_ldif_entries(spark, out).select(organisation.alias("organisation"), "entry_no", "dn", "attrs")


def directory_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries at or below dc=example,dc=test (case and separator spaces ignored), with their uid."""
    found = ops.search(entries(spark, data_dir), SEARCH_BASE)
    return found.select("file_id", "entry_no", "dn", F.element_at(F.col("attrs").getItem("uid"), 1).alias("uid"))


def directory_uid_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased uid value: entries, distinct DNs and the first file carrying it."""
    return ops.uid_index(entries(spark, data_dir))


def directory_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute values added to or removed from every entry between one export and the next."""
    return ops.entry_changes(parse_entries(_files(spark, data_dir), keep=("file_id", "path")))
