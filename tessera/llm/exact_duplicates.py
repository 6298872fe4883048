"""Exact duplicate texts through an extendible-hash index on shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table, run_dir

PREFIX_BITS = 16
BUCKET_KEYS = 1_000_000


def normalised(text: Column) -> Column:
    """Every run of ASCII white space becomes one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def hash_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """(prefix, depth, bucket) for each key prefix in use: the directory of an extendible hash table.

    A bucket starts with all keys. While it holds more than ``bucket_keys``, its
    depth grows by one bit and it splits in two, which doubles the directory
    where it is deepest. All depths are counted at once from one histogram of
    at most ``2 ** PREFIX_BITS`` rows. Keys whose buckets are still overfull at
    the last bit share one, which is only larger.
    """
    top = F.shiftrightunsigned("key", 64 - PREFIX_BITS).alias("prefix")
    histogram = keys.select(top).groupBy("prefix").count()
    levels = histogram.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(PREFIX_BITS))))
    bucket = F.expr(f"shiftright(prefix, {PREFIX_BITS} - depth)")
    fill = (levels.groupBy("depth", bucket.alias("bucket"))
            .agg(F.sum("count").alias("keys"), F.collect_list("prefix").alias("prefixes")))
    return (fill.filter((F.col("keys") <= bucket_keys) | (F.col("depth") == PREFIX_BITS))
            .select("depth", "bucket", F.explode("prefixes").alias("prefix"))
            .groupBy("prefix").agg(F.min(F.struct("depth", "bucket")).alias("place"))
            .select("prefix", "place.depth", "place.bucket"))


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Write the index of all texts to ``path``; return (id, key, text_sha256) of every row.

    The index has one entry per distinct text: its bucket (depth and bits), key,
    SHA-256, smallest id and number of rows. Each bucket is a range of keys that
    one owner task writes in key order. Texts that share a key are compared byte
    by byte and chained, one entry each.
    """
    text = normalised(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"),
                        F.sha2(text, 256).alias("text_sha256")).checkpoint()
    per_key = keyed.groupBy("key").agg(F.count("*").alias("group_size"), F.min("id").alias("keep_id"),
                                       F.min("text_sha256").alias("text_sha256")).checkpoint()
    columns = ["key", "text_sha256", "keep_id", "group_size"]
    shared = per_key.filter("group_size > 1").select("key")
    chained = (docs.select(F.col(id_col).alias("id"), text.alias("normal"))
               .withColumn("key", F.xxhash64("normal")).join(shared, "key", "left_semi")
               .groupBy("key", "normal").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
               .withColumn("text_sha256", F.sha2("normal", 256)))
    entries = per_key.filter("group_size = 1").select(columns).unionAll(chained.select(columns))
    directory = hash_directory(per_key.select("key"), bucket_keys)
    (entries.withColumn("prefix", F.shiftrightunsigned("key", 64 - PREFIX_BITS)).join(directory, "prefix")
     .repartition("depth", "bucket").sortWithinPartitions("depth", "bucket", "key")
     .select("depth", "bucket", *columns).write.parquet(path))
    return keyed


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           index_path: str | None = None, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical after every run of ASCII white space
    became one space; NULL counts as empty. Of equal texts the row with the
    smallest id stays. Rows that repeat an id count towards ``group_size`` and
    get equal results; a NULL id stays only where no equal text has an id. Other
    columns are not looked at. Copies are counted per task before any shuffle,
    so a text with very many copies stays cheap.

    The index is written to ``index_path``, a new folder that all executors
    reach, by default below the session's shared folder.
    """
    path = index_path or run_dir(docs.sparkSession, "exact_duplicates")
    keyed = build_index(docs, path, id_col, text_col, bucket_keys)
    index = docs.sparkSession.read.parquet(path).drop("depth", "bucket")
    return keyed.join(index, ["key", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside, and the one kept of each."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents),
     g AS (SELECT body, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY body)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(body) AS text_sha256
FROM t JOIN g USING (body)
"""
