"""Text outputs: count lines and compaction of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import tsv_line, tuple_line


def render_counts(counts: DataFrame, style: str = "tsv") -> DataFrame:
    """One text line per (word, count): ``tsv`` (word TAB n) or ``tuple`` (('word', n))."""
    if style == "tsv":
        line = tsv_line(F.col("word"), F.col("count"))
    elif style == "tuple":
        line = tuple_line(F.col("word"), F.col("count"))
    else:
        raise ValueError(f"unknown count line style {style!r}")
    return counts.select(line.alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as text files (one line per row)."""
    lines.write.mode("errorifexists").text(path)


def write_counts(counts: DataFrame, path: str, style: str = "tsv") -> DataFrame:
    """Render and write count lines; returns the lines read back from ``path``."""
    write_lines(render_counts(counts, style), path)
    return counts.sparkSession.read.text(path)


def compact_by_key(df: DataFrame, path: str, key: str, order_by: list[str],
                   schema: T.StructType | None = None) -> DataFrame:
    """Rewrite a dataset as one Parquet file per ``key`` value, rows sorted by ``order_by``.

    Rows are hash-partitioned on ``key`` so each key lands in exactly one
    writer task, sorted within the task, and written with ``partitionBy(key)``
    (one folder, one file per key). Returns the rows read back.
    """
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (df.repartition(int(n), key)
       .sortWithinPartitions(key, *order_by)
       .write.mode("errorifexists").partitionBy(key).parquet(path))
    return read_compacted(df.sparkSession, path, schema or df.schema)


def compact_text_files(df: DataFrame, path: str, key: str, order_by: list[str], col: str = "value") -> None:
    """Write the ``col`` lines as plain text, one file per ``key`` value, lines in ``order_by`` order."""
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (df.select(key, col, *order_by).repartition(int(n), key)
       .sortWithinPartitions(key, *order_by).select(key, col)
       .write.mode("errorifexists").partitionBy(key).option("lineSep", "\n").text(path))


def read_compacted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a ``compact_by_key`` output with the declared schema (no type inference of keys)."""
    return spark.read.schema(schema).parquet(path)


def merge_parts(df: DataFrame, path: str, order_by: list[str] | None = None, files: int = 1,
                fmt: str = "parquet") -> None:
    """Rewrite a dataset's many part files as ``files`` files.

    With ``order_by`` the rows are range-partitioned on it, so file k holds
    the k-th slice of the order, and sorted within each file; without it the
    rows are spread evenly. CSV output gets one header per file.
    """
    if order_by:
        out = df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by)
    else:
        out = df.repartition(files)
    writer = out.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    writer.save(path)
