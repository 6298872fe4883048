"""LDIF directory exports to a table of entries and back.

Spark SQL built-ins parse and render; Python only cuts large files at record
borders. Each input row is one LDIF file (``file_id``, ``path``, ``content``). Parsing:
CRLF counts as LF; a line starting with one space continues the previous line;
'#' lines are comments; records are separated by blank lines, and a record
without a ``dn`` line (such as ``version: 1``) is not an entry. Every other
line splits at its first ':' into name and value; '::' marks a base64 value
(UTF-8 text); values are stripped of surrounding spaces. Attribute names are
lower-cased and repeated attributes keep all values in file order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PIECE_BYTES, BLOCK_BYTES = 64 << 20, 1 << 20


def _name(line: Column) -> Column:
    return F.lower(F.trim(F.substring_index(line, ":", 1)))


def _value(line: Column) -> Column:
    rest = F.substr(line, F.length(F.substring_index(line, ":", 1)) + F.lit(2), F.length(line))
    b64 = rest.startswith(":")
    coded = F.trim(F.substr(rest, F.lit(2), F.length(rest)))
    # A picture or other binary value is no text and stays in base64.
    decoded = F.coalesce(F.try_validate_utf8(F.try_to_binary(coded, F.lit("base64")).cast("string")), coded)
    return F.trim(F.when(b64, decoded).otherwise(rest))


def parse_entries(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per entry: ``keep`` columns, entry_no (1-based within the file), dn, attrs."""
    text = F.regexp_replace(F.regexp_replace(F.col(content), "\r\n", "\n"), "\n ", "")
    records = F.transform(F.split(text, "\n\n+"),
                          lambda rec: F.filter(F.split(rec, "\n"),
                                               lambda ln: (ln != "") & ~ln.startswith("#") & ln.contains(":")))
    entries = F.filter(records, lambda lines: F.exists(lines, lambda ln: _name(ln) == "dn"))
    exploded = files.select(*keep, F.posexplode(entries).alias("_pos", "_lines"))
    pairs = F.transform(F.col("_lines"), lambda ln: F.struct(_name(ln).alias("k"), _value(ln).alias("v")))
    with_pairs = exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("entry_no"), pairs.alias("_pairs"))
    attrs_only = F.filter(F.col("_pairs"), lambda p: p["k"] != "dn")
    keys = F.array_distinct(F.transform(attrs_only, lambda p: p["k"]))
    attrs = F.map_from_arrays(keys, F.transform(
        keys, lambda k: F.transform(F.filter(attrs_only, lambda p: p["k"] == k), lambda p: p["v"])))
    dn = F.filter(F.col("_pairs"), lambda p: p["k"] == "dn")[0]["v"]
    return with_pairs.select(*keep, "entry_no", dn.alias("dn"), attrs.alias("attrs"))


def read_ldif_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every ``*.ldif`` file below ``path`` as (file_id, path, content); file_id hashes the path."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                  .option("pathGlobFilter", "*.ldif").load(path)
                  .select("path", F.decode("content", "UTF-8").alias("content")))
    return files.select(F.xxhash64("path").alias("file_id"), "path", "content")


class _Piece(InputPartition):
    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


# What separates two records, up to the next record's first byte. A line that starts with a space continues a record.
_BORDER = re.compile(rb"\n(?:\r?\n)+[^\r\n ]")


def _next_border(stream, start: int) -> int:
    """Where the first record begins whose separator starts at ``start`` or later; the file's end if none does."""
    if not start:
        return 0
    stream.seek(start)
    held = b""
    while block := stream.read(BLOCK_BYTES):
        held += block
        if found := _BORDER.search(held):
            return stream.tell() - len(held) + found.end() - 1
        held = held[len(held.rstrip(b"\r\n")):]
    return stream.tell()


class LdifReader(DataSourceReader):
    """Reads files in pieces of about ``piece_bytes``; both neighbours of a cut move it to the same record border."""

    def __init__(self, options: dict[str, str]):
        self.path, self.piece_bytes = options["path"], int(options.get("piece_bytes", PIECE_BYTES))

    def partitions(self) -> list[_Piece]:
        store, root = fs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(root, recursive=True))
                 if f.type == fs.FileType.File and f.extension == "ldif" and f.base_name[0] not in "._"]
        return [_Piece(f.path, start, min(start + self.piece_bytes, f.size))
                for f in sorted(files, key=lambda f: f.path) for start in range(0, f.size, self.piece_bytes)]

    def read(self, piece: _Piece) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(piece.path) as stream:
            end, start = _next_border(stream, piece.end), _next_border(stream, piece.start)
            stream.seek(start)
            held = b""
            while start < end:
                held += stream.read(min(BLOCK_BYTES, end - start))
                start = stream.tell()
                cut = len(held) if start == end else max((m.end() - 1 for m in _BORDER.finditer(held)), default=0)
                if cut:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([piece.path]), pa.array([piece.start]), pa.array([held[:cut]], pa.binary())],
                        names=["path", "piece", "content"])
                    held = held[cut:]


class LdifFiles(DataSource):
    """Spark data source ``ldif``: whole records of the ``*.ldif`` files below the path, many to a row."""

    @classmethod
    def name(cls) -> str:
        return "ldif"

    def schema(self) -> str:
        return "path string, piece long, content binary"

    def reader(self, schema) -> LdifReader:
        return LdifReader(self.options)


def read_ldif_entries(spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Entries (path, entry_no, dn, attrs) of every ``*.ldif`` file below ``path``; several tasks share a large file.

    Tasks number the entries of their piece on their own. A table with one row
    for each piece says how many entries the file has before it.
    """
    spark.dataSource.register(LdifFiles)
    pieces = spark.read.format("ldif").option("piece_bytes", piece_bytes).load(path)
    # These numbers rise by one from entry to entry inside a piece, as one task reads it in order.
    found = (parse_entries(pieces.withColumn("content", F.decode("content", "UTF-8")), keep=("path", "piece"))
             .withColumn("_number", F.monotonically_increasing_id()))
    sizes = found.groupBy("path", "piece").agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("path").orderBy("piece")) - F.col("_size")
    shifts = sizes.select("path", "piece", (before - F.col("_first") + 1).alias("_shift"))
    return found.join(shifts, ["path", "piece"]).select(
        "path", (F.col("_number") + F.col("_shift")).cast("int").alias("entry_no"), "dn", "attrs")


def _line(name: Column, value: Column) -> Column:
    """``name: value``, or ``name:: base64`` where LDIF does not allow the value as plain text."""
    plain = value.rlike(r"\A(?![ :<])[\x01-\x09\x0B\x0C\x0E-\x7F]*(?<! )\z")
    return F.concat(name, F.when(plain, F.concat(F.lit(": "), value))
                    .otherwise(F.concat(F.lit(":: "), F.base64(F.encode(value, "UTF-8")))), F.lit("\n"))


def render_entry(dn: Column, attrs: Column) -> Column:
    """An entry as an LDIF record with the blank line that ends it; attributes and values keep their order."""
    lines = F.flatten(F.transform(F.map_entries(attrs), lambda a: F.transform(a["value"], lambda v: _line(a["key"], v))))
    return F.concat(_line(F.lit("dn"), dn), F.array_join(lines, ""), F.lit("\n"))
