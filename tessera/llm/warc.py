"""WARC archives: written by Spark's own text writer, read through a Python data source."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from tessera.sources.tables import read_table, run_dir

PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def base32_sha1(data: Column) -> Column:
    """Bare upper-case base32 of the SHA-1 digest, as archives write it."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, first, n), 16, 32), n * 4 // 5, "0")
             for first, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Write one WARC/1.1 record per page below ``path``, in files compressed by ``compression`` ("gzip" or "none").

    The payload is the page's text in UTF-8 after a short HTTP header; NULL is
    empty. Of pages with equal payloads of at least ``revisit_bytes`` bytes the
    one with the smallest id is a response; the others are revisits without
    payload that refer to it. Smaller ones are all responses, and so are rows
    that repeat the smallest id, and equal payloads none of which has an id. A
    page without id gets the record id of ``<urn:page:>``. A NULL address has no
    target header; control characters in one become ``%20``. Other columns are
    not looked at.
    """
    page = (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(payload_col, F.lit("")).alias("body"))
            .withColumn("size", F.octet_length("body").cast("long"))
            .withColumn("digest", base32_sha1(F.encode("body", "UTF-8"))))
    first = (page.filter(F.col("size") >= revisit_bytes).groupBy("digest", "size")
             .agg(F.min("id").alias("first_id"), F.count("*").alias("pages")).filter("pages > 1").drop("pages"))
    record = (page.join(first, ["digest", "size"], "left")
              .withColumn("again", F.coalesce(~F.col("first_id").eqNullSafe(F.col("id")) & F.col("first_id").isNotNull(),
                                              F.lit(False))))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(F.col("again"), "").otherwise(F.col("body")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    only_again = lambda value: F.when(F.col("again"), value)
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        only_again(F.concat(F.lit("WARC-Refers-To: "), urn("first_id"))),
        only_again(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    # A record ends in two line breaks, which is what the writer puts between rows.
    (record.withColumn("block", block).select(F.concat(header, F.lit("\r\n\r\n"), F.col("block")))
     .write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path))


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def _header(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name; the first line is under ''."""
    fields = {"": stream.readline().decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


class WarcReader(DataSourceReader):
    """Reads headers first; what the filters exclude or nobody asked for is skipped, not decoded."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.allowed: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality with header values; Spark applies the rest."""
        headers = {"record_type", "record_id", "target_uri", "refers_to"}
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in headers:
                values = set(f.value) if isinstance(f, In) else {f.value}
                name = f.attribute[0]
                self.allowed[name] = self.allowed.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[_Files]:
        """Whole files, packed to about ``PARTITION_BYTES`` each."""
        store, root = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(root)
        found = [info] if info.type == fs.FileType.File else store.get_file_info(fs.FileSelector(root, recursive=True))
        groups, held = [[]], 0
        for f in sorted(found, key=lambda f: f.path):
            if f.type != fs.FileType.File or f.base_name[0] in "._" or not f.size:
                continue
            if groups[-1] and held + f.size > PARTITION_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(f.path)
            held += f.size
        return [_Files(g) for g in groups]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        names = ["record_type", "record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        rows, held = [], 0
        for path in partition.paths:
            stored = store.open_input_file(path)
            with stored, io.BufferedReader(gzip.GzipFile(fileobj=stored) if path.endswith(".gz") else stored, 1 << 18) as stream:
                for row in self._records(stream):
                    rows.append(row)
                    held += 200 + len(row[-1] or b"")
                    if held > BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
        if rows:
            yield batch(rows)

    def _records(self, stream: io.BufferedReader) -> Iterator[tuple]:
        while stream.peek(1):
            head = _header(stream)
            if not head[""]:
                continue
            end = stream.tell() + int(head["content-length"])
            row = {"record_type": head.get("warc-type"), "record_id": head.get("warc-record-id"),
                   "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to")}
            if all(row[name] in values for name, values in self.allowed.items()):
                size, payload = end - stream.tell(), None
                if head.get("content-type", "").startswith("application/http") and size:
                    length = _header(stream).get("content-length")
                    size = end - stream.tell() if length is None else int(length)
                if self.payload and row["record_type"] != "revisit":
                    payload = stream.read(end - stream.tell())
                yield (*row.values(), head.get("warc-payload-digest", "").removeprefix("sha1:") or None, size, payload)
            stream.seek(end + 4)


class WarcDataSource(DataSource):
    """``spark.read.format("warc")``; option ``payload`` is "false" to leave payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the WARC files below ``path``, with payloads only if asked for; ``*.gz`` files are unpacked.

    Turns on filter push-down for Python data sources in this session.
    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of revisits.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def measured(records: DataFrame) -> DataFrame:
    """Size and digest of every payload as it lies in the archive, and whether the header's digest agrees (``intact``).

    Records without a payload, such as revisits, keep what their headers say;
    their ``intact`` is NULL.
    """
    digest = base32_sha1(F.col("payload"))
    return records.withColumns({
        "payload_bytes": F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes"),
        "payload_digest": F.coalesce(digest, "payload_digest"),
        "intact": digest == F.col("payload_digest")})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold of each, measured on the payloads."""
    path = run_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return measured(read_warc(spark, path)).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri", "intact")
