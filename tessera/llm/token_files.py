"""Token ids in compressed binary files: byte planes, zstandard and a chunk index.

A ``.tok`` file is a row of parts, each followed by one line feed:

* chunks: ``CHUNK_IDS`` ids (the last one fewer) as little-endian 32-bit
  integers, transposed so that all first bytes come first, then all second
  bytes and so on; each of the four planes is one zstandard frame;
* the index: a zstandard frame of JSON with the number of ids, for every chunk
  its offset, its number of ids and the lengths of its planes, and for every
  document its id, first position and number of ids;
* the footer: the length of the index, 8 bytes little-endian, and ``TESSTOK1``.

Spark writes and reads the files, so they can lie in any store that Spark
reaches, and a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import json
import os
import sys
import types
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import slices, split_words, text_buffers
from tessera.sources.tables import read_table, run_dir

CHUNK_IDS = 1 << 18
MAGIC = b"TESSTOK1"
CACHED_WORDS = 2_000_000


def pack_chunk(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of up to ``CHUNK_IDS`` ids."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.ZstdCompressor(level=1).compress(plane.tobytes()) for plane in planes]


def unpack_chunk(planes: list[bytes], n: int) -> np.ndarray:
    raw = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p, max_output_size=max(n, 1)), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(raw, axis=1)).view("<u4").ravel()


class _Words:
    """Ids of the distinct words met so far, found by sorted hashes.

    The tokenizer splits at white space before anything else, so a text's ids
    are those of its words in order, and each word needs to be encoded once.
    Its added tokens are the exception: they may span words and depend on case,
    so texts next to one are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        self.added = [token["content"].encode().lower() for token in settings["added_tokens"]]
        self.fold = '"Lowercase"' in json.dumps(settings["normalizer"])
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.start, self.length, self.uses = (np.zeros(0, dtype=t) for t in (np.int64, np.int32, np.int32))
        self.ids = np.zeros(0, dtype=np.uint32)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        return np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(lengths.sum())), lengths

    def _forget_rare(self) -> None:
        """Keep the words that were used more often than the median one."""
        kept = np.flatnonzero(self.uses > np.median(self.uses)) if len(self.uses) else np.zeros(0, dtype=np.int64)
        length = self.length[kept].astype(np.int64)
        begin = np.cumsum(length) - length
        self.ids = self.ids[np.arange(int(length.sum())) + np.repeat(self.start[kept] - begin, length)]
        self.hashes, self.start, self.length, self.uses = self.hashes[kept], begin, self.length[kept], self.uses[kept]

    def add(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words by rising hash."""
        ids, length = self._encoded(words)
        start = len(self.ids) + np.cumsum(length, dtype=np.int64) - length
        place = np.searchsorted(self.hashes, hashes)
        self.start, self.length = np.insert(self.start, place, start), np.insert(self.length, place, length)
        self.uses, self.hashes = np.insert(self.uses, place, 0), np.insert(self.hashes, place, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.hashes, hashes)
        known = place < len(self.hashes)
        known[known] = self.hashes[place[known]] == hashes[known]
        return known

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and the number of ids of each."""
        raw, _ = text_buffers(texts)
        lower = raw.tobytes().lower()
        if any(token in lower for token in self.added):
            ids, length = self._encoded([text or "" for text in texts.to_pylist()])
            return np.insert(ids, np.cumsum(length), end_id), length.astype(np.int64) + 1
        words = split_words(texts, fold=self.fold)
        codes, distinct = pd.factorize(words.hash, sort=True)
        if len(self.hashes) + len(distinct) > CACHED_WORDS:
            self._forget_rare()
        new = np.flatnonzero(~self._known(distinct))
        if len(new):
            first = np.empty(len(distinct), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            self.add(distinct[new], [raw[words.start[j]:words.end[j]].tobytes().decode() for j in first[new].tolist()])
        place = np.searchsorted(self.hashes, distinct)
        self.uses[place] += 1
        place = place[codes]
        length = self.length[place].astype(np.int64)
        # Ids of a word go to one stretch of the output; documents leave room for their end.
        begin = np.cumsum(length) - length + words.row
        counts = np.bincount(words.row, weights=length, minlength=len(texts)).astype(np.int64) + 1
        out = np.full(int(counts.sum()), end_id, dtype=np.uint32)
        step = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        out[np.repeat(begin, length) + step] = self.ids[np.repeat(self.start[place], length) + step]
        return out, counts


def _words_of(tokenizer_file: str) -> _Words:
    """The worker process's own store, so that its later tasks need not encode known words again."""
    store = sys.modules.setdefault("_tessera_token_words", types.ModuleType("_tessera_token_words"))
    if getattr(store, "file", None) != tokenizer_file:
        store.file, store.words = tokenizer_file, _Words(tokenizer_file)
    return store.words


def _packed(tokenizer_file: str, end_id: int, chunk_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words_of(tokenizer_file)
        part = lambda *data: pa.RecordBatch.from_arrays([pa.array(data, pa.binary())], names=["part"])
        rest, offset, written = np.empty(0, dtype=np.uint32), 0, 0
        doc_ids, counts, chunks = [], [], []

        def chunk(ids):
            nonlocal offset, written
            planes = pack_chunk(ids)
            chunks.append([offset, len(ids), [len(p) for p in planes]])
            offset, written = offset + sum(map(len, planes)) + 1, written + len(ids)
            return part(b"".join(planes))

        for batch in batches:
            for first, last in slices(batch.column(1)):
                ids, per_doc = words.encode(batch.column(1).slice(first, last - first), end_id)
                doc_ids += batch.column(0).slice(first, last - first).to_pylist()
                counts += per_doc.tolist()
                rest = np.concatenate([rest, ids])
                while len(rest) >= chunk_ids:
                    yield chunk(rest[:chunk_ids])
                    rest = rest[chunk_ids:]
        if not doc_ids:
            return
        if len(rest):
            yield chunk(rest)
        index = zstandard.ZstdCompressor().compress(json.dumps(
            {"n_ids": written, "chunks": chunks, "doc_id": doc_ids, "n_tokens": counts}).encode())
        yield part(index, len(index).to_bytes(8, "little") + MAGIC)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2, chunk_ids: int = CHUNK_IDS, sort: bool = True) -> None:
    """Encode whole texts and write their ids to ``.tok`` files below ``path``, in ascending id order.

    Without ``sort``, texts stay in the order in which ``docs`` has them, such
    as that of a shuffled mix, and each of its partitions becomes a file.

    Every text is followed by ``end_id``. Files are ranges of ids and sort by
    name as their documents do. NULL texts are empty, NULL ids come first, and
    rows with equal ids follow each other. An empty table writes no ids. Other
    columns are not looked at.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if sort:
        texts = texts.repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id")
    parts = texts.mapInArrow(_packed(tokenizer_file, end_id, chunk_ids), "part binary")
    # The text writer adds nothing but the line feed after each part.
    parts.select(F.col("part").cast("string")).write.option("lineSep", "\n").text(path)


class TokenFile(NamedTuple):
    """An opened ``.tok`` file: its index and its bytes."""

    index: dict
    data: bytes

    @classmethod
    def open(cls, data: bytes) -> TokenFile:
        footer = data[-17:-1]
        if footer[8:] != MAGIC:
            raise ValueError("not a token file: its last bytes are missing or wrong")
        end = len(data) - 18
        start = end - int.from_bytes(footer[:8], "little")
        return cls(json.loads(zstandard.ZstdDecompressor().decompress(data[start:end])), data)

    def chunk(self, k: int) -> np.ndarray:
        """Ids of chunk ``k`` alone."""
        at, n, lengths = self.index["chunks"][k]
        planes = []
        for length in lengths:
            planes.append(self.data[at:at + length])
            at += length
        return unpack_chunk(planes, n)

    def documents(self) -> Iterator[np.ndarray]:
        """Ids of one document after the other; one chunk is unpacked at a time."""
        chunks = (self.chunk(k) for k in range(len(self.index["chunks"])))
        held = np.empty(0, dtype=np.uint32)
        for n in self.index["n_tokens"]:
            parts, missing = [], n
            while missing > len(held):
                parts.append(held)
                missing -= len(held)
                held = next(chunks)
            yield np.concatenate([*parts, held[:missing]])
            held = held[missing:]


def _documents(with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile.open(data.as_py()) if len(data.as_py()) else None
                if file is None:
                    continue
                n = np.array(file.index["n_tokens"], dtype=np.int64)
                columns = [[path] * len(n), file.index["doc_id"], np.cumsum(n) - n, n]
                if not with_ids:
                    sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in file.documents()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip([*columns, sums], [pa.string()] + 4 * [pa.int64()])],
                        names=["file", "doc_id", "first", "n_tokens", "ids_crc32"])
                    continue
                for k, ids in enumerate(file.documents()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c[k]], t) for c, t in zip(columns, [pa.string()] + 3 * [pa.int64()])]
                        + [pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))],
                        names=["file", "doc_id", "first", "n_tokens", "ids"])
    return run


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, doc_id, first, n_tokens, ids) of every document; ``first`` counts from the start of its file."""
    return _files(spark, path).mapInArrow(
        _documents(True), "file string, doc_id long, first long, n_tokens long, ids array<long>")


def token_file_summary(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` covers its ids as little-endian unsigned 32-bit integers.
    """
    found = _files(spark, path).mapInArrow(
        _documents(False), "file string, doc_id long, first long, n_tokens long, ids_crc32 long").checkpoint()
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n_ids"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return found.join(offsets, "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token files and summarise what the files hold.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    path = run_dir(spark, "token_files")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, file)
    return token_file_summary(spark, path)
