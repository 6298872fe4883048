"""Keep documents that read like trusted text, by a Kneser-Ney model of word pairs.

Every word is judged by the one before it, from the counts of such pairs in all
trusted texts. The pairs of all documents are dealt over shards, each of which
counts the trusted ones and looks up the others, so no task holds the whole
table. Words outside the vocabulary are spelled by a second Kneser-Ney model,
of order 4 over 32 letter classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, slices, split_words, text_buffers
from tessera.sources.tables import read_table

# The most common words of trusted texts have numbers of 16 bits; two are taken by text edges and all other words.
VOCABULARY = (1 << 16) - 2
EDGE, UNKNOWN = 0, 1
DISCOUNT = 0.75
# Text per shard, in bytes, and the smallest number of shards.
SHARD_BYTES, SHARDS = 1 << 29, 8
SYMBOLS, ORDER = 32, 4
QUANTILE = 0.99


def _classes() -> np.ndarray:
    """Letter class of every byte: white space 0, letters 1-26, digits 27, marks 28-29, other bytes 30-31."""
    classes = np.full(256, 29, dtype=np.int64)
    classes[:33] = 0
    for k in range(26):
        classes[[ord("a") + k, ord("A") + k]] = k + 1
    classes[ord("0"):ord("9") + 1] = 27
    classes[[ord(c) for c in ".,;:!?'\"()-"]] = 28
    classes[128:192], classes[192:] = 30, 31
    return classes


_CLASS = _classes()


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, 4-gram) for every byte of a column; a text starts after spaces."""
    raw, offs = text_buffers(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(offs))
    symbol, place = _CLASS[raw], np.arange(len(raw)) - offs[row]
    gram = symbol.copy()
    for back in range(1, ORDER):
        earlier = np.zeros(len(raw), dtype=np.int64)
        earlier[back:] = symbol[:-back] if len(raw) > back else 0
        gram += np.where(place >= back, earlier, 0) * SYMBOLS ** back
    return row, gram


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS ** ORDER, dtype=np.int64)
    for batch in batches:
        for first, last in slices(batch.column(0)):
            counts += np.bincount(grams(batch.column(0).slice(first, last - first))[1], minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["gram", "n"])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Natural log-probabilities of each last symbol after its context, from counts of shape (32,) * order.

    Orders below the highest use the number of distinct symbols seen before a
    gram in place of its count. Each order discounts counts of one, two and more
    by their own amount and gives what it takes to the order below; the lowest
    one rests on equal shares.
    """
    below = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, counts.ndim + 1):
        c = counts
        for _ in range(counts.ndim - order):
            c = (c > 0).sum(axis=0)
        n = [max(int((c == k).sum()), 1) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        discount = np.array([0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) for k in (1, 2, 3)])
        taken = discount[np.minimum(c, 3)]
        total = c.sum(axis=-1, keepdims=True)
        share = np.where(total > 0, taken.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
        below = (c - taken) / np.maximum(total, 1) + share * below
    return np.log(below)


def fit_model(trusted: DataFrame) -> np.ndarray:
    """Table of log-probabilities by 4-gram, from all texts in the first column of ``trusted``."""
    found = (trusted.mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(SYMBOLS ** ORDER, dtype=np.int64)
    counts[found["gram"].to_numpy(dtype=np.int64)] = found["n"]
    return kneser_ney(counts.reshape((SYMBOLS,) * ORDER)).ravel().astype(np.float32)


class Vocabulary(NamedTuple):
    """Hashes of known words in ascending order, their numbers, and the spelling model for all others."""

    hashes: np.ndarray
    numbers: np.ndarray
    spelling: np.ndarray


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): number of texts that have a word, slice by slice."""
    for batch in batches:
        for first, last in slices(batch.column(0)):
            words = split_words(batch.column(0).slice(first, last - first))
            order = np.lexsort((words.hash, words.row))
            row, word = words.row[order], words.hash[order]
            new = np.ones(len(word), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1])
            word, n = np.unique(word[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


def fit_vocabulary(trusted: DataFrame) -> Vocabulary:
    """The words that most texts in the first column of ``trusted`` have, two at least."""
    found = (trusted.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .filter("n > 1").orderBy(F.desc("n"), "word").limit(VOCABULARY).select("word").toArrow())
    hashes = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order + 2, fit_model(trusted))


def word_pairs(texts: pa.Array, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, pair, spelling) of every word and text end: numbers of the word before and of the word, 16 bits each.

    The spelling is the log-probability of the letters of an unknown word, 0 for
    other words. A text without words has no pairs.
    """
    words = split_words(texts)
    if len(words.row) == 0:
        return words.row, words.row.astype(np.uint32), np.empty(0)
    number = np.full(len(words.row), UNKNOWN)
    if len(known.hashes):
        place = np.minimum(np.searchsorted(known.hashes, words.hash), len(known.hashes) - 1)
        number = np.where(known.hashes[place] == words.hash, known.numbers[place], UNKNOWN)
    gram = grams(texts)[1]
    letters = np.concatenate([[0.0], np.cumsum(known.spelling[gram], dtype=np.float64)])
    space_after = known.spelling[gram[words.end - 1] % SYMBOLS ** (ORDER - 1) * SYMBOLS]
    spelled = np.where(number == UNKNOWN, letters[words.end] - letters[words.start] + space_after, 0.0)
    last = np.flatnonzero(np.append(np.diff(words.row) != 0, True)) + 1
    row, number, spelled = (np.insert(values, last, more) for values, more in (
        (words.row, words.row[last - 1]), (number, EDGE), (spelled, 0.0)))
    before = np.concatenate([[EDGE], number[:-1]])
    return row, (before << 16 | number).astype(np.uint32), spelled


def _count_pairs(known: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(0)):
                pair, n = np.unique(word_pairs(batch.column(0).slice(first, last - first), known)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int32)), pa.array(n)], names=["pair", "n"])
    return run


class Neighbours(NamedTuple):
    """By word number: how often a word comes first in a pair, with how many others, and its share of all pairs as second."""

    times: np.ndarray
    followers: np.ndarray
    share: np.ndarray


def fit_neighbours(trusted: DataFrame, known: Vocabulary) -> Neighbours:
    """Kneser-Ney's counts of distinct neighbours, over all texts in the first column of ``trusted``."""
    pairs = trusted.mapInArrow(_count_pairs(known), "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    first, second = F.shiftrightunsigned("pair", 16), F.col("pair").bitwiseAND(0xFFFF)
    sides = F.array(F.struct(first.alias("word"), F.col("n").alias("times"), F.lit(1).alias("followers"), F.lit(0).alias("leaders")),
                    F.struct(second.alias("word"), F.lit(0).cast("long").alias("times"), F.lit(0).alias("followers"), F.lit(1).alias("leaders")))
    found = pairs.select(F.inline(sides)).groupBy("word").agg(*[F.sum(c).alias(c) for c in ("times", "followers", "leaders")]).toArrow()
    times, followers, leaders = (np.zeros(len(known.hashes) + 2) for _ in range(3))
    for values, name in ((times, "times"), (followers, "followers"), (leaders, "leaders")):
        values[found["word"].to_numpy()] = found[name].to_numpy()
    return Neighbours(times, followers, (leaders + 1) / (leaders + 1).sum())


# What a shard gets of a text: its key, whether it is trusted, its number of pairs and the spelling of unknown words.
_PART = np.dtype([("key", np.int64), ("trusted", np.bool_), ("pairs", np.int32), ("spelled", np.float32)])
_PAIR = np.dtype(np.uint32)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones and so on, which compress better than whole values."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: np.dtype) -> np.ndarray:
    raw = pa.decompress(packed, decompressed_size=n * kind.itemsize, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(-1, n).T).view(kind).ravel()


def _deal(known: Vocabulary, shards: int):
    """(shard, n, texts, pairs): the pairs of a slice of texts that belong to one shard, n texts in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(2)):
                n = last - first
                row, pair, spelled = word_pairs(batch.column(2).slice(first, n), known)
                shard = (mix(pair.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
                order = np.lexsort((pair, row, shard))
                row, pair, spelled, shard = row[order], pair[order], spelled[order], shard[order]
                cuts = np.searchsorted(shard, np.arange(shards + 1))
                rows = []
                for k in np.flatnonzero(np.diff(cuts)):
                    part = slice(cuts[k], cuts[k + 1])
                    count = np.bincount(row[part], minlength=n)
                    texts = np.zeros(n, dtype=_PART)
                    texts["key"] = batch.column(0).slice(first, n).to_numpy()
                    texts["trusted"] = batch.column(1).slice(first, n).to_numpy(zero_copy_only=False)
                    texts["pairs"], texts["spelled"] = count, np.bincount(row[part], weights=spelled[part], minlength=n)
                    rows.append((k, np.count_nonzero(count), _packed(texts[count > 0]), _packed(pair[part])))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["shard", "n", "texts", "pairs"])
    return run


def _score(near: Neighbours):
    """(key, pairs, total): the log-probability of those pairs of a text that were dealt to a shard.

    A trusted text is judged by the pairs of the others, as an unknown text is.
    """
    def judge(dealt: list[tuple[np.ndarray, bytes]]) -> Iterator[pa.RecordBatch]:
        trusted = [_unpacked(pairs, texts["pairs"].sum(), _PAIR)[np.repeat(texts["trusted"], texts["pairs"])] for texts, pairs in dealt]
        table, counts = np.unique(np.concatenate(trusted), return_counts=True)
        del trusted
        table, counts = np.append(table, np.uint32(0xFFFFFFFF)), np.append(counts, 0)
        for texts, pairs in dealt:
            row = np.repeat(np.arange(len(texts), dtype=np.uint64), texts["pairs"])
            of_text, times = np.unique(row << np.uint64(32) | _unpacked(pairs, len(row), _PAIR), return_counts=True)
            row, pair = (of_text >> np.uint64(32)).astype(np.int64), (of_text & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            place = np.searchsorted(table, pair)
            others = np.where(table[place] == pair, counts[place], 0) - times * texts["trusted"][row]
            before, word = pair >> 16, pair & 0xFFFF
            seen = np.maximum(near.times[before], 1)
            left = np.where(near.times[before] > 0, DISCOUNT * near.followers[before] / seen, 1.0)
            chance = np.maximum(others - DISCOUNT, 0) / seen + left * near.share[word]
            total = np.bincount(row, weights=times * np.log(chance), minlength=len(texts)) + texts["spelled"]
            yield pa.RecordBatch.from_arrays([pa.array(texts["key"]), pa.array(texts["pairs"].astype(np.int64)), pa.array(total)],
                                             names=["key", "pairs", "total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, shard in groupby(rows, itemgetter(0)):
            yield from judge([(_unpacked(texts, n, _PART), pairs) for _, n, texts, pairs in shard])
    return run


def with_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept) of every row of ``docs`` (doc_id, text, lang).

    The model is counted over all documents in ``trusted_ids`` (doc_id), whose
    ids every task gets, so that no text is shuffled to find them. A document is
    kept if its perplexity per word is at most the ``quantile`` of the trusted
    ones in its language; NULL is a language like any other. Where a language
    has no trusted text, and where a text is NULL or has no words, there is
    nothing to judge by and the document is kept.
    """
    marked = docs.select("doc_id", "lang", "text", F.xxhash64("doc_id", "text").alias("key")).join(
        F.broadcast(trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))), "doc_id", "left").withColumn(
        "trusted", F.coalesce("trusted", F.lit(False)))
    trusted = marked.filter("trusted").select("text")
    known = fit_vocabulary(trusted)
    near = fit_neighbours(trusted, known)
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = max(math.ceil(size / SHARD_BYTES), SHARDS)
    totals = (marked.select("key", "trusted", "text").mapInArrow(_deal(known, shards), "shard int, n int, texts binary, pairs binary")
              .repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(_score(near), "key long, pairs long, total double")
              .groupBy("key").agg(F.exp(-F.sum("total") / F.sum("pairs")).alias("perplexity")))
    scored = (marked.select("doc_id", "lang", "trusted", "key").join(totals, "key", "left")
              .select("doc_id", "lang", "trusted", F.round("perplexity", 6).alias("perplexity")).checkpoint())
    limits = (scored.filter("trusted").groupBy(F.col("lang").alias("_lang"))
              .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")))
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept")))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether it is kept."""
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    return with_quality(read_table(spark, data_dir, "documents"), trusted)
