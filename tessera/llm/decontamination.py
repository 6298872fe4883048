"""Find benchmark items inside training texts with a BM25 index and block-max pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import Words, shingles, slices, split_words
from tessera.sources.tables import read_table

ITEMS_PER_INDEX = 20_000
BLOCK_ITEMS = 16
PASSAGE_WORDS = 64
SHARE = 0.5
OVERLAP = 0.8
K1, B = 1.2, 0.75


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places starts[i] .. starts[i] + counts[i] - 1 for every i, one after the other."""
    total = int(counts.sum())
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(total)


class ItemIndex:
    """Inverted index of benchmark items.

    The impact of a word on an item is its BM25 weight there as a share of the
    weight that the item's own text reaches, so a score is at most 1. Items lie
    in blocks of ``BLOCK_ITEMS``, and every word keeps its largest impact in
    each block and over all.
    """

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        column = pa.array(texts, pa.string())
        words = split_words(column)
        self.item_ids = np.array(item_ids, dtype=np.int64)
        n = len(texts)
        length = np.bincount(words.row, minlength=n)
        self.stride = int(max(PASSAGE_WORDS, length.max(initial=0)))
        self.vocabulary, term = np.unique(words.hash, return_inverse=True)
        pair, count = np.unique(term * max(n, 1) + words.row, return_counts=True)
        self.item, term = pair % max(n, 1), pair // max(n, 1)
        found_in = np.bincount(term, minlength=len(self.vocabulary))
        rarity = np.log(1 + (n - found_in + 0.5) / (found_in + 0.5))
        norm = K1 * (1 - B + B * length / max(length.mean() if n else 1, 1e-9))
        weight = rarity[term] * count * (K1 + 1) / (count + norm[self.item])
        self.impact = weight / np.bincount(self.item, weights=weight, minlength=n)[self.item]
        self.first = np.cumsum(found_in) - found_in
        self.found_in = found_in
        self.most = np.zeros(len(self.vocabulary))
        np.maximum.at(self.most, term, self.impact)
        self.blocks = -(-n // BLOCK_ITEMS)
        cell, of = np.unique(term * max(self.blocks, 1) + self.item // BLOCK_ITEMS, return_inverse=True)
        self.block, self.block_most = cell % max(self.blocks, 1), np.zeros(len(cell))
        np.maximum.at(self.block_most, of, self.impact)
        self.in_blocks = np.bincount(cell // max(self.blocks, 1), minlength=len(self.vocabulary))
        self.first_block = np.cumsum(self.in_blocks) - self.in_blocks
        row, value = shingles(words)
        key = np.unique(np.stack([value, row.astype(np.uint64)]), axis=1)
        self.shingle, self.shingle_item = key[0], key[1].astype(np.int64)
        self.shingles_of = np.bincount(self.shingle_item, minlength=n)

    def candidates(self, words: Words, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, score) of all passages that reach ``share`` of an item's own score.

        Passages of two strides start at every stride, so each item lies whole in
        one. The largest impacts bound a passage's best score, then its best score
        in each block of items; only blocks that may reach the share are scored.
        """
        none = np.empty(0, dtype=np.int64)
        if not len(self.vocabulary) or not len(words.row):
            return none, none, none.astype(float)
        count = np.bincount(words.row)
        place = np.arange(len(words.row)) - np.repeat(np.cumsum(count) - count, count)
        per_row = count // self.stride + 1
        base = np.cumsum(per_row) - per_row
        term = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[term] == words.hash
        own = (base[words.row] + place // self.stride)[known]
        earlier = (place >= self.stride)[known]
        key = np.concatenate([own, own[earlier] - 1]) * len(self.vocabulary) + np.concatenate([term[known], term[known][earlier]])
        key.sort()
        key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
        passage, term = key // len(self.vocabulary), key % len(self.vocabulary)
        bound = np.bincount(passage, weights=self.most[term], minlength=int(per_row.sum()))
        open_ = bound[passage] >= share
        passage, term = passage[open_], term[open_]
        at = _spans(self.first_block[term], self.in_blocks[term])
        cell = np.repeat(passage, self.in_blocks[term]) * self.blocks + self.block[at]
        cells, of = np.unique(cell, return_inverse=True)
        cells = cells[np.bincount(of, weights=self.block_most[at], minlength=len(cells)) >= share]
        may = np.zeros(int(per_row.sum()), dtype=bool)
        may[cells // self.blocks] = True
        passage, term = passage[may[passage]], term[may[passage]]
        at = _spans(self.first[term], self.found_in[term])
        passage, item = np.repeat(passage, self.found_in[term]), self.item[at]
        inside = np.isin(passage * self.blocks + item // BLOCK_ITEMS, cells)
        pairs, of = np.unique(passage[inside] * len(self.item_ids) + item[inside], return_inverse=True)
        score = np.bincount(of, weights=self.impact[at][inside], minlength=len(pairs))
        enough = score >= share
        row = np.searchsorted(base, pairs[enough] // len(self.item_ids), side="right") - 1
        return row, pairs[enough] % len(self.item_ids), score[enough]

    def overlaps(self, words: Words, row: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Share of each item's distinct 5-word shingles that the paired row holds."""
        of_row, value = shingles(Words(*(c[np.isin(words.row, row)] for c in words)))
        low, high = np.searchsorted(self.shingle, value), np.searchsorted(self.shingle, value, side="right")
        hits = np.unique(np.repeat(of_row, high - low) * len(self.shingle) + _spans(low, high - low))
        pair = hits // max(len(self.shingle), 1) * len(self.item_ids) + self.shingle_item[hits % max(len(self.shingle), 1)]
        pair, held = np.unique(pair, return_counts=True)
        wanted = row * len(self.item_ids) + item
        at = np.minimum(np.searchsorted(pair, wanted), max(len(pair) - 1, 0))
        found = np.where(pair[at] == wanted, held[at], 0) if len(pair) else np.zeros(len(row))
        return found / self.shingles_of[item]


MATCHES = "array<struct<item_id: bigint, score: double, overlap: double>>"


def _matches(index: ItemIndex, share: float, overlap: float):
    def run(texts: pa.Array) -> pa.Array:
        found = [[] for _ in range(len(texts))]
        for first, last in slices(texts):
            words = split_words(texts.slice(first, last - first))
            row, item, score = index.candidates(words, share)
            if not len(row):
                continue
            held = index.overlaps(words, row, item)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for r, i, s, h in zip(row.tolist(), item.tolist(), score.tolist(), held.tolist()):
                if h >= overlap:
                    best[r, i] = max(best.get((r, i), (0.0, 0.0)), (s, h))
            for (r, i), (s, h) in best.items():
                found[first + r].append({"item_id": int(index.item_ids[i]), "score": s, "overlap": h})
        return pa.array(found, pa.list_(pa.struct(
            [("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64())])))
    return run


def with_benchmark_matches(docs: DataFrame, items: DataFrame, text_col: str = "text", share: float = SHARE,
                           overlap: float = OVERLAP, items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """Add ``benchmark_matches``: the items of ``items`` (item_id, text) that each whole text holds.

    Candidates come from BM25 scores of the text's passages against the items;
    all that reach ``share`` of an item's own score are checked. A match holds
    at least ``overlap`` of the item's distinct 5-word shingles, question and
    answer alike, ASCII letters in lower case.

    Items without words match nothing, nor do NULL or empty texts. Items that
    repeat are reported each. The item table is the query set: indexes of about
    ``items_per_index`` items are held one at a time, each over all texts.
    """
    items = items.filter("item_id is not null and text is not null").select("item_id", "text")
    passes = items.count() // items_per_index + 1
    matches = []
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        index = ItemIndex([r["item_id"] for r in part], [r["text"] for r in part])
        # Else the planner may search every text twice, once to see whether anything was found.
        search = F.arrow_udf(_matches(index, share, overlap), MATCHES).asNondeterministic()
        matches.append(search(F.col(text_col)))
    return docs.withColumn("benchmark_matches", F.concat(*matches))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, score, overlap) of every benchmark item inside a document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (with_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
            .select("doc_id", F.explode("benchmark_matches").alias("match")).select("doc_id", "match.*"))
