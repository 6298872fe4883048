"""Vectorised word and shingle hashing over Arrow string columns.

A word is a longest run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Whole columns are hashed at once with NumPy, so the cost per document does not
depend on how short it is, and memory is bounded by ``slices``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096
HASH_BITS = 52

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_FACTORS = np.array(
    [0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F],
    dtype=np.uint64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_FOLDED = np.random.default_rng(20).integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT = _FOLDED.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _FOLDED[ord("a"):ord("z") + 1]


# Filled by the tasks that hash text, so that shipping this module stays cheap.
_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for the next slice unless the slice is oversized."""
    known = _powers_of.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= SLICE_BYTES + 1:
            _powers_of[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; NULL rows are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    width = np.int64 if wide else np.int32
    offs = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges of a column that hold at most ``max_bytes`` of text, or one longer row."""
    if len(texts) == 0:
        return
    _, offs = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offs, offs[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_rows, len(texts))
        yield first, last
        first = last


class Words(NamedTuple):
    """Words of a column slice in text order: row, byte range in the slice, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def split_words(texts: pa.Array, between: np.ndarray = _SPACE, fold: bool = True) -> Words:
    """Words of all rows; ``between`` tells for each of the 256 byte values whether it separates words.

    With ``fold``, words that differ only in the case of A to Z have equal hashes.
    """
    raw, offs = text_buffers(texts)
    empty = np.empty(0, dtype=np.int64)
    if len(raw) == 0:
        return Words(empty, empty, empty, empty.astype(np.uint64))
    inside = ~between[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = offs[:-1][offs[:-1] < offs[1:]]
    begins[row_starts] = inside[row_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    row_ends = offs[1:][offs[:-1] < offs[1:]] - 1
    ends[row_ends] = inside[row_ends]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offs, start, side="right") - 1
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    return Words(row, start, end, mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, len(raw))[start]))


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``width`` words; a shorter text is one shingle of all its words."""
    n = len(words.row)
    if n == 0:
        return words.row, words.hash
    count = np.bincount(words.row)
    first = np.cumsum(count) - count
    whole = n - width + 1
    rows = hashes = None
    if whole > 0:
        full = words.row[:whole] == words.row[width - 1:]
        total = np.zeros(whole, dtype=np.uint64)
        for k in range(width):
            total += words.hash[k:k + whole] * _SHINGLE_FACTORS[k]
        rows, hashes = words.row[:whole][full], mix(total[full])
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        sums = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            has = count[short] > k
            sums[has] += words.hash[first[short[has]] + k] * _SHINGLE_FACTORS[k]
        sums = mix(sums + count[short].astype(np.uint64))
        rows = short if rows is None else np.concatenate([rows, short])
        hashes = sums if hashes is None else np.concatenate([hashes, sums])
    if rows is None:
        return words.row[:0], words.hash[:0]
    return rows, hashes


def distinct_shingles(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles per row as (row, hash of ``HASH_BITS`` bits), sorted by row and hash.

    The column must hold at most ``SLICE_ROWS`` rows.
    """
    rows, hashes = shingles(split_words(texts), width)
    keys = (rows.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)
