"""Hashes of words and word shingles, computed for whole Arrow batches at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. A word's hash is a polynomial in its bytes, taken
from running sums over the batch, so no Python object is made for any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x5851F42D4C957F2D
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of several texts in order; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `size` text bytes; a longer text stands alone."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    block = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    rising = np.full(n, _BASE, np.uint64)
    falling = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    return np.concatenate([one, np.cumprod(rising)]), np.concatenate([one, np.cumprod(falling)])


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text begins and the last one ends."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, blank: np.ndarray = _BLANK) -> Words:
    """Hash and byte span (within the batch's text) of every word; null has no words.

    `blank` tells for each of the 256 byte values whether it parts words.
    """
    data, edges = _text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(edges), np.int64))
    inner = ~blank[data]
    begins, stops = inner.copy(), inner.copy()
    begins[1:] &= ~inner[:-1]
    stops[:-1] &= ~inner[1:]
    heads = edges[:-1][edges[:-1] < len(data)]
    begins[heads] = inner[heads]
    tails = edges[1:][edges[1:] > 0] - 1
    stops[tails] = inner[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    rising, falling = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * rising[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * falling[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, edges))


class WordLines(NamedTuple):
    """For each word: whether it has a digit, and its line, counted over the batch."""

    any_digit: np.ndarray
    line: np.ndarray
    #: The line in which each text begins, counted alike.
    first_line: np.ndarray


def word_lines(texts: pa.Array, found: Words) -> WordLines:
    data, edges = _text_bytes(texts)
    numerals = np.r_[0, np.cumsum((data >= 48) & (data <= 57))]
    breaks = np.r_[0, np.cumsum(data == 10)]
    return WordLines(numerals[found.ends] > numerals[found.starts], breaks[found.starts], breaks[edges[:-1]])


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive words; runs may cross texts."""
    n = max(0, len(hashes) - width + 1)
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = mixed(total + hashes[i : i + n]) * np.uint64(_MULTIPLIERS[i % 5])
    return mixed(total)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than `width` are one shingle."""
    found = words(texts)
    runs = windows(found.hashes, width)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        else:
            yield windows(found.hashes[a:b], b - a) if b > a else runs[:0]
