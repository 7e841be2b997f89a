"""Words and word shingles of Arrow text columns, hashed without a Python loop per word.

A word is a run of characters other than the space and U+0009 to U+000D.
ASCII capitals count as small letters.  Texts are taken whole; a column is
worked through in slices of a megabyte, so memory follows the longest
single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_random = np.random.default_rng(20261001)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES[_IS_SPACE] = 0
_WORD_FACTORS = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_SHORT_TAGS = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64)
_POWER = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; a null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def slices(lengths: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes each, and one row at least."""
    ends = np.cumsum(lengths)
    first, done = 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, last
        first, done = last, int(ends[last - 1])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, in order, and each row's first word (with the total at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] |= inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.multiply.accumulate(np.full(int(spans.max()) + 1, _POWER))
    values = _BYTE_VALUES[data[starts[0] :]] * powers[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct hashed shingles of each text, for one slice of rows after the other.

    Yields (first row, end row, shingles, offsets): the sorted shingles of row
    ``first + i`` are ``shingles[offsets[i]:offsets[i + 1]]``.  A text of
    fewer than five words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    data, offsets = text_bytes(column)
    for first, last in slices(np.diff(offsets)):
        base = offsets[first]
        words, at = word_hashes(data[base : offsets[last]], offsets[first : last + 1] - base)
        counts = np.diff(at)
        sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        starts = np.repeat(at[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        hashed = np.zeros(len(starts), np.uint64)
        for k in range(SHINGLE_WORDS):
            hashed += padded[starts + k] * _WORD_FACTORS[k]
        for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
            own = words[at[row] : at[row + 1]]
            own = np.append(own * _WORD_FACTORS[: len(own)], _SHORT_TAGS[len(own)])
            hashed[bounds[row]] = own.sum()
        hashed = mix(hashed)
        for a, b in zip(bounds[:-1], bounds[1:]):
            hashed[a:b].sort()
        fresh = np.ones(len(hashed), dtype=bool)
        fresh[1:] = hashed[1:] != hashed[:-1]
        fresh[bounds[:-1][sizes > 0]] = True
        kept = np.concatenate([[0], np.cumsum(fresh)])
        yield first, last, hashed[fresh], kept[bounds]
