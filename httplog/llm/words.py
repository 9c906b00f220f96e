"""Words of many texts at once, as arrays.

A word is a run of characters other than ASCII white space, with A-Z in lower
case.  Both only concern single bytes of UTF-8, so whole batches are cut and
hashed with numpy, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken together up to this many bytes, which bounds the arrays.
PIECE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
_EXACT[_SPACE] = 0
_VALUE = _EXACT.copy()
_VALUE[0x41:0x5B] += np.uint64(32)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, for n places at least."""
    if len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES)
        for i, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the bounds of each; a null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[slice]:
    """Runs of texts of about ``size`` bytes together, longer only for a single text."""
    return runs(buffers(texts)[1], size)


def runs(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of rows that span about ``size`` together, longer only for a single row."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield slice(first, last)
        first = last


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts with about ``size`` bytes of text each, to bound what a task holds beside them."""
    for batch in batches:
        for part in pieces(batch.column(column), size):
            yield batch.slice(part.start, part.stop - part.start)


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``data``, and for each text the index of its first word (one more at the end)."""
    word = ~_SPACE[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    start[inner] |= word[inner]
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, bounds)


def hashes(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word: its bytes are the digits of a number to an odd base."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(len(data))
    return mix(np.add.reduceat((_VALUE if lower else _EXACT)[data] * power[: len(data)], starts) * inverse[starts])


def hashed(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each run of texts: its place, the hashes of all its words, and the index of each text's first word."""
    for part in pieces(texts):
        data, bounds = buffers(texts[part])
        starts, first = cut(data, bounds)
        yield part, hashes(data, starts), first
