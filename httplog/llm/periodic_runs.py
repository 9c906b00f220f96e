"""Periodic runs: stretches of words that repeat themselves at once.

All suffixes of a text are sorted, and neighbours in that order are united by
decreasing length of their common prefix, as Kruskal's algorithm takes edges.
A class thus holds all positions that share a prefix of the current length.  If
two positions become neighbours within a class and lie no farther apart than
that length, the words between them repeat: they seed a run, whose period is
their distance.

Suffix order and common prefixes are found for many texts at once with numpy;
only texts in which words repeat closely enough go on to the union of classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from httplog.llm import words

# A run has at least so many words, and so many periods.
LENGTH, PERIODS = 6, 4
# Both together: the first words of a run and of its second period have at least these in common.
COMMON = LENGTH - 1
_GRAM = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _suspects(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts that may hold a run, given the hashes of all words and the first word of each text.

    From the start of a run, every group of four words occurs again, up to the
    last period.  So a group whose next equal one is d words on is followed by
    3 * d - 4 or more repeated ones.
    """
    n = len(names) - _GRAM + 1
    if n < 1:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams = text[:n].astype(np.uint64)
    for i in range(_GRAM):
        grams = words.mix(grams * _STEP + names[i : n + i])
    grams = np.where(text[:n] == text[_GRAM - 1 :], grams, np.arange(n, dtype=np.uint64))
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    distance = np.zeros(n + 1, np.int64)
    distance[order[:-1][again]] = (order[1:] - order[:-1])[again]
    ends = np.flatnonzero(distance == 0)
    at = np.flatnonzero(distance)
    stretch = ends[np.searchsorted(ends, at)] - at
    return np.unique(text[at[stretch >= np.maximum(COMMON - _GRAM + 1, (PERIODS - 1) * distance[at] - _GRAM + 1)]])


def _suffixes(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and the length of the prefix each has in common with the one before it.

    ``names`` are numbers from 1 that differ between texts.  Ranks of prefixes
    of 1, 2, 4, ... words are found from those of half the length.
    """
    n, ranks, length = len(names), [np.append(names, 0)], 1
    while True:
        low = np.zeros(n, np.int64)
        low[: max(0, n - length)] = ranks[-1][length:n]
        key = ranks[-1][:n] * (n + 1) + low
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.ones(n, np.int64)
        new[1:] = key[1:] != key[:-1]
        rank = np.zeros(n + 1, np.int64)
        rank[order] = np.cumsum(new)
        if new.all():
            break
        ranks.append(rank)
        length *= 2
    common, a, b = np.zeros(n, np.int64), order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][np.minimum(a, n)] == ranks[k][np.minimum(b, n)]
        for x in (common[1:], a, b):
            x[same] += 1 << k
    return order, common


def _seeds(order: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(position, distance, common prefix) of positions that become neighbours in a
    class and lie close enough for a run, by descending length of the prefix."""
    edges = np.flatnonzero(common >= COMMON)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    parent: dict[int, int] = {}
    held: dict[int, list[int]] = {}
    place = order.tolist()

    def root(i: int) -> int:
        while (up := parent.get(i, i)) != i:
            parent[i] = parent.get(up, up)
            i = up
        return i

    for i, prefix in zip(edges.tolist(), common[edges].tolist(), strict=True):
        a, b = root(i - 1), root(i)
        large, small = held.pop(a, None) or [place[a]], held.pop(b, None) or [place[b]]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        reach = prefix // (PERIODS - 1)
        # Members of the smaller class between the same two of the larger one are neighbours of each other already.
        spots = [bisect_left(large, x) for x in small]
        for k, (x, spot) in enumerate(zip(small, spots, strict=True)):
            if spot and (not k or spots[k - 1] != spot) and x - large[spot - 1] <= reach:
                yield large[spot - 1], x - large[spot - 1], prefix
            if spot < len(large) and (k + 1 == len(small) or spots[k + 1] != spot) and large[spot] - x <= reach:
                yield x, large[spot] - x, prefix
        if spots[0] == len(large):
            large += small
        elif len(small) == 1:
            large.insert(spots[0], small[0])
        else:
            large += small
            large.sort()
        held[a] = large


def runs_of(names: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """For each text with runs: (start, length, period) of all of them, sorted by start, then period.

    ``names`` holds a hash of every word, ``first`` the index of each text's first word, and one more at the end.
    """
    suspects = _suspects(names, first)
    if not len(suspects):
        return {}
    sizes = first[suspects + 1] - first[suspects]
    begins = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(first[suspects] - begins, sizes)
    text = np.repeat(np.arange(len(suspects)), sizes)
    own = names[at]
    order = np.lexsort((own, text))
    new = np.ones(len(own), np.int64)
    new[1:] = (own[order[1:]] != own[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    number = np.zeros(len(own), np.int64)
    number[order] = np.cumsum(new)
    found: dict[int, list[tuple[int, int, int]]] = {}
    seeds = np.array([*_seeds(*_suffixes(number))], np.int64).reshape(-1, 3)
    start, period, length = seeds[:, 0], seeds[:, 1], seeds[:, 2] + seeds[:, 1]
    # A run that goes on to the left has another seed there.
    whole = (length >= LENGTH) & ((start == 0) | (number[start - 1] != number[start + period - 1]))
    for s, n, p, t in zip(*(x[whole].tolist() for x in (start, length, period, text[start])), strict=True):
        found.setdefault(int(suspects[t]), []).append((s - int(begins[t]), n, p))
    return {t: sorted(x, key=lambda r: (r[0], r[2])) for t, x in found.items()}


def collapsed(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words of ``text`` joined by one space, of each run only its first period."""
    held = (text or "").encode().split()
    if runs:
        kept = bytearray(b"\1") * len(held)
        for start, length, period in runs:
            kept[start + period : start + length] = bytes(length - period)
        held = compress(held, kept)
    return b" ".join(held).decode()


def find(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as (``doc_id``, ``runs``, ``collapsed``), one row for each.

    Words are what stands between ASCII white space.  A run is a stretch of at
    least four periods and six words that can't be extended; ``runs`` has the
    number of its first word (from 0), its length and its smallest period, by
    start, then period.  ``collapsed`` holds the text without repetitions: words
    that a run contains after its first period are left out.  A null text has
    no words.  A very long text is worked on whole, in one task.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.slices(batches, "text"):
            texts = b.column("text")
            data, bounds = words.buffers(texts)
            starts, first = words.cut(data, bounds)
            found = runs_of(words.hashes(data, starts, lower=False), first)
            runs = [found.get(i, []) for i in range(len(texts))]
            each = [r for x in runs for r in x]
            fields = [pa.array([r[i] for r in each], pa.int64()) for i in range(3)]
            ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column("doc_id"),
                "runs": pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                "collapsed": pa.array([collapsed(t, r) for t, r in zip(texts.to_pylist(), runs, strict=True)], pa.string()),
            })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(search, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")
