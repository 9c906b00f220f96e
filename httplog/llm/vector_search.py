"""Exact search for the vectors with the highest inner product.

A vector is cut into segments, of which only the mean and the standard
deviation are kept.  From these follows a lower bound for the distance of two
vectors: the distance of the points that have the segments' means and
deviations, scaled by the segments' lengths, as coordinates.  As
``2 * product = |a|^2 + |b|^2 - distance^2``, it is an upper bound for their
product too.  Few long segments are compared first, then more and shorter
ones; only pairs that no level rules out are multiplied in full.

Queries and rows are dealt into blocks, and each pair of blocks is one group of
bounded size, so the work spreads over any number of machines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from httplog.llm import tables

# Rows and queries that meet in one group at most, up to the unevenness of hashing.
ROWS, QUERIES = 1 << 14, 1 << 12
# Queries compared at once, and pairs multiplied at once.
STRIP, PAIRS = 64, 1 << 16
# Components in a segment, level by level; shorter vectors skip the first levels.
SEGMENTS = (64, 16, 4, 2)

FOUND = "query_id long, vec_id long, score long"


def whole(vectors: DataFrame, factor: int) -> DataFrame:
    """(``vec_id``, ``vector``) with each component times ``factor``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    Of rows that share a vec_id the least vector counts.  Other columns go.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor))
    rows = vectors.where("vec_id is not null and embedding is not null").where(finite)
    return rows.select(F.col("vec_id").cast("long"), scaled.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def outline(vectors: np.ndarray, length: int) -> np.ndarray:
    """Mean and deviation of each segment of ``length`` components, times the root of that length."""
    parts = vectors.reshape(len(vectors), -1, length)
    return np.concatenate([parts.mean(2), parts.std(2)], 1) * np.sqrt(length)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of a table, short ones filled up with zeros."""
    held = table.column("vector").combine_chunks()
    sizes = np.diff(held.offsets.to_numpy())
    out = np.zeros((len(held), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = held.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact products of the pairs of rows ``a[i]``, ``b[j]``."""
    cuts = [slice(at, at + PAIRS) for at in range(0, len(i), PAIRS)]
    return np.concatenate([np.einsum("pd,pd->p", a[i[c]], b[j[c]]) for c in cuts] or [np.zeros(0, np.int64)])


def best(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, product) for the ``k`` rows of highest product with each
    query, ties to the smaller id; a row with the query's own id is no match."""
    levels = [n for n in SEGMENTS if rows.shape[1] % n == 0]
    outlines = [(outline(queries, n), outline(rows, n)) for n in levels]
    # Bounds are rounded by far less than this share of the lengths' product.
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0) + 1e-6
    found = []
    for begin in range(0, len(queries), STRIP):
        strip = slice(begin, min(begin + STRIP, len(queries)))
        ids, held = query_ids[strip], queries[strip]
        left, least = np.arange(len(rows)), np.full(len(ids), -np.inf)
        for own, others in outlines:
            bound = own[strip] @ others[left].T
            bound[ids[:, None] == row_ids[left]] = -np.inf
            if len(left) > k:
                # The rows that look best give a product that k rows reach: the bound for all others.
                near = np.argpartition(-bound, k - 1, axis=1)[:, :k]
                reached = _products(held, rows, np.repeat(np.arange(len(ids)), k), left[near.ravel()]).reshape(-1, k)
                reached = np.where(np.isneginf(np.take_along_axis(bound, near, 1)), -np.inf, reached)
                least = np.maximum(least, reached.min(1))
            alive = (bound >= (least - slack[strip])[:, None]) & (bound > -np.inf)
            some = alive.any(0)
            left, alive = left[some], alive[:, some]
        i, j = np.nonzero(alive)
        j = left[j]
        score = _products(held, rows, i, j)
        order = np.lexsort((row_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        top = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((ids[i[top]], row_ids[j[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _compare(k: int, width: int):
    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        ids = [t.column("vec_id").to_numpy() for t in (queries, rows)]
        columns = best(ids[0], _matrix(queries, width), ids[1], _matrix(rows, width), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns), strict=True)))

    return compare


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both are (vec_id, vector) with whole components; products must fit 64 bits.
    Missing components of shorter vectors count as zero.  Returns (``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``): equal scores by ascending vec_id, all
    other rows if there are fewer than ``k``, nothing for empty tables.
    """
    spark = vectors.sparkSession
    sides = [tables.stored(side.select("vec_id", "vector"), "search_vectors") for side in (vectors, queries)]
    (n, longest), (asked, width) = (side.agg(F.count("vec_id"), F.max(F.size("vector"))).first() for side in sides)
    # Whole segments of every level, whatever the length.
    width = -(-max(longest or 1, width or 1) // SEGMENTS[0]) * SEGMENTS[0]
    across = -(-asked // QUERIES) or 1
    down = max(-(-n // ROWS), min(-(-n // 1000), 2 * spark.sparkContext.defaultParallelism)) or 1
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    rows = sides[0].select("vec_id", "vector", dealt(down).alias("row_block"), numbers(across).alias("query_block"))
    wanted = sides[1].select("vec_id", "vector", numbers(down).alias("row_block"), dealt(across).alias("query_block"))
    key = ["row_block", "query_block"]
    found = rows.groupBy(*key).cogroup(wanted.groupBy(*key)).applyInArrow(_compare(k, width), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
