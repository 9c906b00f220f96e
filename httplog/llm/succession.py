"""Neighbours in the order of a key over a whole table, without one task that
sees all of it."""

from __future__ import annotations

import sys

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def with_ranges(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    """``rows`` dealt into numbered ranges (``_range``) between quantiles of a
    numeric ``key``, so that each row's predecessor is in its range.

    The first row of a range looks for its predecessor in the range before,
    where it comes last (``_last``); in its own range it only serves the next
    row (``_own`` is false).  Range -1 closes the circle: it holds the largest
    key, then the smallest.  Sort a range by ``_last``, then by ``key``.  Rows
    with a null key come first of all.
    """
    place = F.coalesce(F.col(key).cast("double"), F.lit(-INF))
    found = rows.agg(
        F.percentile_approx(place, [i / ranges for i in range(1, ranges)] or [0.5], 50 * ranges).alias("bounds"),
        F.min(place).alias("low"), F.max(place).alias("high"),
    ).first()
    low, high = (-INF, INF) if found["low"] is None else (found["low"], found["high"])
    bounds = sorted({b for b in found["bounds"] or () if b > low}) or [sys.float_info.max]
    dealt = Bucketizer(splits=[-INF, *bounds, INF], inputCol="_place", outputCol="_number").transform(rows.withColumn("_place", place))
    number = F.col("_number").cast("int")
    starts = F.col("_place") == F.get(F.array(*map(F.lit, [low, *bounds])), number)
    copy = lambda where, own, last: F.struct(where.alias("_range"), own.alias("_own"), F.lit(last).alias("_last"))
    copies = F.array_compact(F.array(
        copy(number, ~starts, False),
        F.when(starts, copy(number - 1, F.lit(True), True)),
        F.when(F.col("_place") == high, copy(F.lit(-1), F.lit(False), False)),
    ))
    return dealt.withColumn("_copy", F.explode(copies)).select(*rows.columns, "_copy.*")
