"""Connected components of a large graph, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from httplog.llm import tables


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or not larger) neighbours of each vertex to the least of
    them and itself.  The least is found by a grouping, so a vertex with very
    many neighbours is combined before it is shuffled."""
    near = _both_ways(edges) if larger else edges.where("a > b")
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = near.join(least, "a")
    if larger:
        found = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return found.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) between integer ids, the least id reachable from
    every id that isn't itself the least: (``a``, ``b``).

    Alternates between moving larger and smaller neighbours to the least one,
    which needs a number of passes logarithmic in the size of a component.
    """
    edges = tables.stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = lambda e: tuple(e.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = state(edges)
    while before[0]:
        edges = tables.stored(_towards_least(_towards_least(edges, True), False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges
