"""Approximate and exact distribution summaries that scale to long periods.

* Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
  exact in their small-cardinality list mode, about 1% relative error at
  the chosen size otherwise.  Hourly sketches can be stored and unioned
  for any longer period without rescanning requests.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``)
  for the approximate form and running sums over value counts for the exact
  form.
* Heavy hitters use Misra-Gries summaries: each task keeps at most
  ``ceil(1/epsilon)`` counters, so memory is bounded no matter how many
  clients there are or how skewed they are.
* Top terms of past days use Spark's frequent-item sketches, stored per day:
  their errors add up to the same share of any longer range.
"""

from __future__ import annotations

import math
from datetime import date
from functools import reduce
from operator import and_, or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from httplog.functions import timebuckets as TB

# log2 of the HLL register count: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 1000
QUANTILES = [0.5, 0.9, 0.99]


def _sketch_input(col: str):
    """Sketch updates ignore empty strings; a fixed prefix keeps '' a value
    of its own without merging any two distinct texts."""
    return F.concat(F.lit("#"), F.col(col))


def hourly_client_sketches(logs: DataFrame) -> DataFrame:
    """Per UTC hour: exact request count and a binary HLL sketch of the
    clients, ready to store and union (``hll_union_agg``) later."""
    return (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy(TB.bucket_start(F.col("timestamp"), 3600).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("requests"),
            F.hll_sketch_agg(_sketch_input("ip_address"), HLL_LG_K).alias("clients_sketch"),
        )
    )


def approx_unique_clients_per_hour(logs: DataFrame) -> DataFrame:
    return hourly_client_sketches(logs).select(
        "hour_start", "requests", F.hll_sketch_estimate("clients_sketch").cast("bigint").alias("approx_clients")
    )


def approx_distinct_endpoints_per_client(logs: DataFrame) -> DataFrame:
    return logs.groupBy("ip_address").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input("endpoint"), HLL_LG_K)).cast("bigint").alias("approx_endpoints"),
    )


def approx_size_quantiles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90, p99 of response size per endpoint; each value is
    an actual size and the three are ordered."""
    q = F.percentile_approx(F.col("response_size_bytes"), QUANTILES, accuracy)
    return (
        logs.where(F.col("response_size_bytes").isNotNull())
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).cast("bigint").alias("sizes"), q.alias("q"))
        .select(
            "endpoint",
            "sizes",
            *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        )
    )


def nearest_rank(counts: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group, from rows of (keys, value, n):
    the value at position ceil(p * total / 100) of the group's sorted values.

    NULL values count nothing.  Values are cut into blocks of 2^16.  Running
    sums over a group's blocks find those that hold a wanted position, and only
    their values are summed one by one, so the largest group needs no task of
    its own.  Output: keys, ``total`` and one column per name in ``percents``.
    """
    counts = counts.where(F.col(value).isNotNull()).select(*keys, value, "n", F.shiftright(value, 16).alias("_block"))
    group = Window.partitionBy(*keys)
    upto = F.sum("n").over(group.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0))
    blocks = counts.groupBy(*keys, "_block").agg(F.sum("n").alias("n")).select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("_block").alias("_b"),
        (upto - F.col("n")).alias("_before"),
        upto.alias("_upto"),
        F.sum("n").over(group).alias("total"),
    )
    rank = {name: F.ceil(F.col("total") * p / F.lit(100)) for name, p in percents.items()}
    holds = [(r > F.col("_before")) & (r <= F.col("_upto")) for r in rank.values()]
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    near = counts.join(blocks.where(reduce(or_, holds)), reduce(and_, same, F.col("_block") == F.col("_b")))
    within = Window.partitionBy(*keys, "_block").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (
        near.withColumn("_position", F.col("_before") + F.sum("n").over(within))
        .groupBy(*keys, "total")
        .agg(*[F.min(F.when(F.col("_position") >= r, F.col(value))).alias(name) for name, r in rank.items()])
    )


def exact_percentiles(logs: DataFrame, value: str, percents: dict[str, int], total: str) -> DataFrame:
    """Exact nearest-rank percentiles of a whole-number column per endpoint,
    with the number of values as ``total``."""
    counts = logs.where(F.col(value).isNotNull()).groupBy("endpoint", value).agg(F.count(F.lit(1)).alias("n"))
    return nearest_rank(counts, ["endpoint"], value, percents).withColumnRenamed("total", total)


def store_hours(logs: DataFrame, path: str) -> None:
    """Append each hour's request count and client sketch to a table by UTC
    day.  An hour may be stored in several parts; reading merges them."""
    hours = hourly_client_sketches(logs).withColumn("day", F.to_date("hour_start"))
    hours.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def _day_and_week() -> Column:
    """The two default ranges that a ``day`` belongs to: itself, and its week from Monday."""
    week = F.trunc("day", "week")
    return F.array(
        F.struct(F.col("day").alias("range_start"), F.date_add("day", 1).alias("range_end")),
        F.struct(week.alias("range_start"), F.date_add(week, 7).alias("range_end")),
    )


def clients_in_ranges(hours: DataFrame, ranges: list[tuple[date, date]] | None = None) -> DataFrame:
    """Requests and approximate distinct clients of ranges of whole UTC days
    [range_start, range_end), from stored hours alone.  Without ``ranges``:
    every day and every week from Monday that holds a request."""
    merged = [
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("clients_sketch")), F.lit(0)).cast("bigint").alias("approx_clients"),
    ]
    if ranges is None:
        return hours.select("requests", "clients_sketch", F.inline(_day_and_week())).groupBy("range_start", "range_end").agg(*merged)
    asked = hours.sparkSession.createDataFrame(sorted(set(ranges)), "range_start date, range_end date")
    inside = (F.col("day") >= F.col("range_start")) & (F.col("day") < F.col("range_end"))
    return asked.join(hours, inside, "left").groupBy("range_start", "range_end").agg(*merged)


TERM_FIELDS = ["ip_address", "endpoint", "referer"]
# Terms that a day's summary keeps at least. It miscounts each by at most 3.5 / 8192 of the
# day's requests (the sketch has room for 8192 terms), under half a thousandth.
TERMS_KEPT = 4096


def store_top_terms(logs: DataFrame, path: str, fields: list[str] = TERM_FIELDS) -> None:
    """Append one summary per UTC day and field to a table by day: the number
    of requests and a sketch of the most frequent terms, of the same size
    however many terms occur.

    A day may be stored in several parts, each from other requests; reading
    merges them.
    """
    sketches = [F.expr(f"approx_top_k_accumulate({f}, {TERMS_KEPT})").alias(f) for f in fields]
    days = logs.where(F.col("timestamp").isNotNull()).groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("requests"), *sketches)
    each = F.inline(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f"{f}.sketch").alias("terms")) for f in fields)))
    days.select("day", "requests", each).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def top_terms_in_ranges(days: DataFrame, ranges: list[tuple[date, date]] | None = None, share: float = 0.01) -> DataFrame:
    """The terms with at least ``share`` of all requests, for ranges of whole UTC
    days [range_start, range_end), from stored summaries alone.

    Without ``ranges``: every day and every week from Monday that holds a
    request.  A count may be too high by half a thousandth of the range's
    requests, so a term that misses the share by less than that may appear too.
    """
    if ranges is None:
        placed = days.select("field", "requests", "terms", F.inline(_day_and_week()))
    else:
        asked = days.sparkSession.createDataFrame(sorted(set(ranges)), "range_start date, range_end date")
        placed = days.join(F.broadcast(asked), (F.col("day") >= F.col("range_start")) & (F.col("day") < F.col("range_end")))
    # The sketch is stored as its bytes; merging also wants to know what they hold.
    state = f"named_struct('sketch', terms, 'maxItemsTracked', {TERMS_KEPT}, 'itemDataType', cast(null as string), 'itemDataTypeDDL', 'item STRING')"
    merged = placed.groupBy("range_start", "range_end", "field").agg(F.sum("requests").alias("total_requests"), F.expr(f"approx_top_k_combine({state}, {TERMS_KEPT})").alias("state"))
    found = merged.select("range_start", "range_end", "field", "total_requests", F.expr(f"inline(approx_top_k_estimate(state, {min(TERMS_KEPT, math.ceil(2 / share))}))"))
    return found.where(F.col("count") >= share * F.col("total_requests")).select(
        "range_start", "range_end", "field", F.col("item").alias("term"), F.col("count").alias("est_requests"), "total_requests"
    )


def heavy_hitters(
    df: DataFrame, key: str, phi: float = 0.01, epsilon: float = 0.001
) -> DataFrame:
    """Keys with at least ``phi`` of all rows, each with an estimate within
    ``epsilon * N`` of its true count (never above it).

    Each task summarises its rows with Misra-Gries (``ceil(1/epsilon)``
    counters, via ``mapInPandas``); summaries are summed per key by a normal
    grouped aggregate.  Summed per-task errors stay below ``epsilon * N``, so
    returning keys with estimate >= (phi - epsilon) * N includes every true
    heavy hitter and no key below (phi - epsilon) * N.
    """
    if not 0 < epsilon < phi <= 1:
        raise ValueError("need 0 < epsilon < phi <= 1")
    capacity = int(math.ceil(1.0 / epsilon))

    def misra_gries(batches):
        # At most `capacity` counters per task; each estimate undercounts by
        # at most n / (capacity + 1) for the task's n rows.
        counts: dict = {}
        for pdf in batches:
            for k, n in pdf["key"].value_counts(dropna=True).items():
                counts[k] = counts.get(k, 0) + int(n)
            if len(counts) > capacity:
                cut = sorted(counts.values(), reverse=True)[capacity]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        if counts:
            yield pd.DataFrame({"key": list(counts.keys()), "n": list(counts.values())})

    total = df.agg(F.count(F.lit(1)).alias("_total"))
    summaries = df.select(F.col(key).alias("key")).mapInPandas(misra_gries, "key string, n long")
    merged = summaries.groupBy("key").agg(F.sum("n").alias("est"))
    return (
        merged.join(F.broadcast(total), how="inner")
        .where(F.col("est") >= F.lit(phi - epsilon) * F.col("_total"))
        .select(F.col("key").alias(key), F.col("est").cast("bigint").alias("est_requests"))
    )
