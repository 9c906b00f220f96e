"""Generic dashboard aggregations: totals, top terms, histograms, shares.

All grouping runs as Spark hash aggregates with map-side partial
aggregation, so a client that sends a third of all requests collapses to one
partial row per task before the shuffle.  Top-N uses ``orderBy().limit()``,
which plans as a per-task top-N followed by a single merge of N rows per
task (``TakeOrderedAndProject``); ranks and shares are computed over those N
rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from httplog.functions import timebuckets as TB


def total(df: DataFrame, name: str = "count") -> DataFrame:
    """One row with the number of rows; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def top_terms(
    df: DataFrame,
    field: str,
    n: int = 10,
    metric: Column | None = None,
    value_name: str = "requests",
    tie_order: list[Column] | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Top ``n`` values of ``field`` by a metric, descending.

    ``metric`` defaults to the row count.  NULL keys form no row; ties break
    by ``tie_order``, a list of key expressions (ascending) or (expression,
    ``"asc"``/``"desc"``) pairs; default: the key in binary order.  Output:
    ``rank`` (1..n, no gaps), the key, the metric and any ``extra`` aggregates.
    """
    metric = F.count(F.lit(1)) if metric is None else metric
    aggs = [metric.cast("bigint").alias(value_name)]
    aggs += [c.alias(k) for k, c in (extra or {}).items()]
    grouped = df.where(F.col(field).isNotNull()).groupBy(field).agg(*aggs)
    # Tie-break keys are computed once per group, then sorted as plain
    # columns: top-N compares rows many times and must not re-evaluate them.
    ties = tie_order or [F.col(field)]
    keyed = grouped.select("*", *[t.expr_col.alias(f"_tie{i}") for i, t in enumerate(_tie_parts(ties))])
    order = [F.col(value_name).desc()] + [
        getattr(F.col(f"_tie{i}"), t.direction)() for i, t in enumerate(_tie_parts(ties))
    ]
    top = keyed.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", field, value_name, *(extra or {}).keys())


class _Tie:
    def __init__(self, expr_col: Column, direction: str):
        self.expr_col, self.direction = expr_col, direction


def _tie_parts(ties: list) -> list[_Tie]:
    """Accept (column, 'asc'|'desc') pairs or plain columns (ascending)."""
    out = []
    for t in ties:
        if isinstance(t, tuple):
            out.append(_Tie(t[0], t[1]))
        else:
            out.append(_Tie(t, "asc"))
    return out


def with_shown_total(top: DataFrame, value: str, name: str = "shown_total") -> DataFrame:
    """Add the sum of ``value`` over the rows shown (a small top-N result)."""
    return top.withColumn(name, F.sum(value).over(Window.partitionBy()).cast("bigint"))


def with_shown_share(top: DataFrame, value: str, name: str = "share") -> DataFrame:
    """Add each row's share of the rows shown (a small top-N result)."""
    return top.withColumn(
        name, F.try_divide(F.col(value).cast("double"), F.sum(value).over(Window.partitionBy()))
    )


def with_share_of_total(grouped: DataFrame, value: str, total_df: DataFrame, name: str = "share") -> DataFrame:
    """Add ``value / total`` where ``total_df`` is a one-row global aggregate
    with a ``_total`` column.  The one-row side is broadcast, so the grouped
    rows are never moved into one task."""
    joined = grouped.join(F.broadcast(total_df.select("_total")), how="inner")
    return joined.withColumn(name, F.try_divide(F.col(value).cast("double"), F.col("_total").cast("double"))).drop(
        "_total"
    )


def bucketed(
    df: DataFrame,
    time_col: str,
    interval: str | int | None,
    metrics: dict[str, Column],
    span_seconds: float | None = None,
    bounds: tuple[int | None, int | None] | None = None,
) -> DataFrame | None:
    """Epoch-aligned fixed-width buckets with every bucket from the first to
    the last non-empty one; empty buckets get 0 for every metric.

    Rows with NULL time are left out.  ``interval`` is seconds, text such as
    ``"1 hour"`` or ``"auto"``: the smallest ladder width for which the span
    (``span_seconds`` when given, else max minus min time of the counted
    rows) holds at most 100 buckets.  Returns None on empty input.
    ``bounds`` gives the (min, max) time in epoch microseconds when the
    caller already has them, saving the bounds job.

    The bounds are one tiny global aggregate; the spine of bucket indexes is
    a distributed ``range``, so even a 1-second interval over years never
    builds one large array in one task.
    """
    spark = df.sparkSession
    timed = df.where(F.col(time_col).isNotNull())
    if bounds is None:
        row = timed.agg(
            F.min(F.unix_micros(F.col(time_col))).alias("lo"), F.max(F.unix_micros(F.col(time_col))).alias("hi")
        ).first()
        bounds = (row["lo"], row["hi"]) if row is not None else (None, None)
    if bounds[0] is None:
        return None
    bounds = {"lo": bounds[0], "hi": bounds[1]}
    if interval in (None, "auto"):
        span = span_seconds if span_seconds is not None else (bounds["hi"] - bounds["lo"]) / 1e6
        width = TB.auto_interval(span)
    else:
        width = TB.parse_interval(interval)
    counts = timed.groupBy(TB.bucket_index(F.col(time_col), width).alias("bucket")).agg(
        *[m.alias(name) for name, m in metrics.items()]
    )
    lo_idx, hi_idx = bounds["lo"] // (width * 1_000_000), bounds["hi"] // (width * 1_000_000)
    spine = spark.range(lo_idx, hi_idx + 1).withColumnRenamed("id", "bucket")
    filled = spine.join(counts, "bucket", "left")
    return filled.select(
        "bucket",
        TB.index_to_start(F.col("bucket"), width).alias("bucket_start"),
        *[F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint")).alias(name) for name in metrics],
    )


def histogram(
    df: DataFrame,
    time_col: str,
    interval: str | int | None = "auto",
    metric: Column | None = None,
    value_name: str = "requests",
    span_seconds: float | None = None,
    bounds: tuple[int | None, int | None] | None = None,
) -> DataFrame:
    """One-metric histogram (default: row count) with zero-filled gaps; see
    ``bucketed``.  Empty input gives no rows."""
    metric = F.count(F.lit(1)) if metric is None else metric
    out = bucketed(df, time_col, interval, {value_name: metric}, span_seconds, bounds)
    if out is None:
        return df.sparkSession.createDataFrame([], f"bucket_start timestamp, {value_name} bigint")
    return out.select("bucket_start", value_name)
