"""The traffic dashboard: twelve panels over the request and alert tables.

Each panel is a lazy DataFrame over a (possibly filtered) table.  Panels
never sort a whole table: top-N panels plan as per-task top-N plus a merge,
histograms group by bucket index and fill gaps from a distributed spine.
``dashboard`` applies one time range to both tables and an optional filter
to the request table, then stacks the panels into one long table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from httplog.functions.ip import address_order
from httplog.functions.timebuckets import auto_interval, utc
from httplog.operators import aggregate as A
from httplog.session import run_folder


def total_requests(logs: DataFrame) -> DataFrame:
    return A.total(logs, "requests")


def traffic_over_time(logs: DataFrame, interval="auto", span_seconds=None, bounds=None) -> DataFrame:
    return A.histogram(logs, "timestamp", interval, value_name="requests", span_seconds=span_seconds, bounds=bounds)


def status_distribution(logs: DataFrame, n: int = 10) -> DataFrame:
    top = A.top_terms(logs, "status_code", n)
    return A.with_shown_share(top, "requests")


def top_endpoints(logs: DataFrame, n: int = 10) -> DataFrame:
    return A.top_terms(logs, "endpoint", n)


def top_clients(logs: DataFrame, n: int = 10) -> DataFrame:
    top = A.top_terms(logs, "ip_address", n, tie_order=address_order(F.col("ip_address")))
    return A.with_shown_total(top, "requests")


def method_distribution(logs: DataFrame, n: int = 5) -> DataFrame:
    top = A.top_terms(logs, "http_method", n)
    return A.with_shown_share(top, "requests")


def alert_count(alerts: DataFrame) -> DataFrame:
    return A.total(alerts, "alerts")


def top_attackers(alerts: DataFrame, n: int = 10) -> DataFrame:
    top = A.top_terms(
        alerts, "ip_address", n, metric=F.sum("request_count"), tie_order=address_order(F.col("ip_address"))
    )
    return A.with_shown_total(top, "requests")


def attacks_over_time(alerts: DataFrame, interval="auto", span_seconds=None) -> DataFrame:
    return A.histogram(alerts, "attack_time", interval, value_name="alerts", span_seconds=span_seconds)


def egress_over_time(logs: DataFrame, interval="auto", span_seconds=None, bounds=None) -> DataFrame:
    return A.histogram(
        logs, "timestamp", interval, metric=F.sum("response_size_bytes"), value_name="bytes",
        span_seconds=span_seconds, bounds=bounds,
    )


def errors_over_time(logs: DataFrame, interval="auto", span_seconds=None, min_status: int = 400,
                     bounds=None) -> DataFrame:
    errors = logs.where(F.col("status_code") >= min_status)
    return A.histogram(errors, "timestamp", interval, value_name="errors", span_seconds=span_seconds, bounds=bounds)


def top_referrers(logs: DataFrame, n: int = 10) -> DataFrame:
    return A.top_terms(logs, "referer", n)


def in_range(df: DataFrame, time_col: str, start: datetime | None, end: datetime | None,
             day_col: str = "day") -> DataFrame:
    """Rows with ``start <= time < end``; no bound means no condition.

    The time predicate is pushed to the Parquet scan (row-group statistics);
    on tables partitioned by UTC day (the backfilled request table) an extra
    predicate on the day column prunes whole partitions.
    """
    partitioned = day_col in df.columns
    if start is not None:
        df = df.where(F.col(time_col) >= utc(start))
        if partitioned:
            df = df.where(F.col(day_col) >= F.to_date(utc(start)))
    if end is not None:
        df = df.where(F.col(time_col) < utc(end))
        if partitioned:
            df = df.where(F.col(day_col) <= F.to_date(utc(end)))
    return df


def recent_traffic(logs: DataFrame, now: datetime, span: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Requests per bucket over ``[now - span, now)``, the interval chosen
    from the span (10 s for 15 minutes)."""
    window = in_range(logs, "timestamp", now - span, now)
    return A.histogram(window, "timestamp", auto_interval(span.total_seconds()), value_name="requests")


PANELS = [
    "total_requests",
    "traffic_over_time",
    "status_distribution",
    "top_endpoints",
    "top_clients",
    "method_distribution",
    "alert_count",
    "top_attackers",
    "attacks_over_time",
    "egress_over_time",
    "errors_over_time",
    "top_referrers",
]


def request_totals(logs: DataFrame) -> DataFrame:
    """Requests, bytes and errors for each second and for each value of the
    panels' fields, from one scan, written once and read back.

    ``grouped_by`` names the column that a row is about; all others are null.
    Every histogram interval is a multiple of a second, so buckets can be added
    up from these rows; the exact first and last times are kept beside them.
    """
    fields = ["timestamp", "status_code", "endpoint", "ip_address", "http_method", "referer"]
    us, error = F.unix_micros("time"), F.col("status") >= 400
    rows = logs.withColumns({"time": F.col("timestamp"), "status": F.col("status_code"), "timestamp": F.date_trunc("second", "timestamp")})
    # The bits of a grouping id are set for the columns that are not grouped by.
    everything = 2 ** len(fields) - 1
    names = F.create_map(*(F.lit(x) for i, f in enumerate(reversed(fields)) for x in (everything - 2**i, f)))
    totals = rows.groupingSets([[F.col(f)] for f in fields], *fields).agg(
        names[F.grouping_id().cast("int")].alias("grouped_by"),
        F.count(F.lit(1)).alias("requests"), F.sum("response_size_bytes").alias("bytes"), F.count_if(error).alias("errors"),
        F.min(us).alias("first_us"), F.max(us).alias("last_us"), F.min(F.when(error, us)).alias("first_error_us"), F.max(F.when(error, us)).alias("last_error_us"),
    )
    folder = run_folder(logs.sparkSession, "request_totals")
    totals.write.partitionBy("grouped_by").parquet(folder)
    return logs.sparkSession.read.schema(totals.schema).parquet(folder)


def panels(
    logs: DataFrame,
    alerts: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    where: Column | None = None,
) -> dict[str, DataFrame]:
    """The twelve panels under one time range and one request filter.

    The requests are read once, into :func:`request_totals`; the panels then
    work on those."""
    logs = in_range(logs, "timestamp", start, end)
    alerts = in_range(alerts, "attack_time", start, end)
    if where is not None:
        logs = logs.where(where)
    span = (end - start).total_seconds() if start is not None and end is not None else None
    interval = auto_interval(span) if span is not None else "auto"
    totals = request_totals(logs)
    by = lambda field: totals.where(F.col("grouped_by") == field)
    top = lambda field, n=10, **how: A.top_terms(by(field), field, n, metric=F.sum("requests"), **how)
    seconds = by("timestamp")
    b = seconds.agg(*(f(c).alias(c) for f, c in ((F.min, "first_us"), (F.max, "last_us"), (F.min, "first_error_us"), (F.max, "last_error_us")))).first()
    over_time = lambda metric, name, rows=seconds, error="": A.histogram(
        rows, "timestamp", interval, metric=F.sum(metric), value_name=name, bounds=(b[f"first{error}_us"], b[f"last{error}_us"])
    )
    return {
        "total_requests": seconds.agg(F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests")),
        "traffic_over_time": over_time("requests", "requests"),
        "status_distribution": A.with_shown_share(top("status_code"), "requests"),
        "top_endpoints": top("endpoint"),
        "top_clients": A.with_shown_total(top("ip_address", tie_order=address_order(F.col("ip_address"))), "requests"),
        "method_distribution": A.with_shown_share(top("http_method", 5), "requests"),
        "alert_count": alert_count(alerts),
        "top_attackers": top_attackers(alerts),
        "attacks_over_time": attacks_over_time(alerts, interval),
        "egress_over_time": over_time("bytes", "bytes"),
        "errors_over_time": over_time("errors", "errors", seconds.where("errors > 0"), "_error"),
        "top_referrers": top("referer"),
    }


def _long(panel: str, df: DataFrame, rank=None, bucket=None, term=None, value=None, share=None) -> DataFrame:
    def col_or_null(c, typ):
        return (F.col(c) if isinstance(c, str) else c if c is not None else F.lit(None)).cast(typ)

    return df.select(
        F.lit(panel).alias("panel"),
        col_or_null(rank, "int").alias("rank"),
        col_or_null(bucket, "timestamp").alias("bucket_start"),
        col_or_null(term, "string").alias("term"),
        col_or_null(value, "bigint").alias("value"),
        col_or_null(share, "double").alias("share"),
    )


def dashboard(
    logs: DataFrame,
    alerts: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    where: Column | None = None,
) -> DataFrame:
    """All twelve panels stacked: panel, rank, bucket_start, term, value, share."""
    p = panels(logs, alerts, start, end, where)
    parts = [
        _long("total_requests", p["total_requests"], value="requests"),
        _long("traffic_over_time", p["traffic_over_time"], bucket="bucket_start", value="requests"),
        _long("status_distribution", p["status_distribution"], rank="rank", term="status_code", value="requests", share="share"),
        _long("top_endpoints", p["top_endpoints"], rank="rank", term="endpoint", value="requests"),
        _long("top_clients", p["top_clients"], rank="rank", term="ip_address", value="requests"),
        _long("method_distribution", p["method_distribution"], rank="rank", term="http_method", value="requests", share="share"),
        _long("alert_count", p["alert_count"], value="alerts"),
        _long("top_attackers", p["top_attackers"], rank="rank", term="ip_address", value="requests"),
        _long("attacks_over_time", p["attacks_over_time"], bucket="bucket_start", value="alerts"),
        _long("egress_over_time", p["egress_over_time"], bucket="bucket_start", value="bytes"),
        _long("errors_over_time", p["errors_over_time"], bucket="bucket_start", value="errors"),
        _long("top_referrers", p["top_referrers"], rank="rank", term="referer", value="requests"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- panels from the hourly rollup ---------------------------------------------------


def rollup_panels(rollup: DataFrame, start: datetime | None = None, end: datetime | None = None) -> dict[str, DataFrame]:
    """The request panels that an hourly rollup (``hourly_rollup``) can
    answer, for dashboards over long periods: the rollup has one row per
    (hour, endpoint, method, status) instead of one per request, so weeks of
    traffic cost a small scan.  Ranges must be whole hours; histograms use
    the automatic interval but never less than one hour.  Requests with no
    time are not in the rollup.
    """
    rows = in_range(rollup, "hour_start", start, end)
    span = (end - start).total_seconds() if start is not None and end is not None else None
    interval = max(3600, auto_interval(span)) if span is not None else None
    if interval is None:
        bounds = rows.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).first()
        if bounds["lo"] is None:
            interval = 3600
        else:
            interval = max(3600, auto_interval((bounds["hi"] - bounds["lo"]).total_seconds()))
    errors = rows.where(F.col("status_code") >= 400)
    return {
        "total_requests": rows.agg(F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests")),
        "traffic_over_time": A.histogram(rows, "hour_start", interval, F.sum("requests"), "requests"),
        "status_distribution": A.with_shown_share(
            A.top_terms(rows, "status_code", 10, metric=F.sum("requests")), "requests"),
        "top_endpoints": A.top_terms(rows, "endpoint", 10, metric=F.sum("requests")),
        "method_distribution": A.with_shown_share(
            A.top_terms(rows, "http_method", 5, metric=F.sum("requests")), "requests"),
        "egress_over_time": A.histogram(rows, "hour_start", interval, F.sum("bytes"), "bytes"),
        "errors_over_time": A.histogram(errors, "hour_start", interval, F.sum("requests"), "errors"),
    }
