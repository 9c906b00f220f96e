"""Flood detection over event-time windows, batch or streaming.

The core is one grouped count per (window, client).  Spark's partial
aggregation collapses a flood on the map side, so a client sending a third
of all requests costs one partial row per task and window, never one hot
task.  Every derived report (peaks, sweeps, context, sliding windows,
episodes, audits) starts from such pre-aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from httplog.functions import timebuckets as TB
from httplog.operators.sketches import nearest_rank

ALERT_TYPE = "DDoS_Attack"
WINDOW = "10 seconds"
WATERMARK = "1 minute"
THRESHOLD = 100


def window_counts(
    logs: DataFrame, window: str | int = WINDOW, key: str = "ip_address", time_col: str = "timestamp"
) -> DataFrame:
    """Requests per client per epoch-aligned tumbling window.

    Output: window_start, window_end, ``key``, requests.  Rows with NULL time
    never count; every method and status counts.
    """
    width = TB.parse_interval(window)
    start = TB.bucket_start(F.col(time_col), width)
    return (
        logs.where(F.col(time_col).isNotNull())
        .groupBy(start.alias("window_start"), F.col(key))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            "window_start",
            (F.col("window_start") + F.make_dt_interval(secs=F.lit(width))).alias("window_end"),
            key,
            "requests",
        )
    )


def ddos_alerts(
    logs: DataFrame,
    threshold: int = THRESHOLD,
    window: str = WINDOW,
    watermark: str | None = None,
    alert_type: str = ALERT_TYPE,
    time_col: str = "timestamp",
    max_ahead: str | None = None,
) -> DataFrame:
    """Alerts for (window, client) counts strictly above ``threshold``.

    Batch input counts every window.  On a streaming input give
    ``watermark``: each window is then emitted once, when the watermark
    (max event time minus the delay) reaches its end, and rows arriving after
    that are dropped from the alerts; use append output mode.

    ``max_ahead`` (e.g. ``"10 minutes"``) leaves out rows dated further
    ahead of the processing time than that: one future-dated line would
    otherwise push the watermark forward and close every open window.
    """
    timed = logs.where(F.col(time_col).isNotNull())
    if max_ahead:
        timed = timed.where(F.col(time_col) <= F.current_timestamp() + F.expr(f"INTERVAL {max_ahead}"))
    if watermark:
        timed = timed.withWatermark(time_col, watermark)
    counts = timed.groupBy(F.window(F.col(time_col), window), F.col("ip_address")).agg(
        F.count(F.lit(1)).alias("request_count")
    )
    return as_alerts(counts.where(F.col("request_count") > threshold), alert_type)


def as_alerts(counts: DataFrame, alert_type: str = ALERT_TYPE) -> DataFrame:
    """Shape window counts as alert rows: window start, client, count, label."""
    return counts.select(
        F.col("window.start").alias("attack_time"),
        F.col("ip_address"),
        F.col("request_count").cast("bigint").alias("request_count"),
        F.lit(alert_type).alias("alert_type"),
    )


def per_second_counts(logs: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Requests per (client, epoch second): the compact input for sliding
    windows; a flood shrinks to at most one row per second."""
    return (
        logs.where(F.col(time_col).isNotNull())
        .groupBy(F.col("ip_address"), F.floor(F.unix_micros(F.col(time_col)) / 1_000_000).cast("bigint").alias("sec"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sliding_window_alerts(
    logs: DataFrame, width: int = 10, slide: int = 1, threshold: int = THRESHOLD
) -> DataFrame:
    """Alerts over windows ``[k*slide, k*slide + width)`` for every ``k``.

    Requests are first counted per (client, second).  A window meets at most
    two epoch-aligned ones of its width, so only clients with over half the
    threshold in one of those can alert; their counts are assigned to the
    ``ceil(width / slide)`` windows containing their second and summed.
    """
    if width % 1 or slide < 1:
        raise ValueError("width and slide are whole seconds, slide >= 1")
    per_sec = per_second_counts(logs)
    busy = per_sec.groupBy("ip_address", F.floor(F.col("sec") / width)).agg(F.sum("n").alias("n"))
    per_sec = per_sec.join(busy.where(F.col("n") * 2 > threshold).select("ip_address"), "ip_address", "left_semi")
    # Windows containing second s: k from floor((s - width) / slide) + 1 to floor(s / slide).
    k_hi = F.floor(F.col("sec") / slide)
    k_lo = F.floor((F.col("sec") - width) / slide) + 1
    fanned = per_sec.select(
        "ip_address", "n", F.explode(F.sequence(k_lo, k_hi)).alias("k")
    )
    counts = fanned.groupBy("k", "ip_address").agg(F.sum("n").alias("request_count"))
    return counts.where(F.col("request_count") > threshold).select(
        F.timestamp_seconds(F.col("k") * slide).alias("window_start"),
        "ip_address",
        F.col("request_count").cast("bigint").alias("request_count"),
    )


def peak_window_per_client(logs: DataFrame, threshold: int = THRESHOLD, window: str = WINDOW) -> DataFrame:
    """Per client: busiest window count, its earliest start, and how many
    windows passed the threshold.  ``max_by`` over a (count, -start) struct
    keeps this a single hash aggregate, with no per-client sort."""
    counts = window_counts(logs, window)
    return counts.groupBy("ip_address").agg(
        F.max(F.struct(F.col("requests"), (-F.unix_micros("window_start")).alias("neg_start"))).alias("peak"),
        F.count_if(F.col("requests") > threshold).cast("bigint").alias("windows_over_threshold"),
    ).select(
        "ip_address",
        F.col("peak.requests").cast("bigint").alias("peak_requests"),
        F.timestamp_micros(-F.col("peak.neg_start")).alias("peak_window_start"),
        "windows_over_threshold",
    )


def threshold_sweep(logs: DataFrame, thresholds: list[int] | None = None, window: str = WINDOW) -> DataFrame:
    """Alerts, alerting clients and their requests for each candidate
    threshold.

    Window counts are reduced to two small histograms first: windows per
    count value, and clients per largest window count (a client alerts at
    threshold t exactly when its largest window passes t).  Only these
    histograms, whose size is bounded by the largest window count, meet the
    threshold list, so the work does not grow with the number of thresholds.
    """
    thresholds = list(range(50, 201, 10)) if thresholds is None else sorted(set(thresholds))
    spark = logs.sparkSession
    counts = window_counts(logs, window)
    by_value = counts.groupBy(F.col("requests").alias("value")).agg(
        F.count(F.lit(1)).alias("windows"), F.sum("requests").alias("total")
    )
    by_peak = counts.groupBy("ip_address").agg(F.max("requests").alias("peak")).groupBy(
        F.col("peak").alias("value")
    ).agg(F.count(F.lit(1)).alias("clients"))
    hist = by_value.join(by_peak, "value", "full").na.fill(0, ["windows", "total", "clients"])
    th = spark.createDataFrame([(int(t),) for t in thresholds], "threshold bigint")
    over = th.join(hist, F.col("value") > F.col("threshold"), "left")
    return over.groupBy("threshold").agg(
        F.coalesce(F.sum("windows"), F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce(F.sum("clients"), F.lit(0)).cast("bigint").alias("clients"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("requests"),
    )


def alerts_with_context(logs: DataFrame, threshold: int = THRESHOLD, window: str = WINDOW) -> DataFrame:
    """Alerts recomputed from requests, each with the client's activity in
    the window: distinct endpoints, errors, bytes and top endpoint.

    Counts per (window, client, endpoint) are aggregated first; everything
    else is derived from those, so no raw row is sorted or collected.
    """
    width = TB.parse_interval(window)
    timed = logs.where(F.col("timestamp").isNotNull()).withColumn(
        "attack_time", TB.bucket_start(F.col("timestamp"), width)
    )
    per_ep = timed.groupBy("attack_time", "ip_address", "endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.sum("response_size_bytes").alias("bytes"),
    )
    # Top endpoint: most rows, ties by the endpoint in binary order.  A NULL
    # endpoint is only a candidate when no endpoint text exists.
    return (
        per_ep.groupBy("attack_time", "ip_address")
        .agg(
            F.sum("n").alias("request_count"),
            F.count("endpoint").alias("endpoints"),
            F.sum("errors").alias("errors"),
            F.sum("bytes").alias("bytes"),
            F.min(
                F.struct(
                    (-F.col("n")).alias("neg_n"),
                    F.col("endpoint").isNull().alias("is_null"),
                    F.col("endpoint").alias("endpoint"),
                )
            ).alias("top"),
        )
        .where(F.col("request_count") > threshold)
        .select(
            "attack_time",
            "ip_address",
            F.col("request_count").cast("bigint").alias("request_count"),
            F.col("endpoints").cast("bigint").alias("endpoints"),
            F.col("errors").cast("bigint").alias("errors"),
            F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
            F.col("top.endpoint").alias("top_endpoint"),
        )
    )


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per (window, client, type): the largest count and the
    number of stored copies."""
    return alerts.groupBy("attack_time", "ip_address", "alert_type").agg(
        F.max("request_count").cast("bigint").alias("request_count"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )


def requests_in_windows(windows: DataFrame, logs: DataFrame, window: str | int = WINDOW) -> DataFrame:
    """The requests that each client sent in each of its windows (columns
    attack_time, ip_address and any more), once per window they fall into.

    A window of any start touches one or two epoch-aligned buckets of its
    length.  The join runs on client and bucket, so the requests of a client
    under long alert spread over its buckets.
    """
    width = TB.parse_interval(window)
    length = F.make_dt_interval(secs=F.lit(width))
    start = F.col("attack_time")
    last = start + length - F.expr("INTERVAL 0.000001 SECOND")
    touched = F.array_distinct(F.array(TB.bucket_index(start, width), TB.bucket_index(last, width)))
    requests = logs.where(F.col("timestamp").isNotNull()).withColumn("_bucket", TB.bucket_index(F.col("timestamp"), width))
    return (
        requests.join(windows.withColumn("_bucket", F.explode(touched)), ["ip_address", "_bucket"])
        .where((F.col("timestamp") >= start) & (F.col("timestamp") < start + length))
        .drop("_bucket")
    )


def episode_windows(alerts: DataFrame, window: str = WINDOW) -> DataFrame:
    """Each alerted (attack_time, ip_address) once, with its largest count and
    the start of its episode: the client's alerts that follow each other at
    exactly one window length.

    Along such a run, window index minus row number is constant; starts that
    are out of step with each other are numbered apart.  Windows partition by
    client over alert rows only (at most one per client and window).
    """
    width = TB.parse_interval(window)
    one = alerts.groupBy("attack_time", "ip_address").agg(F.max("request_count").alias("request_count"))
    steps = one.withColumn("_step", F.pmod(F.unix_micros("attack_time"), F.lit(width * 1_000_000)))
    number = F.row_number().over(Window.partitionBy("ip_address", "_step").orderBy("attack_time"))
    islands = steps.withColumn("_island", TB.bucket_index(F.col("attack_time"), width) - number)
    start = F.min("attack_time").over(Window.partitionBy("ip_address", "_step", "_island"))
    return islands.withColumn("episode_start", start).drop("_step", "_island")


def attack_episodes(alerts: DataFrame, window: str = WINDOW) -> DataFrame:
    """Merge a client's alerts in back-to-back windows into episodes."""
    width = TB.parse_interval(window)
    return episode_windows(alerts, window).groupBy("ip_address", "episode_start").agg(
        (F.max("attack_time") + F.make_dt_interval(secs=F.lit(width))).alias("episode_end"),
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.sum("request_count").cast("bigint").alias("requests"),
        F.max("request_count").cast("bigint").alias("peak_requests"),
    )


def episode_context(alerts: DataFrame, logs: DataFrame, window: str = WINDOW) -> DataFrame:
    """Attack episodes with what the attacker did meanwhile: requests,
    distinct endpoints, errors, bytes and the endpoint asked for most (ties in
    binary order).  Episodes without a request in ``logs`` stay, with zeros."""
    windows = episode_windows(alerts, window).select("ip_address", "attack_time", "episode_start")
    per_endpoint = requests_in_windows(windows, logs, window).groupBy("ip_address", "episode_start", "endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_code") >= 400).alias("e"),
        F.sum("response_size_bytes").alias("b"),
    )
    done = per_endpoint.groupBy("ip_address", "episode_start").agg(
        F.sum("n").alias("requests"),
        F.count("endpoint").alias("endpoints"),
        F.sum("e").alias("errors"),
        F.sum("b").alias("bytes"),
        F.min(F.struct(-F.col("n"), "endpoint")).alias("top"),
    )
    episodes = attack_episodes(alerts, window).withColumnRenamed("requests", "alerted_requests")
    return episodes.join(done, ["ip_address", "episode_start"], "left").select(
        "ip_address", "episode_start", "episode_end", "windows", "alerted_requests",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "endpoints", "errors", "bytes")],
        F.col("top.endpoint").alias("top_endpoint"),
    )


def flood_collateral(alerts: DataFrame, logs: DataFrame, before: str = "10 minutes", window: str = WINDOW) -> DataFrame:
    """What each attack episode cost the clients that never caused an alert:
    their requests, server errors and 95th percentile response time during the
    episode and in the time ``before`` it.

    Bystanders' requests are first counted per instant and response time.
    Many attackers share their times, so each distinct stretch of time meets
    these counts once, minute by minute: no task holds more than one minute of
    traffic, and a thousand bots cost no more than one.
    """
    lead = F.make_dt_interval(secs=F.lit(TB.parse_interval(before)))
    episodes = attack_episodes(alerts, window).select("ip_address", "episode_start", "episode_end")
    quiet = (
        logs.where(F.col("timestamp").isNotNull())
        .join(alerts.select("ip_address").distinct(), "ip_address", "left_anti")
        .groupBy("timestamp", "response_ms")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code") >= 500).alias("errors"))
        .withColumn("_minute", TB.bucket_index(F.col("timestamp"), 60))
    )
    key = ["episode_start", "episode_end"]
    first, last = F.col("episode_start") - lead, F.col("episode_end")
    minutes = F.sequence(TB.bucket_index(first, 60), TB.bucket_index(last, 60))
    counts = (
        episodes.select(*key).distinct().withColumn("_minute", F.explode(minutes))
        .join(quiet, "_minute")
        .where((F.col("timestamp") >= first) & (F.col("timestamp") < last))
        .groupBy(*key, F.when(F.col("timestamp") < F.col("episode_start"), "before").otherwise("during").alias("phase"),
                 "response_ms")
        .agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))
    )
    phases = ("before", "during")
    totals = counts.groupBy(*key).agg(*[
        F.sum(F.when(F.col("phase") == p, F.col(c))).alias(f"{name}_{p}")
        for c, name in (("n", "requests"), ("errors", "errors")) for p in phases
    ])
    slow = nearest_rank(counts, [*key, "phase"], "response_ms", {"p95": 95}).groupBy(*key).agg(
        *[F.max(F.when(F.col("phase") == p, F.col("p95"))).alias(f"p95_ms_{p}") for p in phases]
    )
    return episodes.join(totals, key, "left").join(slow, key, "left").select(
        *episodes.columns,
        *[F.coalesce(f"{c}_{p}", F.lit(0)).cast("bigint").alias(f"{c}_{p}") for c in ("requests", "errors") for p in phases],
        *[f"p95_ms_{p}" for p in phases],
    )


def alert_audit(alerts: DataFrame, logs: DataFrame, threshold: int = THRESHOLD, window: str = WINDOW) -> DataFrame:
    """Check stored alerts against the requests: recount each alert's window."""
    stored = alerts.groupBy("attack_time", "ip_address").agg(F.max("request_count").cast("bigint").alias("stored_count"))
    counts = (
        requests_in_windows(stored.select("attack_time", "ip_address"), logs, window)
        .groupBy("attack_time", "ip_address")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    observed = F.coalesce("n", F.lit(0)).cast("bigint")
    return stored.join(counts, ["attack_time", "ip_address"], "left").select(
        "attack_time",
        "ip_address",
        "stored_count",
        observed.alias("observed_count"),
        F.when(observed > threshold, "confirmed").otherwise("unconfirmed").alias("status"),
    )
