"""Arrival-time diagnostics of the log topic: lag, late and future-dated
records, and per-partition offset audits.

A record is identified by (partition, offset); its event time is the parsed
request time, its arrival time the record timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from httplog.functions import timebuckets as TB
from httplog.functions.grammar import decode_utf8
from httplog.operators.detect import THRESHOLD, WINDOW
from httplog.operators.parse import clean_logs
from httplog.session import checkpoint_root


def typed_records(records: DataFrame) -> DataFrame:
    """Accepted records with their coordinates, arrival and event times."""
    decoded = records.select(
        "partition", "offset", F.col("timestamp").alias("arrival_time"), decode_utf8(F.col("value")).alias("value")
    )
    return clean_logs(decoded, keep=["partition", "offset", "arrival_time", "value"]).withColumnRenamed(
        "timestamp", "event_time"
    )


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


# Lag bands in seconds: [low, high) with the label shown.
LAG_BANDS = [
    ("0-1s", 0, 1),
    ("1-10s", 1, 10),
    ("10-60s", 10, 60),
    ("1-10min", 60, 600),
    ("10-60min", 600, 3600),
]


def ingest_lag_histogram(records: DataFrame) -> DataFrame:
    """Records per lag band (arrival minus event time) and their share."""
    rec = typed_records(records).where(F.col("event_time").isNotNull())
    lag = _seconds_between(F.col("arrival_time"), F.col("event_time"))
    band = F.when(lag < 0, "ahead")
    for label, lo, hi in LAG_BANDS:
        band = band.when((lag >= lo) & (lag < hi), label)
    band = band.otherwise("1h+")
    counts = rec.groupBy(band.alias("band")).agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    # At most seven bands: the share is taken over that tiny result.
    return counts.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy()))


def future_dated_lines(records: DataFrame, allowance_seconds: float = 60.0) -> DataFrame:
    """Records whose request time is more than ``allowance`` ahead of arrival."""
    rec = typed_records(records)
    ahead = _seconds_between(F.col("event_time"), F.col("arrival_time"))
    return rec.where(ahead > allowance_seconds).select(
        "partition", "offset", "event_time", "arrival_time", ahead.alias("ahead_seconds"), "value"
    )


def topic_offset_audit(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, offset range, offsets missing inside
    it, NULL payloads, first and last arrival."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count_distinct("offset")).cast("bigint").alias("missing_offsets"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("null_values"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


def with_watermark(records: DataFrame, delay_seconds: int = 60, block_seconds: int = 1) -> DataFrame:
    """Typed records with the ``watermark`` in force when they arrived: the
    greatest event time among strictly earlier records (by arrival time,
    partition, offset) minus the delay; NULL for the first.

    The running maximum is computed at three levels so that no window ever
    spans the whole topic: per arrival hour (an unpartitioned window over
    hourly maxima, a few thousand rows a year), per arrival second within
    its hour, and per record within its second.
    """
    # The parse runs once: the narrow typed records are checkpointed to the
    # shared checkpoint folder and both passes below read them from there.
    checkpoint_root(records.sparkSession)
    rec = (
        typed_records(records)
        .where(F.col("event_time").isNotNull())
        .select(
            "partition",
            "offset",
            "arrival_time",
            "event_time",
            "ip_address",
            TB.bucket_index(F.col("arrival_time"), block_seconds).alias("sec"),
        )
        .checkpoint()
    )
    # Level 2: per-second maxima and the max over earlier seconds of the hour.
    hour = F.floor(F.col("sec") * block_seconds / 3600)
    sec_max = rec.groupBy("sec").agg(F.max("event_time").alias("s_max")).withColumn("hour", hour)
    w_s = Window.partitionBy("hour").orderBy("sec").rowsBetween(Window.unboundedPreceding, -1)
    secs = sec_max.select("hour", "sec", F.max("s_max").over(w_s).alias("before_sec"))
    # Level 1: hourly maxima and the max over all earlier hours.
    hourly = sec_max.groupBy("hour").agg(F.max("s_max").alias("h_max"))
    w_h = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.select("hour", F.max("h_max").over(w_h).alias("before_hour"))
    before = secs.join(hourly, "hour").select("sec", F.greatest("before_sec", "before_hour").alias("before"))
    # Level 3: earlier records within the same second.
    w_r = Window.partitionBy("sec").orderBy("arrival_time", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rec.withColumn("before_row", F.max("event_time").over(w_r)).join(before, "sec")
    watermark = F.greatest("before_row", "before") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return rows.select("partition", "offset", "arrival_time", "event_time", "ip_address", watermark.alias("watermark"))


def late_arrivals(records: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Records whose event time is behind the watermark in force when they
    arrived."""
    behind = _seconds_between(F.col("watermark"), F.col("event_time"))
    return with_watermark(records, delay_seconds).where(F.col("event_time") < F.col("watermark")).select(
        "partition", "offset", "event_time", "arrival_time", behind.alias("behind_seconds")
    )


def correct_alerts(records: DataFrame, threshold: int = THRESHOLD, window: str = WINDOW,
                   delay_seconds: int = 60) -> DataFrame:
    """Floods counted over complete data beside what the live detector could
    count: it ignores a record whose window ended at or before the watermark.

    ``status`` is ``hidden`` where no alert was raised for lack of the ignored
    records, ``short`` where the alert's count is too low, else ``right``.
    """
    width = TB.parse_interval(window)
    start = TB.bucket_start(F.col("event_time"), width)
    ignored = F.coalesce(start + F.make_dt_interval(secs=F.lit(width)) <= F.col("watermark"), F.lit(False))
    live = F.col("live_count")
    return (
        with_watermark(records, delay_seconds)
        .groupBy(start.alias("attack_time"), "ip_address")
        .agg(F.count(F.lit(1)).alias("complete_count"), F.count_if(~ignored).alias("live_count"))
        .where(F.col("complete_count") > threshold)
        .withColumn("status", F.when(live <= threshold, "hidden").when(live < F.col("complete_count"), "short").otherwise("right"))
    )
