"""Structured Streaming jobs: ingest, flood detection, counters, quarantine.

Each job is a function from a streaming DataFrame to a started
``StreamingQuery`` with its own checkpoint folder, so it resumes after a
stop or an executor loss without losing or repeating records: the file
sink commits each micro-batch atomically with its offsets, and the keyed
table sink writes the changes of each batch to a folder of its own.

Sinks are Parquet folders by default; a ``Sink``'s ``format`` and
``options`` pass any other writer (Kafka, a search-store connector) through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.errors import AnalysisException

from httplog.operators import detect
from httplog.operators.parse import clean_logs, decode_payload, rejected_lines
from httplog.schema import WEBLOG_FIELDS


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk)
    instead of executor heap maps; set before a query's first start, since a
    checkpoint keeps the provider it was created with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


@dataclass
class Sink:
    """Where a streaming query writes: a path (or resource) and a format."""

    path: str
    checkpoint: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    partition_by: list[str] | None = None


def _trigger(writer, bounded: bool, processing_time: str | None):
    if bounded:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_sink(df: DataFrame, sink: Sink, name: str, mode: str = "append", bounded: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .format(sink.format)
        .option("checkpointLocation", sink.checkpoint)
        .options(**sink.options)
    )
    if sink.partition_by:
        writer = writer.partitionBy(*sink.partition_by)
    writer = _trigger(writer, bounded, processing_time)
    return writer.start(sink.path) if sink.format in ("parquet", "json", "orc", "csv", "text") else writer.start()


def clean_stream(records: DataFrame) -> DataFrame:
    """Topic records -> typed request rows (invalid UTF-8 repaired)."""
    return clean_logs(decode_payload(records))


def merged_partitions(partitions: list[DataFrame], watermark: str = detect.WATERMARK) -> DataFrame:
    """Typed request rows of several topic partitions, each with a watermark of its own.

    A fast replay reads some partitions ahead of others.  With one watermark for
    the topic, the rows of a lagging partition come too late for their
    windows.  Spark takes the least of several watermarks (its default policy), so
    a window closes only once every partition has passed it.  State grows with
    the lag, and a partition without any record holds all windows open.  The
    rows carry their watermark: give the detector none.
    """
    timed = [clean_stream(p).where(F.col("timestamp").isNotNull()).withWatermark("timestamp", watermark) for p in partitions]
    return reduce(DataFrame.unionByName, timed)


def numbered(records: DataFrame) -> DataFrame:
    """Topic records with the ``line_no`` that the producer put in a header."""
    header = F.filter("headers", lambda h: h["key"] == "line_no")
    return records.withColumn("line_no", F.try_element_at(header, F.lit(1))["value"].cast("string").cast("bigint"))


# Line numbers that share one state: a group never holds more lines than this, and their repeats.
LINES_PER_STATE = 1 << 16


def _merged(starts: np.ndarray, ends: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges of numbers, sorted, with new numbers added."""
    order = np.argsort(np.concatenate([starts, new]), kind="stable")
    first, last = np.concatenate([starts, new])[order], np.concatenate([ends, new])[order]
    gap = np.append(True, first[1:] > last[:-1] + 1)
    return first[gap], last[np.append(gap[1:], True)]


def _first_arrivals(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Lines whose number is in none of the ranges seen so far."""
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ((), ())))
    for messages in batches:
        messages = messages.drop_duplicates("line_no")
        numbers = messages["line_no"].to_numpy(np.int64)
        at = np.searchsorted(starts, numbers, "right") - 1
        seen = numbers <= np.append(ends, -1)[at] if len(ends) else np.zeros(len(numbers), bool)
        seen &= at >= 0
        starts, ends = _merged(starts, ends, numbers[~seen]) if not seen.all() else (starts, ends)
        yield messages.loc[~seen, ["line_no", "value"]]
    state.update((starts.tolist(), ends.tolist()))


def lines_once(messages: DataFrame) -> DataFrame:
    """Typed request rows of numbered messages, each line once whenever it is
    sent again, with the UTC ``day``.

    The state holds ranges of line numbers, so it grows with the gaps in what
    has arrived, not with the lines.  Messages without a number are left out."""
    lines = messages.where(F.col("line_no").isNotNull()).select("line_no", "value", F.floor(F.col("line_no") / LINES_PER_STATE).alias("block"))
    first = lines.groupBy("block").applyInPandasWithState(
        _first_arrivals, "line_no long, value binary", "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout
    )
    return clean_logs(decode_payload(first, keep=["line_no"]), keep=["line_no"]).withColumn("day", F.to_date("timestamp"))


def start_clean_logs(lines: DataFrame, sink: Sink, bounded: bool = True, name: str = "weblogs", **kw) -> StreamingQuery:
    """Append every clean row, late or not (this branch has no watermark).  A
    sink partitioned by ``day`` gets the UTC day of the request.  Queries that
    run in one session need different names."""
    rows = lines.select(*WEBLOG_FIELDS)
    if "day" in (sink.partition_by or ()):
        rows = rows.withColumn("day", F.to_date("timestamp"))
    return start_sink(rows, sink, name, bounded=bounded, **kw)


def start_ddos_alerts(
    logs: DataFrame,
    sink: Sink,
    threshold: int = detect.THRESHOLD,
    window: str = detect.WINDOW,
    watermark: str | None = detect.WATERMARK,
    bounded: bool = True,
    max_ahead: str | None = None,
    name: str = "security_alerts",
    **kw,
) -> StreamingQuery:
    """Append one alert per (window, client) above the threshold, emitted once
    the watermark passes the window end and never revised.  ``max_ahead``
    keeps future-dated rows from advancing the watermark."""
    alerts = detect.ddos_alerts(logs, threshold=threshold, window=window, watermark=watermark, max_ahead=max_ahead)
    return start_sink(alerts, sink, name, bounded=bounded, **kw)


def run_pipeline(
    logs: DataFrame,
    weblogs_sink: Sink,
    alerts_sink: Sink,
    bounded: bool = True,
    threshold: int = detect.THRESHOLD,
    window: str = detect.WINDOW,
    watermark: str = detect.WATERMARK,
    names: tuple[str, str] = ("weblogs", "security_alerts"),
) -> tuple[StreamingQuery, StreamingQuery]:
    """One cleaned stream feeding two concurrent queries: the request table
    and the flood-alert table, each with its own checkpoint.

    Unbounded runs end when either query ends (the other is stopped).
    Bounded runs process what is available; each query stops on its own,
    and a failure of either stops the other and is raised.
    """
    q_logs = start_clean_logs(logs, weblogs_sink, bounded=bounded, name=names[0])
    q_alerts = start_ddos_alerts(logs, alerts_sink, threshold, window, watermark, bounded=bounded, name=names[1])
    queries = (q_logs, q_alerts)
    try:
        if bounded:
            for q in queries:
                q.awaitTermination()
        else:
            # Other queries of the session may end without effect on these two.
            while not any(q.awaitTermination(1) for q in queries):
                pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
    return queries


def minute_metrics(logs: DataFrame, watermark: str = detect.WATERMARK, window: str = "1 minute") -> DataFrame:
    """Requests, errors and bytes per event-time window, emitted once closed."""
    timed = logs.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", watermark)
    return timed.groupBy(F.window("timestamp", window)).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("status_code") >= 400).cast("bigint").alias("errors"),
        F.coalesce(F.sum("response_size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    ).select(F.col("window.start").alias("window_start"), "requests", "errors", "bytes")


def client_totals(logs: DataFrame) -> DataFrame:
    """Running per-client totals over the whole stream (update mode)."""
    return logs.groupBy("ip_address").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.coalesce(F.sum("response_size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.max("timestamp").alias("last_seen"),
    )


# ---- keyed table with one folder of changes per batch ------------------------


class KeyedTable:
    """A table keyed by ``key`` to which each micro-batch adds its changed rows.

    Batch ``b`` writes only its own changes, to the folder ``batch=b``; the
    latest row of a key counts.  A batch replayed after a failure writes the
    same folder again, so nothing is doubled, and readers see all earlier
    batches meanwhile.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, schema: str | None = None) -> DataFrame:
        """The latest row of every key; empty (with ``schema``) before the first
        batch has run.  A missing batch is an error, as its changes are lost."""
        try:
            changes = self.spark.read.parquet(self.path)
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)
        present = {int(m[1]) for m in (re.search(r"/batch=(\d+)/", f) for f in changes.inputFiles()) if m}
        missing = sorted(set(range(max(present) + 1)) - present)
        if missing:
            raise RuntimeError(f"batches {missing} of {self.path} are missing")
        columns = [c for c in changes.columns if c not in (self.key, "batch")]
        latest = changes.groupBy(self.key).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
        return latest.select(self.key, "row.*")


def start_client_totals(logs: DataFrame, table: KeyedTable, checkpoint: str, bounded: bool = True) -> StreamingQuery:
    """Upsert each batch's changed per-client totals into a keyed table."""
    totals = client_totals(logs)
    writer = (
        totals.writeStream.queryName("client_totals")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
    )
    return _trigger(writer, bounded, None).start()


def rejected_records(records: DataFrame) -> DataFrame:
    """Non-blank records failing the grammar, with their coordinates."""
    decoded = decode_payload(records, keep=["partition", "offset", "timestamp"])
    return rejected_lines(decoded, keep=["partition", "offset", "timestamp"]).select(
        "partition", "offset", F.col("timestamp").alias("arrival_time"), "value"
    )


def await_bounded(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")
