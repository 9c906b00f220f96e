"""Streaming ingest from log files landing in a watched folder.

The file source records every file it has taken in its checkpoint, so a
stop and restart on the same checkpoint neither skips nor repeats a file.
``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from httplog.operators.parse import clean_logs
from httplog.schema import WEBLOG_FIELDS
from httplog.sources.logs import read_lines
from httplog.streaming import queries as P


def file_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean request rows from the text files landing in ``folder``."""
    return clean_logs(read_lines(spark, folder, streaming=True, max_files_per_trigger=max_files_per_trigger))


def ingest_files(
    spark: SparkSession, folder: str, sink: P.Sink, max_files_per_trigger: int | None = None, bounded: bool = True
) -> DataFrame | StreamingQuery:
    """Append every clean row of the landed files to the request table and
    return the table read back once the available files are processed, or the
    running query if not ``bounded``."""
    q = P.start_clean_logs(file_log_stream(spark, folder, max_files_per_trigger), sink, bounded=bounded)
    if not bounded:
        return q
    P.await_bounded(q)
    return spark.read.parquet(sink.path).select(*WEBLOG_FIELDS)


def detect_floods_in_files(
    spark: SparkSession, folder: str, sink: P.Sink, max_files_per_trigger: int | None = None, bounded: bool = True,
    **detector,
) -> DataFrame | StreamingQuery:
    """Flood alerts over the landed files with the topic detector's window,
    watermark and threshold; returns the alert table read back, or the
    running query if not ``bounded``."""
    q = P.start_ddos_alerts(file_log_stream(spark, folder, max_files_per_trigger), sink, bounded=bounded, **detector)
    if not bounded:
        return q
    P.await_bounded(q)
    return spark.read.parquet(sink.path)
