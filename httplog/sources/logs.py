"""Log sources: plain text files and the log topic, batch or streaming.

The same cleaning functions run over every source because each source is
reduced to a ``value`` column (plus topic coordinates where there are any).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from httplog.schema import LINES, TOPIC_RECORDS

DEFAULT_TOPIC = "weblogs"


def read_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    line_sep: str = "\n",
) -> DataFrame:
    """One row per physical line of the text files under ``path``.

    The schema is fixed to one ``value`` string.  A missing path is an
    error for batch reads; a streaming read watches the folder and picks up
    each new file exactly once (the file source's commit log records it).
    """
    if streaming:
        reader = spark.readStream.schema(LINES).option("lineSep", line_sep)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.text(path)
    return spark.read.schema(LINES).option("lineSep", line_sep).text(path)


def read_csv_source(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """A CSV export read for counting: only its first column is kept, all
    as text (no type inference pass), the first line of each file taken as a header.

    Quoted fields may hold commas, doubled quotes and line breaks, so a file is
    read by one task; large exports come as several files.
    """
    reader = spark.read.option("header", header).option("inferSchema", False).option("multiLine", True).option("escape", '"')
    df = reader.csv(path)
    return df.select(df.columns[0])


def count_rows(df: DataFrame) -> DataFrame:
    """One-row count (column ``n``) for reconciliation."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
    min_partitions: int | None = None,
    partitions: list[int] | None = None,
) -> DataFrame:
    """The log topic as a streaming DataFrame (Kafka connector required), or
    only some of its ``partitions``.

    ``min_partitions`` (default: the cluster's default parallelism) lets the
    connector split topic partitions into more tasks, since parsing is
    CPU-bound and a topic may have few partitions.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe" if partitions is None else "assign", topic if partitions is None else json.dumps({topic: partitions}))
        .option("startingOffsets", starting_offsets)
        .option("minPartitions", int(min_partitions or spark.sparkContext.defaultParallelism))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_archive(
    spark: SparkSession,
    path: str,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
    schema: StructType = TOPIC_RECORDS,
) -> DataFrame:
    """Records of the log topic archived as Parquet, in the Kafka source's
    shape (key, value, topic, partition, offset, timestamp, timestampType).

    Streaming reads replay the archive through the file source, which lets
    the streaming jobs run without a broker.
    """
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        folder, name = _as_folder(spark, path, schema)
        if name:
            reader = reader.option("pathGlobFilter", name)
        return reader.parquet(folder)
    return spark.read.schema(schema).parquet(path)


def _as_folder(spark: SparkSession, path: str, schema: StructType) -> tuple[str, str | None]:
    """The streaming file source watches folders.  A dataset stored as one
    file is watched through its parent folder with a filter on its name."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    target = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(target.split("://")[-1]):
        parent, _, name = target.rpartition("/")
        return parent or "/", name
    return path, None
