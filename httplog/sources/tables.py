"""Scans of the stored tables with their fixed schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Reads apply the declared schema, so
column pruning and filter pushdown reach the Parquet scan and nothing is
inferred.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from httplog.schema import TABLE_SCHEMAS, WEBLOGS

# The stored request table: the nine fields plus its UTC day partition.
WEBLOGS_BY_DAY = T.StructType(WEBLOGS.fields + [T.StructField("day", T.DateType())])
# The same with the number of the line that each request was logged on.
NUMBERED_BY_DAY = T.StructType([T.StructField("line_no", T.LongType())] + WEBLOGS_BY_DAY.fields)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Batch scan of one stored table."""
    schema = TABLE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table that jobs add to, without a row before the first of them."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it has fewer splits than cores.

    Parsing raw lines is CPU-bound; a table stored as a few large row groups
    would otherwise be parsed by a few tasks.  Scans that already have at
    least one split per core (any large table) are returned unchanged.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if splits < target else df


def weblog_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weblog_docs")


def alert_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_docs")


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")
