"""Input tables and intermediate results of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from httplog.session import run_folder


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(rows: DataFrame, job: str) -> str:
    """A new folder below the cluster's shared checkpoint folder that holds ``rows``."""
    folder = run_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return folder


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` computed once and read back from shared storage, so that later
    steps neither repeat the work nor lose it with an executor."""
    return rows.sparkSession.read.schema(rows.schema).parquet(written(rows, job))
