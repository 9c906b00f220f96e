"""Session settings and the shared work folder.

Jobs that write (sinks, streaming checkpoints, quarantine tables) put their
output under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``.  Every run takes a fresh sub-folder, so nothing is
ever cleared or overwritten by a rerun.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in the tables are UTC; pin the session time zone to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune_for_input(spark: SparkSession, input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Size shuffles and scan splits for an input of ``input_bytes``.

    Shuffle partitions are chosen so each holds about ``target_partition_bytes``
    before adaptive execution coalesces small ones; scan splits are as large
    as the target (fewer, fuller tasks on big folders); adaptive skew
    handling splits oversized join partitions (a client that sends a third of
    all requests).  Returns the settings applied.
    """
    cores = max(1, spark.sparkContext.defaultParallelism)
    partitions = max(cores * 2, int(input_bytes // target_partition_bytes) + 1)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a
    laptop), a fresh local folder is created and registered; on a cluster an
    absent setting is an error, because executors cannot share a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(id(spark.sparkContext))
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="httplog-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_ROOTS[id(spark.sparkContext)] = root
    return root


_LOCAL_ROOTS: dict[int, str] = {}


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "httplog", job, uuid.uuid4().hex)
