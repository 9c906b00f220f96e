"""Losses and repeats of a table against its source, by content.

Comparing counts lets a lost row and a repeated one cancel out, and joining the
rows of both sides moves them all.  Here each side is summed up first: the rows
of an hour are dealt into parts by a hash of their content, and for each part
the hashes are added up, in any order.  Parts with equal sums hold the same rows.
Only the rows of the others are grouped by content, and of each row only its
hour and a 128-bit hash are kept for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from httplog.functions import timebuckets as TB
from httplog.schema import WEBLOG_FIELDS
from httplog.session import run_folder

# Parts of an hour; a single lost row makes one of them worth a closer look.
PARTS = 256

_PRINTS = "hour_start timestamp, part int, side int, a bigint, b bigint"


def content_hashes(rows: DataFrame, side: int) -> DataFrame:
    """(``hour_start``, ``part``, ``side``, ``a``, ``b``) for each request row; nulls equal nulls."""
    values = [F.col(c) for c in WEBLOG_FIELDS]
    # Hashing skips nulls, so their places are hashed too.
    values += [v.isNull() for v in values]
    a, b = F.xxhash64(*values), F.xxhash64(F.lit(1), *values)
    return rows.select(
        TB.bucket_start(F.col("timestamp"), 3600).alias("hour_start"), F.pmod(a, F.lit(PARTS)).cast("int").alias("part"),
        F.lit(side).alias("side"), a.alias("a"), b.alias("b"),
    )


def audit(source: DataFrame, sink: DataFrame) -> DataFrame:
    """One row per UTC hour of request rows in either table: how many each holds,
    how many of the source's the sink lacks (``lost_rows``), and how many it
    holds beyond the source (``surplus_rows``).

    A content that occurs s times in the source and t times in the sink counts
    s - t rows as lost, or t - s as surplus.  Rows without a time form one row
    with a null hour.
    """
    spark, folder = source.sparkSession, run_folder(source.sparkSession, "content_hashes")
    content_hashes(source, 1).unionByName(content_hashes(sink, -1)).write.parquet(folder)
    rows = spark.read.schema(_PRINTS).parquet(folder)
    balance = lambda c: F.sum(F.col(c).cast("decimal(20,0)") * F.col("side"))
    parts = rows.groupBy("hour_start", "part").agg(
        F.count_if(F.col("side") > 0).alias("source_rows"), F.count_if(F.col("side") < 0).alias("sink_rows"), balance("a").alias("a"), balance("b").alias("b")
    )
    differ = parts.where("source_rows <> sink_rows or a <> 0 or b <> 0").select(F.col("hour_start").alias("hour"), F.col("part").alias("number"))
    same_part = F.col("hour_start").eqNullSafe(F.col("hour")) & (F.col("part") == F.col("number"))
    contents = rows.join(differ, same_part, "left_semi").groupBy("hour_start", "a", "b").agg(F.sum("side").alias("net"))
    counts = [
        parts.select("hour_start", "source_rows", "sink_rows", F.lit(0).alias("lost_rows"), F.lit(0).alias("surplus_rows")),
        contents.select("hour_start", F.lit(0).alias("source_rows"), F.lit(0).alias("sink_rows"), F.greatest("net", F.lit(0)).alias("lost_rows"), F.greatest(-F.col("net"), F.lit(0)).alias("surplus_rows")),
    ]
    names = ["source_rows", "sink_rows", "lost_rows", "surplus_rows"]
    return counts[0].unionByName(counts[1]).groupBy("hour_start").agg(*(F.sum(n).cast("bigint").alias(n) for n in names))
