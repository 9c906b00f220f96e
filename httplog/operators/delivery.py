"""Which lines of a log file never reached the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from httplog.functions.grammar import is_blank


def lost_lines(lines: DataFrame, sent: DataFrame) -> DataFrame:
    """Non-blank lines whose ``line_no`` no message carries, unchanged."""
    return lines.where(~is_blank(F.col("value"))).join(sent.select("line_no").distinct(), "line_no", "left_anti")


def lost_stretches(lines: DataFrame, sent: DataFrame, block: int = 100_000) -> DataFrame:
    """Lost lines as stretches of the file: lines belong together when every
    non-blank line between them is lost too, that is, when equally many
    delivered lines lie before them.

    Delivered lines are counted per block of ``block`` line numbers first, so
    one task orders a row per block, never a row per line.
    """
    arrived = sent.select("line_no").distinct().withColumn("arrived", F.lit(1))
    marked = (
        lines.where(~is_blank(F.col("value"))).select("line_no")
        .join(arrived, "line_no", "left")
        .select("line_no", F.coalesce("arrived", F.lit(0)).alias("arrived"), F.floor(F.col("line_no") / block).alias("block"))
    )
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy("block").agg(F.sum("arrived").alias("n")).select(
        "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return (
        marked.withColumn("upto", F.sum("arrived").over(within))
        .where("arrived = 0")
        .join(blocks, "block")
        .groupBy((F.col("before") + F.col("upto")).alias("delivered"))
        .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
             F.count(F.lit(1)).cast("bigint").alias("lines"))
        .drop("delivered")
    )
