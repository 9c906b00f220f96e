"""The shortest list of address blocks that covers a set of addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from httplog.functions.ip import V4_MAPPED_PREFIX, ip_key


def _half(key: Column, start: int) -> Column:
    """Sixteen hex digits of an address key as a signed 64-bit number."""
    return F.conv(F.substring(key, start, 16), 16, -10).cast("bigint")


def address_blocks(alerts: DataFrame) -> DataFrame:
    """CIDR blocks covering exactly the valid client addresses of ``alerts``,
    as few as possible, each with its addresses and its alert rows.

    A block of 2^k addresses belongs to the set when it holds 2^k of them, and
    to the shortest list when the block of twice its size does not.  With n
    addresses no block has more than n, so each address is counted in
    log2(n) + 1 blocks.
    """
    addresses = (
        alerts.groupBy("ip_address").agg(F.count(F.lit(1)).alias("alerts"))
        .select(ip_key(F.col("ip_address")).alias("key"), "alerts")
        .where(F.col("key").isNotNull())
        .groupBy("key").agg(F.sum("alerts").alias("alerts"))
    )
    largest = addresses.agg((F.length(F.bin(F.count(F.lit(1)))) - 1).alias("largest"))
    v4 = F.col("key").startswith(V4_MAPPED_PREFIX)
    full = (
        addresses.join(F.broadcast(largest), how="inner")
        .select(F.when(v4, 4).otherwise(6).alias("ip_version"), _half(F.col("key"), 1).alias("high"),
                _half(F.col("key"), 17).alias("low"), "alerts", F.explode(F.sequence(F.lit(0), "largest")).alias("size"))
        .withColumn("low", F.expr("shiftleft(shiftright(low, size), size)"))
        .groupBy("ip_version", "high", "low", "size")
        .agg(F.count(F.lit(1)).alias("addresses"), F.sum("alerts").alias("alerts"))
        .where(F.col("addresses") == F.expr("shiftleft(1L, size)"))
    )
    halves = full.where("size > 0").select(
        "ip_version", "high", (F.col("size") - 1).alias("size"),
        F.explode(F.array("low", F.expr("low + shiftleft(1L, size - 1)"))).alias("low"),
    )
    digits = F.lower(F.concat(F.lpad(F.hex("high"), 16, "0"), F.lpad(F.hex("low"), 16, "0")))
    octets = [F.conv(F.substring(digits, 25 + 2 * i, 2), 16, 10) for i in range(4)]
    groups = [F.substring(digits, 1 + 4 * i, 4) for i in range(8)]
    v4_text = F.concat(F.concat_ws(".", *octets), F.lit("/"), F.lit(32) - F.col("size"))
    v6_text = F.concat(F.concat_ws(":", *groups), F.lit("/"), F.lit(128) - F.col("size"))
    return full.join(halves, ["ip_version", "high", "low", "size"], "left_anti").select(
        F.when(F.col("ip_version") == 4, v4_text).otherwise(v6_text).alias("cidr"),
        "ip_version", F.col("addresses").cast("bigint").alias("addresses"), F.col("alerts").cast("bigint").alias("alerts"),
    )
