"""A blocked Bloom filter kept as a small table.

Every key belongs to one block of eight 32-bit words and sets one bit in each
word, so a test reads a single row.  The table grows with the number of keys up
to :data:`MOST_BLOCKS` rows, which is why it may be broadcast.  Beyond that, more
keys only mean more false positives, and callers follow it with an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block of 256 bits holds 16 keys at about one false positive in a thousand.
BLOCKS, MOST_BLOCKS = 1 << 16, 1 << 20
KEYS_A_BLOCK = 16
WORDS = 8


def blocks_for(keys: int) -> int:
    """Blocks for a number of keys: 2 MB of bits for up to a million, 32 MB at most, for 16 million."""
    needed = -(-keys // KEYS_A_BLOCK)
    return min(max(BLOCKS, 1 << max(needed - 1, 0).bit_length()), MOST_BLOCKS)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(blocks))


def _mask(key: Column, word: int) -> Column:
    """The bit that ``key`` sets in a word of its block: five bits of its hash choose it."""
    five_bits = F.shiftright(F.xxhash64(key), 5 * word).bitwiseAND(F.lit(31))
    return F.call_function("shiftleft", F.lit(1), five_bits.cast("int"))


def build(keys: DataFrame, column: str, blocks: int = BLOCKS) -> DataFrame:
    """The filter of all non-null values of ``column``: one row for each block in use."""
    key = F.col(column)
    return (
        keys.where(key.isNotNull())
        .groupBy(_block(key, blocks).alias("_block"))
        .agg(*(F.bit_or(_mask(key, i)).alias(f"_word{i}") for i in range(WORDS)))
    )


def possible(rows: DataFrame, column: str, bloom: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``rows`` with a boolean ``_possible``: false only where the value of
    ``column`` is certainly not in the filter.  A null is in no filter."""
    key = F.col(column)
    bits = [F.col(f"_word{i}").bitwiseAND(_mask(key, i)) != 0 for i in range(WORDS)]
    hit = bits[0]
    for bit in bits[1:]:
        hit = hit & bit
    return (
        rows.withColumn("_block", _block(key, blocks))
        .join(F.broadcast(bloom), "_block", "left")
        .withColumn("_possible", F.coalesce(hit & key.isNotNull(), F.lit(False)))
        .drop("_block", *(f"_word{i}" for i in range(WORDS)))
    )
