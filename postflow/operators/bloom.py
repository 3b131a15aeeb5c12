"""A Bloom filter stored as a DataFrame, so that it never has to fit on a single machine.

This is a split block filter (Putze, Sanders and Singler, 2007): a key hashes to one row and sets
one bit in each of the row's eight words. At 32 keys per row it uses 2.25 bytes per key, with a
false positive rate of about 0.1%.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 32
WORDS = tuple(f"word_{index}" for index in range(8))


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over ``key``. Every row stores the total block count in ``blocks``."""
    num_blocks = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
    return (
        df.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(
            *[
                F.bit_or(_bit_mask(key, index)).alias(word)
                for index, word in enumerate(WORDS)
            ]
        )
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false only if ``key`` is definitely not in ``bloom_filter``."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df.withColumn(output_col, F.lit(False))
    bit_checks = [
        F.col(word).bitwiseAND(_bit_mask(key, index)) != 0
        for index, word in enumerate(WORDS)
    ]
    return (
        df.withColumn("block", _block_index(key, first_block.blocks))
        .join(bloom_filter, "block", "left")
        .select(
            *df.columns,
            F.coalesce(reduce(and_, bit_checks), F.lit(False)).alias(output_col),
        )
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_mask(key: str, word_index: int) -> Column:
    """Return the key's single-bit mask for one word, selected by six bits of a second hash."""
    bit_position = F.shiftright(
        F.xxhash64(F.lit("bits"), key), 6 * word_index
    ).bitwiseAND(63)
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_position.cast("int")
    )
