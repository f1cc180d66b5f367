"""A split-block Bloom filter stored as a DataFrame, so it doesn't have to fit on one machine.

Each address hashes to one block of eight 64-bit words and sets one bit per word. At 32 addresses
per block, the filter uses two bytes per address and has a false positive rate of about 0.1%.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, col, expr, lit, pmod, xxhash64

WORDS_PER_BLOCK = 8
ADDRESSES_PER_BLOCK = 32


def required_blocks(num_addresses: int) -> int:
    """Return the number of blocks needed for ``num_addresses`` distinct addresses."""
    return max(1, math.ceil(num_addresses / ADDRESSES_PER_BLOCK))


def build_filter(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over the column's values, as ``(block, words)`` rows."""
    words = array(*map(bit_or, _bit_masks()))
    return (
        _with_block_and_bits(df, column, num_blocks)
        .groupBy("block")
        .agg(words.alias("words"))
    )


def probe_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``maybe_member`` to rows with distinct ``column`` values. There are no false negatives."""
    bit_checks = (
        col("words")[i].bitwiseAND(mask) != 0 for i, mask in enumerate(_bit_masks())
    )
    maybe_member = col("words").isNotNull() & reduce(and_, bit_checks)
    joined = _with_block_and_bits(df, column, num_blocks).join(
        bloom_filter, "block", "left"
    )
    return joined.select(*df.columns, maybe_member.alias("maybe_member"))


def _with_block_and_bits(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    block = pmod(xxhash64(column), lit(num_blocks))
    return df.withColumns({"block": block, "bits": xxhash64(lit("bits"), column)})


def _bit_masks() -> list[Column]:
    # Each word's bit position comes from a separate six-bit slice of the hash.
    return [
        expr(f"1L << int((bits >> {6 * word}) & 63)") for word in range(WORDS_PER_BLOCK)
    ]
