"""A Bloom filter stored as a table, built with an aggregation and probed with a join.

Uses the split-block layout (Putze, Sanders and Singler, 2007): a key sets one bit in each of the
eight words of one row. There are no false negatives. The false positive rate is 1 in 30 at 8 bits
per key, 1 in 200 at 12 bits, and under 1 in a million at 64.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMN = "__block"
_HASH_COLUMN = "__hash"
_WORD_COLUMNS = [f"__word_{index}" for index in range(8)]
# A key's bit mask for each word, selected by six bits of its hash.
_BIT_MASK_SQL = {
    word: f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {6 * index}) & 63))"
    for index, word in enumerate(_WORD_COLUMNS)
}

SCHEMA = ", ".join(f"{name} bigint" for name in (BLOCK_COLUMN, *_WORD_COLUMNS))
TEMP_COLUMNS = (_HASH_COLUMN, BLOCK_COLUMN, *_WORD_COLUMNS)


def num_blocks_for_bits(n_bits: int) -> int:
    return n_bits // (64 * len(_WORD_COLUMNS)) + 1


def with_block(rows: DataFrame, hashed: Column, n_blocks: int) -> DataFrame:
    """Add the key's 64-bit hash and ``BLOCK_COLUMN``, the index of the filter block it maps to."""
    return rows.withColumn(_HASH_COLUMN, hashed).withColumn(
        BLOCK_COLUMN, F.pmod(F.xxhash64(_HASH_COLUMN), n_blocks)
    )


def build(rows: DataFrame, hashed: Column, n_blocks: int) -> DataFrame:
    """Build the filter table, with one row per non-empty block and at most ``n_blocks`` rows."""
    words = [
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASK_SQL.items()
    ]
    return with_block(rows, hashed, n_blocks).groupBy(BLOCK_COLUMN).agg(*words)


def might_contain() -> Column:
    """Return the membership test for a row joined to its block; null if no block matched."""
    return F.expr(
        " AND ".join(f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_SQL.items())
    )
