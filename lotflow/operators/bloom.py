"""Bloom filter semi-join for filtering wide rows by a large key set without shuffling them.

Joining to a key set that is too large to broadcast would shuffle every document or page. Its Bloom
filter uses two bytes per key and has a fixed maximum size, so it can always be broadcast. It passes
all matching rows and a few false positives, which an exact join removes after the rows are parsed.

This is a split-block Bloom filter, as in Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters" (2007): a key sets one bit in each word of one block. Blocks are stored as table rows, so
building the filter is an aggregation and probing it is a hash join, both using code generation.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from lotflow.sources.scratch import materialize

# Maximum number of blocks to broadcast (64 MB of bits). The false positive rate at this size is
# 1 in 1,000 with 32 million keys, 1 in 100 with 50 million, and 1 in 6 with 100 million.
MAX_BLOCKS = 1_000_000
# Limit for filters that only avoid shuffling normal-width rows: 8 MB, for 1/8 as many keys.
SMALL_FILTER_BLOCKS = MAX_BLOCKS // 8

_BITS_PER_KEY = 16
_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `size` blocks over the `key` columns; only non-empty `blocks` are stored."""

    blocks: DataFrame
    size: int
    key: StructType

    @classmethod
    def of(cls, keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> "BloomFilter":
        """Build a filter from `keys`, which is scanned twice. Nulls count as regular values."""
        required_blocks = math.ceil(
            keys.count() * _BITS_PER_KEY / (len(_WORD_COLUMNS) * _WORD_BITS)
        )
        size = min(max(required_blocks, 1), max_blocks)
        words = (bit_or(mask).alias(word) for word, mask in _bits().items())
        blocks = (
            _with_bloom_hashes(keys, keys.schema, size).groupBy("_block").agg(*words)
        )
        return cls(
            materialize(blocks.withColumnRenamed("_block", "_number")),
            size,
            keys.schema,
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the key set, plus a few false positives."""
        return self._probe(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the complement of `passed`: rows whose key is definitely not in the key set."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = [col(word).bitwiseAND(mask) != 0 for word, mask in _bits().items()]
        condition = [col("_block") == col("_number"), *bit_checks]
        probed = _with_bloom_hashes(df, self.key, self.size).join(
            broadcast(self.blocks), condition, how
        )
        return probed.drop("_block", "_bits")


def _with_bloom_hashes(
    df: DataFrame, key_schema: StructType, num_blocks: int
) -> DataFrame:
    key_cols = [col(field.name).cast(field.dataType) for field in key_schema]
    block = pmod(xxhash64(*key_cols), lit(num_blocks))
    bits = xxhash64(lit(1), *key_cols)
    return df.withColumns({"_block": block, "_bits": bits})


def _bits() -> dict[str, Column]:
    """Return a single-bit mask for each word of a block, derived from one byte of the key's hash."""
    one, masks = lit(1).cast("long"), {}
    for byte_index, word in enumerate(_WORD_COLUMNS):
        bit_index = (
            shiftright("_bits", 8 * byte_index).bitwiseAND(_WORD_BITS - 1).cast("int")
        )
        masks[word] = call_function("shiftleft", one, bit_index)
    return masks
