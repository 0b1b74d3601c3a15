"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), made of built-in functions alone.

A key sets one bit in each of the eight words of a single 512-bit block. The filter is thus a small
table of blocks, built by a grouping and probed by one broadcast look-up for each key.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.session import materialize

# 32 MB of bits. More keys than fit raise the rate of false positives, never the filter's size.
MAX_BLOCKS = 2**19

_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, rows: DataFrame, key: str, bits_per_key: float = 16) -> Self:
        """The filter of a column. At 16 bits for each key, about one other in 1,000 passes it."""
        count = min(
            max(math.ceil(rows.count() * bits_per_key / (64 * _WORDS_PER_BLOCK)), 1),
            MAX_BLOCKS,
        )
        words = array(*(bit_or(bit) for bit in _bit_masks(rows[key]))).alias("words")
        blocks = rows.groupBy(_block_index(rows[key], count).alias("block")).agg(words)
        return cls(materialize(blocks), count)

    def possible_hits(self, rows: DataFrame, key: str) -> DataFrame:
        """All rows whose key is in the filter, and a few others. No row is shuffled."""
        return self._probed(rows, key, "left_semi")

    def certain_misses(self, rows: DataFrame, key: str) -> DataFrame:
        """The rest of the rows."""
        return self._probed(rows, key, "left_anti")

    def _probed(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        blocks = broadcast(self.blocks)
        tests = [_block_index(rows[key], self.block_count) == blocks["block"]]
        for word, bit in enumerate(_bit_masks(rows[key])):
            tests.append(blocks["words"][word].bitwiseAND(bit) != 0)
        return rows.join(blocks, reduce(operator.and_, tests), how)


def _block_index(key: Column, count: int) -> Column:
    return pmod(xxhash64(key), lit(count))


def _bit_masks(key: Column) -> list[Column]:
    draws = xxhash64(key, lit(1))
    one = lit(1).cast("long")
    places = (
        shiftright(draws, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    )
    return [call_function("shiftleft", one, place) for place in places]
