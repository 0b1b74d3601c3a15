"""Aggregate over many date ranges at once, without joining each range to every day it covers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)

from tillhouse.operators.joins import lookup_join

_LEVELS = date.max.toordinal().bit_length()


def sum_over_date_ranges(
    ranges: DataFrame, daily: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the ``measures`` in ``daily`` over each range, ``first_day`` to ``last_day`` inclusive.

    ``daily`` must contain the keys, ``day`` and the measures. Ranges with no matching rows are
    omitted. Days are pre-aggregated into aligned blocks of 1, 2, 4, ... days (dyadic intervals).
    Each range decomposes into at most two blocks of each size, so even a long range needs only a
    few equi-join probes. Unlike subtracting cumulative sums, this loses no precision.
    """
    level = explode(sequence(lit(0), lit(_LEVELS - 1))).alias("level")
    block_size = F.pow(2, "level")
    block_totals = (
        daily.select("*", level)
        .groupBy(*keys, "level", floor(_day_number("day") / block_size).alias("block"))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )

    # Blocks in [low, high) lie entirely within the range. Only an unpaired block at either end is
    # used at this level; the rest are covered by blocks at higher levels.
    low = ceil(_day_number("first_day") / block_size)
    high = floor((_day_number("last_day") + 1) / block_size)
    boundary_blocks = array_compact(
        array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    )
    range_keys = [*keys, "first_day", "last_day"]
    range_blocks = (
        ranges.select(*range_keys)
        .distinct()
        .select("*", level)
        .where(low < high)
        .select("*", explode(boundary_blocks).alias("block"))
    )
    joined = lookup_join(range_blocks, block_totals, [*keys, "level", "block"])
    return joined.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _day_number(date_column: str) -> Column:
    return unix_date(date_column) + date(1970, 1, 1).toordinal()
