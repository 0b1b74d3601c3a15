"""Fixed-size sketches and hashes that are cheap to shuffle, store and compare."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnull, when, xxhash64

SKETCH_BITS = 14
"""2**14 HyperLogLog buckets give a standard error of 0.8 percent."""


def distinct_sketch(value: Column) -> Column:
    """Aggregate a group's non-null values into a HyperLogLog sketch.

    Values are hashed first to support any type and to count empty strings, which the sketch skips.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since a plain hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))
