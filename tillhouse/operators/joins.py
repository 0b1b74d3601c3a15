"""Skew-tolerant lookup joins and size-based broadcast helpers."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    equal_null,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES = 64 * 1024 * 1024


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join on ``keys``, keeping the columns of ``df`` first and in their original order.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if its runtime size is below the session
    threshold, and otherwise splits skewed partitions across tasks. Skew join optimisation only
    applies when both sides come directly from their own shuffles and nothing downstream relies on
    the join's partitioning, but ``lookup_df`` has usually just been grouped by the same keys.
    Adding the hash of the keys to the join condition gives the join its own partitioning.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    lookup_hash = F.hash(
        *(col(lookup_keys[key]).try_cast(df.schema[key].dataType) for key in keys)
    )
    equal = equal_null if match_nulls else operator.eq
    conditions = [F.hash(*keys) == lookup_hash]
    conditions += [equal(col(key), col(lookup_keys[key])) for key in keys]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(lookup_keys), conditions, how).drop(
        *lookup_keys.values()
    )


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within ``limit_bytes``."""
    row_size = _size_in_bytes(struct(*df.columns), df.schema)
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= limit_bytes


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits within ``limit_bytes``."""
    return broadcast(df) if fits_broadcast(df, limit_bytes) else df


def select_hot_rows(
    df: DataFrame, count_column: str, limit_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the rows with the highest ``count_column`` that together fit within ``limit_bytes``.

    ``df`` should be materialized. The unpartitioned window has one row per distinct count, so its
    size is bounded by roughly the square root of the sum of the counts.
    """
    payload = df.drop(count_column)
    size = F.sum(_size_in_bytes(struct(*payload.columns), payload.schema))
    sizes = df.groupBy(count_column).agg(size.alias("_size"))
    sizes = sizes.withColumn(
        "_size", F.sum("_size").over(Window.orderBy(desc(count_column)))
    )
    (min_count,) = (
        sizes.where(col("_size") <= limit_bytes).agg(F.min(count_column)).first()
    )
    return df.where(col(count_column) >= lit(min_count)).drop(count_column)


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate size as an eight-byte slot per value plus any variable-length content."""
    slot_size = lit(8).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return slot_size + zeroifnull(octet_length(value))
        case StructType():
            return sum(
                (
                    _size_in_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                slot_size,
            )
        case ArrayType(elementType=element_type):
            content_size = aggregate(
                value, slot_size, lambda acc, x: acc + _size_in_bytes(x, element_type)
            )
            return slot_size + zeroifnull(content_size)
    return slot_size
