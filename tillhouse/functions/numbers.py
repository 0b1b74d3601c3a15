"""Expressions for parsing numbers and summing amounts that may be null or NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rtrim,
    when,
    zeroifnull,
)

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails too, since Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    return when(is_finite(value), value)


def parse_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, returning null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a double with optional sign, decimal point and exponent, returning null if invalid.

    A plain cast would also accept ``10f``, ``0x1p3`` and ``inf``.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_whole(text: Column) -> Column:
    """Check from its digits whether a decimal string is an integer, as a double may lose precision."""

    def extract_group(index: int) -> Column:
        return regexp_extract(text, r"^[+-]?(\d*)\.?(\d*)[eE]?(.*)", index)

    last_nonzero_pos = length(
        rtrim(concat(extract_group(1), extract_group(2)), lit("0"))
    )
    decimal_point_pos = length(extract_group(1)) + zeroifnull(
        extract_group(3).try_cast("double")
    )
    return (
        text.rlike(_INTEGER_PATTERN)
        | (last_nonzero_pos == 0)
        | (last_nonzero_pos <= decimal_point_pos)
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))


def sum_to_cents(amount: Column | str) -> Column:
    """Sum and round to cents so that summation order does not affect rankings or comparisons."""
    return F.round(F.sum(amount), 2)
