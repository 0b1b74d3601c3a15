"""Business rules for validating transactions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim

from tillhouse.functions.numbers import is_finite

# The retail chain's sales regions and accepted payment methods.
REGIONS = ("North", "South", "East", "West", "Central")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Cash", "Online Transfer")

# Inclusive (min, max) bounds.
QUANTITY_RANGE = (1, 2**31 - 1)
DISCOUNT_RANGE = (0, 100)


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or all spaces. Returns null for null input."""
    return trim(text) == ""


def has_customer() -> Column:
    """Check whether ``customer_id`` is neither null nor blank."""
    return holds(~is_blank(col("customer_id")))


def has_amount() -> Column:
    """Check whether ``total_amount`` is finite and positive. A NaN would propagate to the daily sum."""
    amount = col("total_amount")
    return holds((amount > 0) & is_finite(amount))


def is_sale() -> Column:
    """Check whether a transaction is a valid sale to include in the marts. Never returns null."""
    return has_customer() & has_amount()
