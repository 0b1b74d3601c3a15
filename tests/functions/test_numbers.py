import math

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, values
from tillhouse.functions.numbers import (
    finite_or_null,
    parse_double,
    parse_int,
    sum_or_zero,
    sum_to_cents,
)

NON_NUMERIC_VALUES = [
    "two",
    "10%",
    "$4.95",
    "12,50",
    "10f",
    "0x1p3",
    "inf",
    "1e",
    ".",
    "",
    None,
]


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (
            parse_int,
            {
                "7": 7,
                "+007": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "2.5": None,
            },
        ),
        (parse_double, {"7": 7.0, "-.5": -0.5, "5.": 5.0, "1.5E+2": 150.0}),
    ],
)
def test_parses_numbers_strictly_and_returns_null_for_invalid_input(
    spark, parse, expected
):
    expected = expected | dict.fromkeys(NON_NUMERIC_VALUES)
    texts = make_df(spark, "text string", zip(expected))

    assert dict(values(texts.select("text", parse(col("text"))))) == expected


def test_sums_ignore_non_finite_values(spark):
    amounts = make_df(
        spark, "amount double", zip([0.1, 0.2, math.nan, math.inf, -math.inf, None])
    )
    amount = finite_or_null(col("amount"))

    assert values(amounts.agg(sum_to_cents(amount))) == [(0.3,)]
    assert values(amounts.where(amount.isNull()).agg(sum_or_zero(amount))) == [(0.0,)]
