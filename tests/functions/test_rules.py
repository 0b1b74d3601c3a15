import math

from tests.support import make_df, values
from tillhouse.functions.rules import is_sale
from tillhouse.functions.sketches import fingerprint


def test_is_sale_requires_customer_and_finite_positive_amount(spark):
    valid_sales = [("C1", 0.01), (" C1 ", 100.0), ("\t", 1.0)]
    missing_customer = [(customer, 100.0) for customer in (None, "", "   ")]
    invalid_amount = [
        ("C1", amount) for amount in (None, 0.0, -50.0, math.nan, math.inf)
    ]
    cases = valid_sales + missing_customer + invalid_amount
    df = make_df(
        spark,
        "case int, customer_id string, total_amount double",
        [(case_id, *case) for case_id, case in enumerate(cases)],
    )

    result = [is_valid for _, is_valid in values(df.select("case", is_sale()))]

    assert result == [case in valid_sales for case in cases]


def test_fingerprint_depends_on_null_position(spark):
    df = make_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("x", None)]
    )

    assert len(set(values(df.select(fingerprint(["a", "b"]))))) == 3
