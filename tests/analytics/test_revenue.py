from datetime import date

from tests.support import make_sales, values
from tillhouse.analytics import revenue
from tillhouse.periods import Period


def make_product_sales(spark, **amounts):
    return make_sales(
        spark,
        [{"product_id": p, "total_amount": amount} for p, amount in amounts.items()],
    )


def test_cube_distinguishes_null_region_from_rollup(spark):
    cube = revenue.cube(
        make_sales(spark, [{}, {"region": None}, {"customer_id": "C2"}])
    )

    assert values(
        cube.where("grouping_level IN (5, 7)").drop("sales_month", "category")
    ) == [
        (5, None, 20.0, 1, 2, 1),
        (5, "North", 40.0, 2, 4, 2),
        (7, None, 60.0, 3, 6, 2),
    ]


def test_trend_includes_days_without_sales(spark):
    sales = make_sales(
        spark,
        [{"event_date": day} for day in ("2024-02-26", "2024-03-04", "2024-03-04")],
    )

    trend = values(
        revenue.compute_region_trend(sales, Period(date(2024, 2, 26), date(2024, 3, 5)))
    )

    assert [row[2:] for row in trend[-3:]] == [
        (0.0, 20.0, 0.0, None),
        (40.0, 40.0, 40.0, 2.0),
        (0.0, 40.0, 40.0, None),
    ]


def test_top_product_shares_are_relative_to_total_revenue(spark):
    top_products = revenue.get_top_products(
        make_product_sales(spark, C=25.0, B=25.0, Z=50.0), count=2
    )

    assert values(top_products, "revenue_rank", "product_id", "revenue_share") == [
        (1, "Z", 0.5),
        (2, "B", 0.25),
    ]


def test_product_on_abc_threshold_starts_next_class(spark):
    classes = revenue.assign_abc_classes(
        make_product_sales(spark, P=0.6, Q=0.2, R=0.15, S=0.05)
    )

    assert values(classes, "product_id", "abc_class") == list(zip("PQRS", "AABC"))


def test_payment_mix_splits_revenue_by_exact_method_match(spark):
    payments = [
        ("Cash", 1.0),
        ("Cash", 2.0),
        ("Debit Card", 4.0),
        ("cash", 8.0),
        (None, 16.0),
    ]
    sales = make_sales(
        spark,
        [
            {"payment_method": method, "total_amount": amount}
            for method, amount in payments
        ],
    )

    assert values(revenue.compute_payment_mix(sales)) == [
        ("S1", date(2024, 3, 4), 0.0, 4.0, 3.0, 0.0, 24.0, 31.0)
    ]
