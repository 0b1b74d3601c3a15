from datetime import date, timedelta

import pytest

from tests.support import (
    make_bronze,
    make_products,
    make_sales,
    values,
    make_bronze_row,
)
from tillhouse.periods import TRADING_PERIOD
from tillhouse.plans.silver import get_current_transactions
from tillhouse.quality import sales as audits


def test_amount_check_has_one_cent_tolerance(spark):
    sales_df = make_sales(
        spark,
        [
            {"total_amount": 20.01},
            {"total_amount": 20.02},
            {"total_amount": 15.0, "discount_pct": 10, "discount_amount": 5.0},
            {"total_amount": 99.0, "unit_price": float("nan")},
        ],
    )

    mismatches = values(
        audits.find_amount_mismatches(sales_df),
        "transaction_id",
        "discount_wrong",
        "total_wrong",
    )

    assert mismatches == [("T000001", False, True), ("T000002", True, False)]


def test_sale_is_compared_with_all_matching_product_rows(spark):
    unlaunched_product = {"product_id": "P2", "launch_date": date(2025, 1, 1)}
    products_df = make_products(
        spark, {}, {"category": "Toys"}, unlaunched_product, unlaunched_product
    )
    sales_df = make_sales(
        spark,
        [
            {"category": "Toys"},
            {"product_id": "P2", "category": "Toys"},
            {"product_id": None},
        ],
    )

    assert values(audits.find_product_mismatches(sales_df, products_df)) == [
        (None, "unknown", 1, 20.0),
        ("P2", "before_launch", 1, 20.0),
        ("P2", "other_category", 1, 20.0),
    ]


def test_duplicate_charges_reference_original_transaction(spark):
    sales_df = make_sales(
        spark, [{}, {}, {}, {"quantity": 3}, {"store_id": None}, {"store_id": None}]
    )

    assert values(
        audits.find_duplicate_charges(sales_df),
        "transaction_id",
        "original_id",
        "set_size",
    ) == [
        ("T000001", "T000000", 3),
        ("T000002", "T000000", 3),
    ]


def test_revenue_anomalies_require_minimum_weekday_sample_size(spark):
    revenues = [500.0, 98.0, 99.0, 99.0, 100.0, 100.0, 101.0, 101.0]
    monday_sales = [
        {
            "event_date": str(date(2024, 1, 1) + timedelta(weeks=week)),
            "total_amount": amount,
        }
        for week, amount in enumerate(revenues)
    ]
    small_sample_sales = [{**sale, "store_id": "S2"} for sale in monday_sales[:-1]]

    anomalies_df = audits.find_revenue_anomalies(
        make_sales(spark, monday_sales + small_sample_sales), TRADING_PERIOD
    )

    assert values(anomalies_df) == [
        ("S1", date(2024, 1, 1), 500.0, 100.0, pytest.approx(400 / 1.4826))
    ]


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    canonical = "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"
    decomposed = "Cafe\N{COMBINING ACUTE ACCENT}"
    categories = [canonical, canonical, decomposed, " CAFE", "Cafes", None]

    variants_df = audits.find_spelling_variants(
        make_sales(spark, [{"category": name} for name in categories])
    )

    assert values(variants_df) == [
        ("category", variant, canonical, 1, 20.0) for variant in (" CAFE", decomposed)
    ]


def test_store_scorecard_counts_every_rule_violation(spark):
    bronze_df = make_bronze(
        spark,
        make_bronze_row("FINE"),
        make_bronze_row(
            "VALID", event_date="soon", region="north", quantity=0, payment_method=None
        ),
        make_bronze_row("NOBODY", customer_id=" ", discount_pct=101, region=None),
        make_bronze_row("FREE", total_amount=0.0, region=""),
    )

    scorecard_df = audits.build_store_scorecard(get_current_transactions(bronze_df))

    assert values(scorecard_df) == [("S1", 4, 1, 1, 1, 3, 1, 1, 1, 0.5)]
