from datetime import date

from tests.support import (
    get_executed_plan,
    get_extract_path,
    make_products,
    make_sales,
    values,
)
from tillhouse.plans.from_extract import sales_in
from tillhouse.plans.marts import margin_by_category, sales_by_category, sales_by_region
from tillhouse.plans.silver import enrich

DAY = date(2024, 3, 4)


def test_region_sales_aggregate_only_valid_transactions(spark):
    sales_df = make_sales(
        spark,
        [
            {"total_amount": 100.0, "quantity": 2, "discount_pct": 10},
            {"total_amount": 200.0, "quantity": 3, "discount_pct": 5},
            {"total_amount": 999.0, "customer_id": ""},
            {
                "region": None,
                "event_date": "soon",
                "quantity": None,
                "discount_pct": None,
            },
        ],
    )

    assert values(sales_by_region(sales_df)) == [
        (None, None, 20.0, 1, None, None),
        (DAY, "North", 300.0, 2, 5, 7.5),
    ]


def test_category_average_price_is_unweighted(spark):
    sales_df = make_sales(
        spark,
        [
            {"total_amount": 500.0, "quantity": 1, "unit_price": 500.0},
            {"total_amount": 300.0, "quantity": 3, "unit_price": 100.0},
        ],
    )

    assert values(sales_by_category(sales_df)) == [
        (DAY, "Kitchenware", 800.0, 2, 4, 300.0)
    ]


def test_total_units_is_null_on_int32_overflow(spark):
    sales_df = make_sales(spark, [{"quantity": 2**31 - 1}, {"quantity": 1}])

    assert values(sales_by_region(sales_df), "total_transactions", "total_units") == [
        (2, None)
    ]


def test_margin_includes_only_active_products_grouped_by_sale_category(spark):
    products_df = make_products(
        spark,
        {"product_id": "DEAR", "cost_price": 100.0, "category": "Toys"},
        {"product_id": "CHEAP", "cost_price": 50.0},
        {"product_id": "UNCOSTED", "cost_price": None},
        {"product_id": "GONE", "is_active": False},
    )
    sales_df = make_sales(
        spark,
        [
            {"product_id": "DEAR", "quantity": 2, "total_amount": 500.0},
            {"product_id": "CHEAP", "quantity": 3, "total_amount": 400.0},
            {"product_id": "UNCOSTED", "total_amount": 100.0},
            {"product_id": "UNCOSTED", "category": "Garden"},
            {"product_id": "GONE"},
            {"product_id": "UNKNOWN"},
        ],
    )

    assert values(margin_by_category(enrich(sales_df, products_df))) == [
        (DAY, "Garden", 20.0, None, None, None),
        (DAY, "Kitchenware", 1000.0, 350.0, 650.0, 65.0),
    ]


def test_mart_prunes_columns_and_shuffles_twice(spark):
    plan = get_executed_plan(
        sales_by_region(sales_in(spark, get_extract_path("sf0.001")))
    )

    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
    assert "product_name" not in plan
    assert plan.count("Exchange ") == 2
