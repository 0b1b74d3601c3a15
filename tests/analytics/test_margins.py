from datetime import date

import pytest

from tests.support import make_products, make_sales, values
from tillhouse.analytics.margins import (
    compute_discount_impact,
    compute_supplier_margins,
)
from tillhouse.plans.silver import enrich


@pytest.fixture(scope="module")
def enriched(spark):
    """Enriched sales, each with quantity 2 and a unit cost of 4 unless the product has no cost."""
    edge_cases = {"product_id": "FREE", "cost_price": None}, {
        "product_id": "OLD",
        "is_active": False,
    }
    products = make_products(spark, {}, *edge_cases)
    deep_discount = {"discount_pct": 75, "discount_amount": 15.0, "total_amount": 5.0}
    sales = [{}, {"product_id": "FREE"}, {"product_id": "OLD"}]
    return enrich(
        make_sales(spark, [*sales, {"event_date": "2024-04-30", **deep_discount}]),
        products,
    )


def test_sale_with_missing_cost_inflates_supplier_margin_and_is_counted(enriched):
    assert values(compute_supplier_margins(enriched)) == [
        (date(2024, 3, 1), "Acme", 40.0, 8.0, 32.0, 80.0, 1),
        (date(2024, 4, 1), "Acme", 5.0, 8.0, -3.0, -60.0, 0),
    ]


def test_discount_impact_reports_sales_below_cost(enriched):
    assert values(compute_discount_impact(enriched)) == [
        ("Kitchenware", 0, 1, 2, 20.0, 0.0, 12.0, 0),
        ("Kitchenware", 75, 1, 2, 5.0, 15.0, -3.0, 1),
    ]
