from datetime import date

import pytest

from tests.support import DEFAULT_PRODUCT, make_df, make_sales, values
from tillhouse.history.products import enrich_as_of_sale, build_product_scd2
from tillhouse.schemas import PRODUCT_SNAPSHOTS_SCHEMA


def month_start(month):
    return date(2024, month, 1)


@pytest.fixture
def snapshots(spark):
    """Snapshots of a product that is missing in March, reappears in April and costs more in May."""
    rows = [
        (1, "P1", 4.0),
        (2, "P1", 4.0),
        (2, "P1", 1.0),
        (3, None, 4.0),
        (4, "P1", 4.0),
        (5, "P1", 6.0),
    ]
    snapshot_rows = [
        {
            **DEFAULT_PRODUCT,
            "snapshot_date": month_start(month),
            "product_id": product,
            "cost_price": cost,
        }
        for month, product, cost in rows
    ]
    return make_df(spark, PRODUCT_SNAPSHOTS_SCHEMA, snapshot_rows)


def test_scd2_closes_version_when_product_is_missing_or_changed(snapshots):
    assert values(
        build_product_scd2(snapshots), "valid_from", "valid_to", "cost_price"
    ) == [
        (month_start(1), month_start(3), 4.0),
        (month_start(4), month_start(5), 4.0),
        (month_start(5), None, 6.0),
    ]


def test_enrichment_uses_latest_cost_as_of_sale_date(spark, snapshots):
    days = ["2023-12-31", "2024-03-15", "2024-04-30", "2024-05-01", None]
    sales = make_sales(spark, [{"event_date": day} for day in days])

    assert values(enrich_as_of_sale(sales, snapshots), "event_date", "cost_price") == [
        (date(2024, 3, 15), 4.0),
        (date(2024, 4, 30), 4.0),
        (month_start(5), 6.0),
    ]
