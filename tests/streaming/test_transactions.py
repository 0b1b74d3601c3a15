from datetime import date
from functools import partial

import pytest

from tests.support import (
    make_bronze,
    march_timestamp,
    make_products,
    values,
    make_bronze_row,
)
from tillhouse.plans.bronze import load_products
from tillhouse.plans.marts import CATEGORY_MARGIN, REGION_SALES
from tillhouse.streaming.transactions import maintain_margin, maintain_silver

MONDAY = date(2024, 3, 4)


@pytest.fixture(params=["in_order", "reversed"])
def batches(spark, request):
    originals = [
        make_bronze_row("MOVED", event_date="2024-03-01"),
        make_bronze_row("VOIDED"),
        make_bronze_row(None),
    ]
    corrections = [
        make_bronze_row("MOVED", 6, region="West"),
        make_bronze_row("VOIDED", 6, total_amount=0.0),
    ]
    ordered_batches = [make_bronze(spark, *originals), make_bronze(spark, *corrections)]
    return ordered_batches if request.param == "in_order" else ordered_batches[::-1]


def test_corrections_replace_superseded_records_in_silver_and_marts(
    lake, work_off, land, batches
):
    for batch_df in batches:
        work_off(
            partial(maintain_silver, lake, land(batch_df), marts=[REGION_SALES]),
            crash=True,
        )

    assert values(lake.silver.read(), "transaction_id", "_is_valid") == [
        ("MOVED", True),
        ("VOIDED", False),
    ]
    assert values(REGION_SALES.table(lake).read()) == [
        (MONDAY, "West", 20.0, 1, 2, 0.0)
    ]
    assert lake.silver_rejects.read().count() == 1


def test_margin_mart_is_updated_from_bronze_stream(spark, lake, work_off, batches):
    load_products(lake.products, make_products(spark, {}, {}), march_timestamp(5))
    for batch_df in batches:
        lake.bronze.append(batch_df)
        work_off(partial(maintain_margin, lake, lake.bronze.read_stream()))

    margin_df = CATEGORY_MARGIN.table(lake).read()
    assert values(margin_df) == [(MONDAY, "Kitchenware", 20.0, 8.0, 12.0, 60.0)]
