from pathlib import Path

from tests.support import make_products, make_sales, values
from tillhouse.plans.gold import replace_mart_dates
from tillhouse.plans.marts import MARTS, REGION_SALES
from tillhouse.plans.silver import enrich
from tillhouse.serving.health import check_marts


def test_missing_marts_are_unavailable(lake):
    assert (
        values(check_marts(lake).drop("table_name")) == [(False, None, "degraded")] * 3
    )


def test_empty_mart_is_healthy_but_corrupt_mart_degrades_overall_status(spark, lake):
    for mart in MARTS:
        replace_mart_dates(
            lake, mart, enrich(make_sales(spark, [{}]), make_products(spark))
        )
    assert values(check_marts(lake)) == [
        ("daily_margin_by_category", True, 0, "ok"),
        ("daily_sales_by_category", True, 1, "ok"),
        ("daily_sales_by_region", True, 1, "ok"),
    ]

    (parquet_file,) = Path(REGION_SALES.table(lake).path).rglob("*.parquet")
    parquet_file.write_text("damage made up for the test")

    assert values(check_marts(lake), "table_name", "available", "status") == [
        ("daily_margin_by_category", True, "degraded"),
        ("daily_sales_by_category", True, "degraded"),
        ("daily_sales_by_region", False, "degraded"),
    ]
