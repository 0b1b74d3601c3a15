from datetime import date

from tests.support import make_sales, values
from tillhouse.plans.gold import replace_mart_dates
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import CATEGORY_SALES, REGION_SALES
from tillhouse.serving import sql_reports


def run_mart_query(spark, mart, statement, sales):
    lake = Lakehouse.scratch(spark, named=True)
    replace_mart_dates(lake, mart, make_sales(spark, sales))
    return sql_reports.query_mart(mart.table(lake), statement)


def test_preview_is_sorted_by_date_and_region_with_nulls_last(spark):
    days = [None, *(f"2024-03-0{day}" for day in (4, 3, 2, 1))]
    regions = [None, "West", "East"]
    sales = [
        {"event_date": day, "region": region} for day in days for region in regions
    ]

    preview = run_mart_query(
        spark, REGION_SALES, sql_reports.FIRST_TEN_BY_REGION, sales
    ).collect()

    sorted_keys = [
        (date(2024, 3, day), region) for day in (1, 2, 3, 4) for region in regions[::-1]
    ]
    assert preview == [(*key, 20.0, 1, 2, 0.0) for key in sorted_keys[:10]]


def test_regions_with_equal_revenue_are_ranked_by_name(spark):
    sales = [
        {"region": "West"},
        {"region": "West", "event_date": None},
        {},
        {"region": "East"},
    ]

    assert values(
        run_mart_query(spark, REGION_SALES, sql_reports.REGIONS_BY_REVENUE, sales)
    ) == [
        ("East", 20.0, 2),
        ("North", 20.0, 3),
        ("West", 40.0, 1),
    ]


def test_category_price_is_mean_of_daily_means(spark):
    sales = [
        {},
        {},
        {"event_date": "2024-03-05", "unit_price": 40.0},
        {"category": "Toys"},
    ]

    assert values(
        run_mart_query(spark, CATEGORY_SALES, sql_reports.CATEGORIES_BY_REVENUE, sales)
    ) == [
        ("Kitchenware", 60.0, 25.0, 1),
        ("Toys", 20.0, 10.0, 2),
    ]
