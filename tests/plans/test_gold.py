from datetime import date

import pytest

from tests.support import (
    make_bronze,
    march_timestamp,
    make_sales,
    values,
    make_bronze_row,
)
from tillhouse.periods import Period
from tillhouse.plans import gold
from tillhouse.plans.loads import apply_loads
from tillhouse.plans.marts import REGION_SALES
from tillhouse.plans.silver import merge_into_silver

FRIDAY, SATURDAY, MONDAY = (date(2024, 3, day) for day in (1, 2, 4))


def read_region_sales(lake):
    return values(
        REGION_SALES.table(lake).read(), "event_date", "region", "total_revenue"
    )


def replace_from_silver(lake, mart):
    return gold.replace_mart_dates(lake, mart, lake.silver.read())


@pytest.mark.parametrize(
    ("maintain", "left_behind"),
    [
        (gold.refresh_mart, []),
        (replace_from_silver, [(FRIDAY, "North", 20.0)]),
        (gold.merge_mart, [(FRIDAY, "North", 20.0), (MONDAY, "North", 20.0)]),
    ],
)
def test_mart_update_strategies_leave_expected_stale_rows(
    spark, lake, maintain, left_behind
):
    loads = [
        make_bronze(
            spark,
            make_bronze_row("VOIDED", event_date=str(FRIDAY)),
            make_bronze_row("MOVED"),
        ),
        make_bronze(
            spark,
            make_bronze_row("VOIDED", 6, total_amount=0.0),
            make_bronze_row("MOVED", 6, region="West"),
        ),
    ]
    for load_df in loads:
        merge_into_silver(lake, load_df, march_timestamp(6))
        maintain(lake, REGION_SALES)

    assert read_region_sales(lake) == [*left_behind, (MONDAY, "West", 20.0)]


def test_refresh_recomputes_only_changed_dates(spark, lake):
    def add_sale(day):
        merge_into_silver(
            lake,
            make_bronze(spark, make_bronze_row(str(day), event_date=str(day))),
            march_timestamp(5),
        )

    add_sale(FRIDAY)
    gold.refresh_mart(lake, REGION_SALES)
    add_sale(SATURDAY)
    add_sale(MONDAY)

    assert [gold.refresh_mart(lake, REGION_SALES) for _ in range(2)] == [2, 0]
    assert read_region_sales(lake) == [
        (day, "North", 20.0) for day in (FRIDAY, SATURDAY, MONDAY)
    ]


def test_backfill_overwrites_only_dates_in_period(spark, lake):
    def make_region_sales(region):
        return make_sales(
            spark,
            [
                {"event_date": str(day), "region": region}
                for day in (FRIDAY, MONDAY, None)
            ],
        )

    gold.replace_mart_dates(lake, REGION_SALES, make_region_sales("North"))

    assert (
        gold.backfill_mart(
            lake, REGION_SALES, make_region_sales("East"), Period(SATURDAY, SATURDAY)
        )
        == 0
    )
    assert (
        gold.backfill_mart(
            lake, REGION_SALES, make_region_sales("West"), Period(SATURDAY, MONDAY)
        )
        == 1
    )
    assert read_region_sales(lake) == [
        (None, "North", 20.0),
        (FRIDAY, "North", 20.0),
        (MONDAY, "West", 20.0),
    ]


def test_merge_quarantines_null_key_groups_without_duplicates(spark, lake):
    load_df = make_bronze(
        spark,
        make_bronze_row("T1"),
        make_bronze_row("T2", region=None),
        make_bronze_row("T3", event_date=""),
    )
    for run in (5, 6):
        merge_into_silver(lake, load_df, march_timestamp(run))
        gold.merge_mart(lake, REGION_SALES)

    assert read_region_sales(lake) == [(MONDAY, "North", 20.0)]
    unkeyed_df = gold.get_unkeyed_groups_table(lake, REGION_SALES).read()
    assert values(unkeyed_df, *REGION_SALES.keys) == [(None, "North"), (MONDAY, None)]


def test_replayed_load_adds_rows_only_to_bronze(spark, any_lake):
    def make_load(run, day, amounts_by_region):
        sales = (
            make_bronze_row(
                f"{day}/{amount}",
                run,
                event_date=day,
                region=region,
                total_amount=float(amount),
            )
            for region, amounts in amounts_by_region.items()
            for amount in amounts
        )
        return make_bronze(spark, *sales)

    january_df = make_load(5, "2024-01-15", {"North": [500, 300], "South": [100, 200]})
    february_df = make_load(6, "2024-02-10", {"East": [700, 400], "West": [50]})

    summary_df = apply_loads(
        any_lake,
        [january_df, february_df, february_df],
        REGION_SALES,
        march_timestamp(7),
    )

    assert values(summary_df) == [
        (1, 4, 4, 2, 1100.0),
        (2, 7, 7, 4, 2250.0),
        (3, 10, 7, 4, 2250.0),
    ]
    assert [revenue for *_, revenue in read_region_sales(any_lake)] == [
        800.0,
        300.0,
        1100.0,
        50.0,
    ]
