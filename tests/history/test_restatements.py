from datetime import date

import pytest

from tests.support import (
    DEFAULT_SALE,
    make_bronze,
    get_executed_plan,
    make_df,
    march_timestamp,
    make_sales,
    values,
    make_bronze_row,
)
from tillhouse.history.restatements import (
    compute_staged_impact,
    find_restatements,
    get_cutoff_and_current_sales,
    find_stale_groups,
)
from tillhouse.schemas import STAGED_SCHEMA
from tillhouse.session import materialize

FRIDAY = date(2024, 3, 1)
MONDAY = date(2024, 3, 4)


@pytest.fixture
def then_and_now(spark):
    cutoff_rows = [{"region": None}, {"region": "North"}, {"event_date": str(FRIDAY)}]
    current_rows = [{"region": None}, {"region": "West"}, {"event_date": "2024-03-09"}]
    return make_sales(spark, cutoff_rows), make_sales(spark, current_rows)


def test_restates_only_reported_totals_that_changed(then_and_now):
    assert values(find_restatements(*then_and_now, before=date(2024, 3, 9))) == [
        (FRIDAY, "North", 1, 0, 20.0, 0.0),
        (MONDAY, "North", 1, 0, 20.0, 0.0),
        (MONDAY, "West", 0, 1, 0.0, 20.0),
    ]


def test_stale_groups_flag_whether_date_still_has_sales(then_and_now):
    assert values(find_stale_groups(*then_and_now)) == [
        (FRIDAY, "North", 1, 20.0, False),
        (MONDAY, "North", 1, 20.0, True),
    ]


def test_staged_corrections_move_revenue_out_of_original_group(spark):
    bronze = make_bronze(
        spark,
        make_bronze_row("MOVED"),
        make_bronze_row("RESENT", region="East"),
        make_bronze_row("OTHER"),
    )
    posts = [("MOVED", "South"), ("MOVED", "West"), ("RESENT", "East"), ("NEW", "West")]
    staged = [
        {
            **DEFAULT_SALE,
            "stage_id": stage_id,
            "transaction_id": transaction_id,
            "region": region,
        }
        for stage_id, (transaction_id, region) in enumerate(posts)
    ]

    assert values(
        compute_staged_impact(bronze, make_df(spark, STAGED_SCHEMA, staged))
    ) == [
        (MONDAY, "North", -1, -20.0),
        (MONDAY, "West", 2, 40.0),
    ]


def test_cutoff_and_current_sales_share_one_scan(spark):
    versions = make_bronze_row("VOIDED", 5), make_bronze_row(
        "VOIDED", 7, total_amount=0.0
    )
    bronze = materialize(
        make_bronze(spark, *versions, make_bronze_row("LATE", 7, region="West"))
    )

    stale = find_stale_groups(*get_cutoff_and_current_sales(bronze, march_timestamp(6)))

    assert values(stale) == [(MONDAY, "North", 1, 20.0, True)]
    assert get_executed_plan(stale).count("FileScan") == 1
