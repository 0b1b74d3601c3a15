import math
from collections import defaultdict
from datetime import date

from tests.support import (
    assert_close,
    make_bronze,
    march_timestamp,
    make_products,
    make_sales,
    fetch_sql_rows,
    values,
    make_bronze_row,
)
from tillhouse.periods import Period
from tillhouse.quality import feeds
from tillhouse.quality.queries import approx_column_profile
from tillhouse.schemas import SOURCE_FIELDS


def test_reconciliation_assigns_one_outcome_per_bronze_row(spark):
    bronze_df = make_bronze(
        spark,
        make_bronze_row(None),
        make_bronze_row("T1", total_amount=7.0),
        make_bronze_row("T1"),
        make_bronze_row("T2", total_amount=math.nan),
        make_bronze_row("T3", product_id="P9"),
        make_bronze_row("T4", product_id="P2"),
        make_bronze_row("T5", quantity=None),
    )
    products_df = make_products(spark, {}, {}, {"product_id": "P2", "is_active": None})

    assert values(
        feeds.reconcile_layers(bronze_df, products_df).drop("ingestion_date")
    ) == [
        ("costed", 1, 20.0),
        ("inactive_product", 1, 20.0),
        ("invalid", 1, 0.0),
        ("no_cost", 1, 20.0),
        ("null_key", 1, 20.0),
        ("superseded", 1, 7.0),
        ("unknown_product", 1, 20.0),
    ]


def test_reloading_a_file_affects_lineage_but_not_arrival_lag(spark):
    bronze_df = make_bronze(
        spark,
        make_bronze_row("T1", 5),
        make_bronze_row("T1", 6, _source_file=None),
        make_bronze_row("T1", 9),
    )

    assert values(feeds.summarise_file_lineage(bronze_df)) == [
        (None, 1, 1, march_timestamp(6), march_timestamp(6), 1, 0),
        ("tills.csv", 2, 2, march_timestamp(5), march_timestamp(9), 1, 1),
    ]
    assert values(feeds.compute_arrival_lags(bronze_df)) == [("North", 1, 1, 1.0)]


def test_feed_gaps_extend_to_period_boundaries(spark):
    sales_df = make_sales(
        spark, [{"event_date": f"2024-03-{day:02}"} for day in (3, 4, 4, 6, 20)]
    )

    gaps_df = feeds.find_feed_gaps(sales_df, Period(date(2024, 3, 1), date(2024, 3, 9)))

    assert [(start.day, end.day, days) for _, start, end, days in values(gaps_df)] == [
        (1, 2, 2),
        (5, 5, 1),
        (7, 9, 3),
    ]


def test_approx_column_profile_matches_exact_statistics(spark, any_extract):
    values_by_date_and_column = defaultdict(list)
    query = (
        f"SELECT ingestion_date, {', '.join(SOURCE_FIELDS)} FROM bronze_transactions"
    )
    for day, *fields in fetch_sql_rows(any_extract, query):
        for column, value in zip(SOURCE_FIELDS, fields):
            values_by_date_and_column[day, column].append(value)

    profile = values(approx_column_profile(spark, any_extract))

    assert [row[:2] for row in profile] == sorted(values_by_date_and_column)
    for day, column, *exact_stats, approx_distinct in profile:
        observed = values_by_date_and_column[day, column]
        strings = [value for value in observed if isinstance(value, str)]
        blank_count = sum(not text.strip(" ") for text in strings)
        assert exact_stats == [
            len(observed),
            observed.count(None),
            blank_count,
            max(map(len, strings), default=None),
        ]
        assert_close(
            approx_distinct, len({v if v == v else "NaN" for v in observed} - {None})
        )
