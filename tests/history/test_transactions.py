import math
from datetime import date

import pytest

from tests.support import (
    LARGE_FIELD_BYTES,
    make_bronze,
    make_large_bronze,
    march_timestamp,
    measure_shuffle_bytes,
    values,
    make_bronze_row,
)
from tillhouse.history.transactions import (
    find_affected_dates,
    build_change_feed,
    merge_scd2_history,
    compute_merge_metrics,
    find_reverted_corrections,
)
from tillhouse.plans import bulk


@pytest.fixture
def bronze(spark):
    """Bronze rows for a sale that is resent, moved to another date and then reverted."""
    edge_case_fields = {"unit_price": math.nan, "store_id": None}
    return make_bronze(
        spark,
        make_bronze_row("T1", 5, **edge_case_fields),
        make_bronze_row("T1", 6, quantity=99),
        make_bronze_row("T1", 6, **edge_case_fields),
        make_bronze_row("T1", 7, event_date="2024-03-01", **edge_case_fields),
        make_bronze_row("T1", 8, **edge_case_fields),
        make_bronze_row(None, 8),
    )


def test_change_feed_excludes_no_op_updates(bronze):
    assert values(
        build_change_feed(bronze), "changed_at", "change_type", "event_date"
    ) == [
        (march_timestamp(5), "insert", "2024-03-04"),
        (march_timestamp(7), "update_postimage", "2024-03-01"),
        (march_timestamp(7), "update_preimage", "2024-03-04"),
        (march_timestamp(8), "update_postimage", "2024-03-04"),
        (march_timestamp(8), "update_preimage", "2024-03-01"),
    ]


def test_merge_metrics_account_for_every_row_in_run(bronze):
    assert values(compute_merge_metrics(bronze)) == [
        (march_timestamp(5), 1, 0, 0, 1, 0, 0),
        (march_timestamp(6), 2, 0, 1, 0, 0, 1),
        (march_timestamp(7), 1, 0, 0, 0, 1, 0),
        (march_timestamp(8), 2, 1, 0, 0, 1, 0),
    ]


def test_date_change_affects_old_and_new_dates(bronze):
    affected_dates = [
        row[1:]
        for row in values(find_affected_dates(bronze))
        if row[0] == march_timestamp(7)
    ]

    assert affected_dates == [(date(2024, 3, 1), 1, 0), (date(2024, 3, 4), 1, 1)]


@pytest.mark.parametrize(
    "loads", [[(5, 8)], [(5, 5), (6, 7), (8, 8)], [(5, 7), (5, 8), (5, 8)]]
)
def test_scd2_history_is_independent_of_load_batching(lake, bronze, loads):
    for first_run, last_run in loads:
        merge_scd2_history(
            lake.history,
            bronze.where(
                bronze["_ingested_at"].between(
                    march_timestamp(first_run), march_timestamp(last_run)
                )
            ),
        )

    versions = values(
        lake.history.read(),
        "version_no",
        "event_date",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert versions == [
        (1, "2024-03-04", march_timestamp(5), march_timestamp(7), False),
        (2, "2024-03-01", march_timestamp(7), march_timestamp(8), False),
        (3, "2024-03-04", march_timestamp(8), None, True),
    ]


def test_bulk_loads_shuffle_only_transactions_with_multiple_rows(
    spark, lake, monkeypatch
):
    resent = make_large_bronze(spark, range(20))
    corrected = make_large_bronze(spark, range(50), run=6)
    initial_load = (
        make_large_bronze(spark, range(20, 8_000))
        .union(resent)
        .union(resent)
        .union(corrected)
    )
    loads = initial_load, make_large_bronze(spark, range(7_950, 16_000), run=7)
    expected = lake.table("expected", "ingestion_date")
    for load in loads:
        merge_scd2_history(expected, load)
    monkeypatch.setattr(bulk, "BULK_ROWS", 0)

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: [merge_scd2_history(lake.history, x) for x in loads]
    )
    merge_scd2_history(lake.history, loads[-1])

    assert 0 < shuffle_bytes < 16_000 * LARGE_FIELD_BYTES / 3
    assert values(lake.history.read()) == values(expected.read())


def test_correction_counts_as_reverted_only_while_older_values_are_current(bronze):
    assert values(find_reverted_corrections(bronze)) == [
        ("T1", march_timestamp(7), 20.0, march_timestamp(8), 20.0, march_timestamp(5))
    ]
    assert (
        values(
            find_reverted_corrections(
                bronze.where(bronze["_ingested_at"] < march_timestamp(8))
            )
        )
        == []
    )


def test_distinguishes_reload_from_intentional_revert(spark):
    def make_same_run_correction(transaction_id):
        return make_bronze_row(transaction_id, 5), make_bronze_row(
            transaction_id, 5, total_amount=15.0, _source_file="staging"
        )

    bronze = make_bronze(
        spark,
        *make_same_run_correction("RELOADED"),
        make_bronze_row("RELOADED", 6),
        *make_same_run_correction("POSTED"),
        make_bronze_row("POSTED", 6, _source_file="staging"),
        make_bronze_row("POSTED", 7),
    )

    assert values(find_reverted_corrections(bronze)) == [
        (
            "RELOADED",
            march_timestamp(5),
            15.0,
            march_timestamp(6),
            20.0,
            march_timestamp(5),
        )
    ]
