from datetime import date

import pytest

from tests.support import (
    LARGE_FIELD_BYTES,
    make_bronze,
    make_large_bronze,
    march_timestamp,
    make_products,
    measure_shuffle_bytes,
    values,
    make_bronze_row,
)
from tillhouse.operators.joins import BROADCAST_BYTES
from tillhouse.plans.bronze import load_products
from tillhouse.plans.silver import (
    OUTCOMES,
    MergeReport,
    get_latest_rows,
    get_current_sales,
    merge_into_silver,
    rebuild_enriched,
    update_silver,
)


def test_deduplicates_by_latest_run_then_latest_row(spark):
    bronze_df = make_bronze(
        spark,
        make_bronze_row("T1", run=6, total_amount=200.0),
        make_bronze_row("T1", run=6, total_amount=300.0),
        make_bronze_row("T1", run=5, total_amount=100.0),
        make_bronze_row("t1"),
        make_bronze_row(None),
    )

    assert values(get_latest_rows(bronze_df), "transaction_id", "total_amount") == [
        ("T1", 300.0),
        ("t1", 20.0),
    ]


def test_voided_sale_does_not_fall_back_to_earlier_valid_version(spark):
    bronze_df = make_bronze(
        spark,
        make_bronze_row("T1", run=5),
        make_bronze_row("T1", run=6, total_amount=0.0),
    )

    assert values(get_current_sales(bronze_df)) == []


def test_later_run_inserts_updates_and_moves_transactions_between_partitions(
    spark, any_lake
):
    first_df = make_bronze(
        spark,
        make_bronze_row("KEPT"),
        make_bronze_row("MOVED", event_date="2024-03-01"),
    )
    second_df = make_bronze(
        spark,
        make_bronze_row("MOVED", 6, event_date="soon"),
        make_bronze_row("NEW", 6, customer_id=""),
    )

    merge_into_silver(any_lake, first_df, march_timestamp(5))
    report = merge_into_silver(any_lake, second_df, march_timestamp(6))

    assert report == MergeReport(rows_read=2, rows_rejected=0, rows_merged=2)
    assert values(
        any_lake.silver.read(),
        "transaction_id",
        "event_date",
        "_is_valid",
        "_updated_at",
    ) == [
        ("KEPT", date(2024, 3, 4), True, march_timestamp(5)),
        ("MOVED", None, True, march_timestamp(6)),
        ("NEW", date(2024, 3, 4), False, march_timestamp(6)),
    ]


def test_ignores_late_arriving_older_version(spark, lake):
    merge_into_silver(
        lake,
        make_bronze(spark, make_bronze_row("T1", run=6, quantity=6)),
        march_timestamp(6),
    )

    report = merge_into_silver(
        lake,
        make_bronze(spark, make_bronze_row("T1", run=5, quantity=5)),
        march_timestamp(7),
    )

    assert report.rows_merged == 0
    assert values(lake.silver.read(), "quantity") == [(6,)]


def test_writes_null_id_rows_to_rejects_once(spark, lake):
    bronze_df = make_bronze(
        spark, make_bronze_row(None), make_bronze_row(None), make_bronze_row("T1")
    )

    reports = [merge_into_silver(lake, bronze_df, march_timestamp(5)) for _ in range(2)]

    assert reports == [MergeReport(rows_read=3, rows_rejected=2, rows_merged=1)] * 2
    assert (lake.silver.read().count(), lake.silver_rejects.read().count()) == (1, 2)


def test_update_reads_only_new_runs_and_inserts_without_rewriting_files(spark, lake):
    lake.bronze.append(make_bronze(spark, make_bronze_row("T1"), make_bronze_row("T2")))
    update_silver(lake, march_timestamp(5))
    original_files = set(lake.silver.read().inputFiles())
    lake.bronze.append(make_bronze(spark, make_bronze_row("T3", run=6)))

    assert update_silver(lake, march_timestamp(6)) == MergeReport(1, 0, 1)
    assert update_silver(lake, march_timestamp(7)) == MergeReport(0, 0, 0)
    assert original_files < set(lake.silver.read().inputFiles())


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_enrichment_keeps_every_transaction_exactly_once(spark, lake, broadcast_bytes):
    sales = [
        make_bronze_row("KNOWN", category="Toys"),
        make_bronze_row("INVALID", total_amount=-1.0),
    ]
    sales += [
        make_bronze_row("UNKNOWN", product_id="P999"),
        make_bronze_row("NONE", product_id=None),
    ]
    merge_into_silver(lake, make_bronze(spark, *sales), march_timestamp(5))
    relaunch = {"launch_date": date(2022, 1, 1), "cost_price": 3.0}
    products_df = make_products(
        spark, {}, relaunch, relaunch, {"launch_date": None}, {"product_id": None}
    )
    load_products(lake.products, products_df, march_timestamp(5))

    assert rebuild_enriched(lake, broadcast_bytes) == dict(
        zip(OUTCOMES, [1, 2, 0, 0, 1])
    )

    assert values(
        lake.enriched.read(), "transaction_id", "category", "supplier", "cost_price"
    ) == [
        ("INVALID", "Kitchenware", "Acme", 3.0),
        ("KNOWN", "Toys", "Acme", 3.0),
        ("NONE", "Kitchenware", None, None),
        ("UNKNOWN", "Kitchenware", None, None),
    ]


def test_enrichment_avoids_shuffling_hot_keys_when_products_exceed_broadcast_limit(
    spark, lake
):
    rare_sales_df = make_bronze(
        spark,
        make_bronze_row("RARE", product_id="P2"),
        make_bronze_row("NONE", product_id=None),
    )
    merge_into_silver(
        lake,
        make_large_bronze(spark, range(2_000)).union(rare_sales_df),
        march_timestamp(5),
    )
    products_df = make_products(spark, {}, {"product_id": "P2", "supplier": "Other"})
    load_products(lake.products, products_df, march_timestamp(5))

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rebuild_enriched(lake, broadcast_bytes=60)
    )

    supplier_counts = values(lake.enriched.read().groupBy("supplier").count())
    assert 0 < shuffle_bytes < 2_000 * LARGE_FIELD_BYTES / 3
    assert supplier_counts == [(None, 1), ("Acme", 2_000), ("Other", 1)]
