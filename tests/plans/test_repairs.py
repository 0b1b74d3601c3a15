from tests.support import (
    make_bronze,
    march_timestamp,
    make_products,
    values,
    make_bronze_row,
)
from tillhouse.periods import Period
from tillhouse.plans.bronze import load_products
from tillhouse.plans.gold import refresh_mart
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import MARTS
from tillhouse.plans.repairs import ERASED, erase_customers, retract_loads
from tillhouse.plans.silver import rebuild_enriched, update_silver


def build_lakehouse(spark, bronze_rows):
    lake = Lakehouse.scratch(spark)
    load_products(lake.products, make_products(spark, {}), march_timestamp(9))
    lake.bronze.append(make_bronze(spark, *bronze_rows))
    update_silver(lake, march_timestamp(9))
    rebuild_enriched(lake)
    for mart in MARTS:
        refresh_mart(lake, mart)
    return lake


def get_layer_tables(lake):
    return [lake.bronze, lake.silver_rejects, lake.silver, lake.enriched]


def read_all_tables(lake):
    return [
        values(table.read())
        for table in get_layer_tables(lake) + [mart.table(lake) for mart in MARTS]
    ]


def test_retraction_matches_rebuild_without_retracted_loads(spark):
    good_rows = [
        make_bronze_row("BACK", 5),
        make_bronze_row("KEPT", 7, total_amount=3.0),
        make_bronze_row(None, 5),
    ]
    bad_rows = [
        make_bronze_row("BACK", 6, region="West", total_amount=1.0),
        make_bronze_row("KEPT", 6),
    ]
    bad_rows += [
        make_bronze_row(None, 6),
        make_bronze_row("GONE", 6, event_date="2024-03-01"),
    ]
    lake = build_lakehouse(spark, good_rows + bad_rows)
    period = Period(march_timestamp(6).date(), march_timestamp(6).date())

    assert values(retract_loads(lake, period, march_timestamp(9))) == [
        ("BACK", "restored", 1.0, 20.0, march_timestamp(5)),
        ("GONE", "deleted", 20.0, None, None),
        ("KEPT", "kept", 3.0, 3.0, march_timestamp(7)),
    ]
    assert values(retract_loads(lake, period, march_timestamp(10))) == []
    assert read_all_tables(lake) == read_all_tables(build_lakehouse(spark, good_rows))


def test_erases_only_inactive_customers_and_preserves_aggregates(spark):
    inactive_rows = [
        make_bronze_row(txn_id, 5, customer_id="OLD") for txn_id in ("T1", "T1", None)
    ]
    active_rows = [
        make_bronze_row("T2", 5),
        make_bronze_row(None, 7),
        make_bronze_row("T3", 5, customer_id=" "),
    ]
    lake = build_lakehouse(spark, inactive_rows + active_rows)

    report = erase_customers(lake, march_timestamp(6))

    assert report.rows_changed == dict(
        bronze=3, silver_rejects=1, silver=1, silver_enriched=1
    )
    assert not any(erase_customers(lake, march_timestamp(6)).rows_changed.values())
    erased_rows = [{**row, "customer_id": ERASED} for row in inactive_rows]
    assert read_all_tables(lake) == read_all_tables(
        build_lakehouse(spark, erased_rows + active_rows)
    )

    reader = spark.read.schema("customer_id string").option("recursiveFileLookup", True)
    assert ("OLD",) not in values(
        reader.parquet(*(table.path for table in get_layer_tables(lake)))
    )
    assert values(reader.parquet(*report.folders_to_destroy)).count(("OLD",)) == 6
