from datetime import date

import pytest

from tests.support import (
    LARGE_FIELD_BYTES,
    make_large_bronze,
    make_df,
    march_timestamp,
    measure_shuffle_bytes,
    values,
)
from tillhouse.plans import bulk
from tillhouse.plans.merging import upsert_latest
from tillhouse.plans.silver import (
    get_latest_rows,
    merge_into_silver,
    to_silver_versions,
)


@pytest.fixture(autouse=True)
def every_load_is_large(monkeypatch):
    monkeypatch.setattr(bulk, "BULK_ROWS", 0)


def test_initial_bulk_load_shuffles_only_keys_and_small_partitions(spark, lake):
    bronze_df = make_large_bronze(spark, range(8_000)).union(
        make_large_bronze(spark, range(400), run=6)
    )

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merge_into_silver(lake, bronze_df, march_timestamp(6))
    )

    assert 0 < shuffle_bytes < 8_000 * LARGE_FIELD_BYTES / 3
    assert values(lake.silver.read()) == values(
        to_silver_versions(get_latest_rows(bronze_df), march_timestamp(6))
    )
    assert len(lake.silver.read().inputFiles()) == 4


def test_incremental_bulk_load_avoids_shuffling_source_and_target_rows(spark, lake):
    first_df = make_large_bronze(spark, range(8_000))
    second_df = make_large_bronze(spark, range(2_000, 10_000), 6)
    merge_into_silver(lake, first_df, march_timestamp(6))

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merge_into_silver(lake, second_df, march_timestamp(6))
    )

    expected_df = to_silver_versions(
        get_latest_rows(first_df.union(second_df)), march_timestamp(6)
    )
    assert 0 < shuffle_bytes < 8_000 * LARGE_FIELD_BYTES / 3
    assert values(lake.silver.read()) == values(expected_df)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffled"])
def test_bulk_upsert_matches_standard_upsert(
    spark, any_lake, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(bulk, "BROADCAST_BYTES", broadcast_bytes)
    day = date(2024, 3, 4)
    schema = "key string, day date, n int, origin string"
    existing = [
        ("older", 5),
        ("tied", 5),
        ("moved", 5),
        ("idle", 5),
        (None, 5),
        ("unranked", None),
    ]
    existing += [("twice", 1), ("twice", 2), ("between", 1), ("between", 9)]
    incoming = [
        ("older", 4),
        ("tied", 5),
        ("tied", 5),
        ("moved", 6),
        (None, 1),
        (None, 2),
    ]
    incoming += [("unranked", 0), ("twice", 5), ("between", 5), ("new", None)]
    incoming = [(key, day, n, "load") for key, n in incoming] + [
        ("moved", None, 7, "load")
    ]
    results = []
    for merge in (bulk.upsert_latest_in_bulk, upsert_latest):
        table = any_lake.table(merge.__name__, "day")
        table.append(
            make_df(spark, schema, [(key, day, n, "table") for key, n in existing])
        )

        rows_merged = merge(table, make_df(spark, schema, incoming), ["key"], ["n"])

        results.append((rows_merged, values(table.read())))
    assert results[0] == results[1] and rows_merged == 6
