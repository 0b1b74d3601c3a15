from datetime import date

import pytest

from tests.extracts import write_extract
from tests.support import (
    LARGE_FIELD_BYTES,
    DEFAULT_SALE,
    make_large_bronze,
    configured,
    get_executed_plan,
    make_failing_df,
    make_df,
    measure_shuffle_bytes,
    values,
    make_bronze_row,
)
from tillhouse.plans import merging
from tillhouse.plans.merging import AmbiguousMergeError, upsert, upsert_latest
from tillhouse.plans.queries import merge_conflict_check

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


def rows(spark, *records):
    return make_df(spark, "key string, day date, n int", records)


def test_first_batch_is_written_unchanged(spark, lake):
    table = lake.table("keyed")
    batch_df = rows(spark, *[("a", MONDAY, 1)] * 2, (None, MONDAY, 2))

    upsert(table, batch_df, ["key"])

    assert values(table.read()) == values(batch_df)


def test_upsert_moves_row_to_new_partition_when_date_changes(spark, any_lake):
    table = any_lake.table("keyed", "day")
    upsert(table, rows(spark, ("a", MONDAY, 1), ("b", TUESDAY, 2)), ["key"])

    rows_written = upsert(table, rows(spark, ("a", WEDNESDAY, 9)), ["key"])

    assert rows_written == 1
    assert values(table.read()) == [("a", WEDNESDAY, 9), ("b", TUESDAY, 2)]


@pytest.mark.parametrize(
    "merge",
    [upsert, lambda *args: upsert_latest(*args, ["n"])],
    ids=["plain", "latest"],
)
def test_small_batch_does_not_shuffle_unmatched_target_rows(
    spark, lake, monkeypatch, merge
):
    table, plans = lake.table("keyed", "day"), []
    table.append(rows(spark, *((f"k{n}", MONDAY, 1) for n in range(100))))
    monkeypatch.setattr(
        table, "replace_files", lambda _, df: plans.append(get_executed_plan(df))
    )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge(table, rows(spark, ("k1", TUESDAY, 2)), ["key"])

    post_scan_plan, _, scan_plan = plans[0].partition("FileScan")
    assert "LeftAnti" in post_scan_plan and "Exchange" not in post_scan_plan
    assert "ReadSchema: struct<key:string,n:int>" in scan_plan.splitlines()[0]


def test_avoids_full_shuffle_when_only_bitmap_fits_broadcast_limit(
    spark, any_lake, monkeypatch
):
    table = any_lake.table("keyed", "ingestion_date")
    existing_df = make_large_bronze(spark, range(20_000))
    table.append(existing_df, as_is=True)
    is_matched = existing_df["row_id"] % 4 == 0
    keys_df = existing_df.where(is_matched).select("transaction_id")
    monkeypatch.setattr(merging, "BROADCAST_BYTES", 20_000)

    def keep_first_row(matched_df):
        return matched_df.where(matched_df["row_id"] < 4)

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merging.rewrite_matching(table, keys_df, keep_first_row)
    )

    assert 0 < shuffle_bytes < 20_000 * LARGE_FIELD_BYTES / 3
    assert values(table.read()) == values(
        existing_df.where(~is_matched | (existing_df["row_id"] == 0))
    )


def test_large_batch_shuffles_unmatched_target_rows_once(spark, lake, monkeypatch):
    table, plans = lake.table("keyed", "day"), []
    table.append(rows(spark, ("a", MONDAY, 1), ("b", MONDAY, 1)))
    monkeypatch.setattr(merging, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        table, "replace_files", lambda _, df: plans.append(get_executed_plan(df))
    )

    upsert(table, rows(spark, ("a", TUESDAY, 2)), ["key"])

    post_scan_plan = plans[0].partition("FileScan")[0]
    assert (
        post_scan_plan.count("Exchange") == 1
        and "hashpartitioning(_file" in post_scan_plan
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffled"])
def test_rewrites_only_files_with_superseded_rows(
    spark, any_lake, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(merging, "BROADCAST_BYTES", broadcast_bytes)
    table = any_lake.table("keyed", "day")
    table.append(rows(spark, ("a", MONDAY, 5)))
    unchanged_files = set(table.read().inputFiles())
    table.append(rows(spark, ("b", MONDAY, 5), ("c", MONDAY, 5)))

    versions_df = rows(
        spark, ("a", MONDAY, 4), ("b", None, 7), ("b", MONDAY, 6), ("d", MONDAY, 1)
    )
    assert upsert_latest(table, versions_df, ["key"], ["n"]) == 2

    expected = [("a", MONDAY, 5), ("b", None, 7), ("c", MONDAY, 5), ("d", MONDAY, 1)]
    assert values(table.read()) == expected
    assert unchanged_files < set(table.read().inputFiles())


def test_inserts_all_unmatched_rows_with_duplicate_keys(spark, lake):
    table = lake.table("keyed")
    upsert(table, rows(spark, (None, MONDAY, 1)), ["key"])

    upsert(table, rows(spark, *[("b", MONDAY, 2), (None, MONDAY, 2)] * 2), ["key"])

    assert table.read().count() == 5


def test_ambiguous_or_failed_merge_leaves_table_unchanged(spark, lake):
    table = lake.table("keyed")
    upsert(table, rows(spark, ("a", MONDAY, 1)), ["key"])

    with pytest.raises(AmbiguousMergeError, match="'a'"):
        upsert(
            table,
            rows(spark, ("a", MONDAY, 2), ("a", MONDAY, 3), ("b", MONDAY, 4)),
            ["key"],
        )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        upsert(table, make_failing_df(rows(spark, ("a", MONDAY, 2))), ["key"])

    assert values(table.read()) == [("a", MONDAY, 1)]


def test_reports_pre_merge_conflicts_when_merge_succeeds(spark, tmp_path):
    ids = enumerate(["T1", "NEW", "NEW"])
    staged_rows = [
        {**DEFAULT_SALE, "stage_id": stage_id, "transaction_id": txn_id}
        for stage_id, txn_id in ids
    ]
    bronze_rows = [make_bronze_row("T1")]
    extract = write_extract(
        tmp_path, bronze_transactions=bronze_rows, staged_transactions=staged_rows
    )

    assert values(merge_conflict_check(spark, extract)) == [
        ("NEW", 2, 1, 2, "duplicate_insert")
    ]
