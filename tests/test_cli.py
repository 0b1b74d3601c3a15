import json

import pytest

from tests.support import (
    body,
    make_csv_line,
    get_extract_path,
    make_posts,
    make_products,
    write_till_file,
)
from tillhouse.cli import main
from tillhouse.plans.daily_run import STEPS
from tillhouse.plans.marts import MARTS
from tillhouse.plans.run_lock import RunInProgressError, exclusive_run
from tillhouse.sources.extract import write_product_file

MARCH_ARGS = ("--start", "2024-03-01", "--end", "2024-03-31")


@pytest.fixture
def tillhouse(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_daily_workflow_end_to_end(spark, tillhouse, tmp_path):
    lake = tmp_path / "lake"
    products_path = tmp_path / "products"
    write_product_file(make_products(spark, {}), str(products_path))
    landing_dir = write_till_file(
        tmp_path / "drop", "north.csv", make_csv_line(), "END OF FILE"
    )
    tillhouse("health", lake, status=1)

    assert tillhouse("post", lake, body(quantity=0), status=1) == [
        {"faults": {"quantity": "range"}}
    ]
    tillhouse("post", lake, body(transaction_id="T2", total_amount=5))
    assert tillhouse("check-files", lake, landing_dir, status=1) == [
        {"malformed_lines": 1}
    ]
    step_reports = tillhouse(
        "run", lake, "--products", products_path, "--till-files", landing_dir
    )

    assert tuple(report["step"] for report in step_reports) == STEPS
    assert {mart["status"] for mart in tillhouse("health", lake)} == {"ok"}
    assert tillhouse("backfill", lake, "daily_sales_by_region", *MARCH_ARGS) == [
        {"rows": 1}
    ]
    assert tillhouse("compact", lake)
    unused = [line["folder"] for line in tillhouse("unused", lake)]
    assert [sum(mart.name in folder for folder in unused) for mart in MARTS] == [
        1,
        0,
        0,
    ]
    (record,) = tillhouse("report", lake, "daily_sales_by_region", *MARCH_ARGS)
    assert (record["event_date"], record["total_revenue"]) == ("2024-03-04", 25.0)
    margin = tillhouse(
        "sql", lake, "SELECT gross_margin FROM gold_daily_margin_by_category"
    )
    assert margin == [{"gross_margin": 9.0}]


def test_catch_up_ingests_only_new_data(spark, tillhouse, tmp_path):
    lake = tmp_path / "lake"
    landing_dir = write_till_file(tmp_path / "drop", "north.csv", make_csv_line())
    make_posts(spark, body(total_amount=7), None).write.parquet(str(tmp_path / "posts"))
    tillhouse("catch-up", lake, "--till-files", landing_dir)

    assert tillhouse("stage", lake, tmp_path / "posts") == [{"staged": 1}]
    (merge_report,) = tillhouse("catch-up", lake, "--till-files", landing_dir)

    (record,) = tillhouse("report", lake, "daily_sales_by_category", *MARCH_ARGS)
    assert (merge_report["rows_merged"], record["total_revenue"]) == (1, 7.0)
    assert tillhouse(
        "sql", lake, "SELECT count(*) n FROM bronze_sales_transactions"
    ) == [{"n": 2}]


def test_run_lock_allows_staging_but_blocks_compaction(tillhouse, lake):
    with exclusive_run(lake):
        tillhouse("post", lake.root, body())
        with pytest.raises(RunInProgressError):
            tillhouse("compact", lake.root)

    assert lake.staging.read().count() == 1


def test_ingests_erases_and_retracts_a_load(tillhouse, tmp_path):
    lake = tmp_path / "lake"
    landing_dir = write_till_file(tmp_path / "drop", "north.csv", make_csv_line())
    assert [
        file["rows_loaded"] for file in tillhouse("take-in", lake, landing_dir)
    ] == [1]
    tillhouse("catch-up", lake)

    (erasure,) = tillhouse("erase", lake, "--inactive-since", "9999-01-01")
    assert erasure["rows_changed"] == {"bronze": 1, "silver": 1, "silver_rejects": 0}
    outcomes = tillhouse(
        "retract", lake, "--start", "2000-01-01", "--end", "9999-01-01"
    )
    assert outcomes == [{"outcome": "deleted", "count": 1}]


def test_query_writes_result_to_parquet(spark, tillhouse, tmp_path):
    tillhouse(
        "query",
        "payment_mix_by_store",
        get_extract_path("sf0.001"),
        tmp_path / "result",
    )

    assert spark.read.parquet(str(tmp_path / "result")).where("cash > 0").count() > 0
