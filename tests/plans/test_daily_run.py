import os
import time
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    body,
    make_csv_line,
    march_timestamp,
    make_products,
    values,
    write_till_file,
)
from tillhouse.plans import daily_run
from tillhouse.plans.daily_run import STEPS, DailyRun, StepOrderError, summarise_run
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import CATEGORY_MARGIN, REGION_SALES
from tillhouse.plans.run_lock import LEASE_SECONDS, RunInProgressError, exclusive_run
from tillhouse.plans.staging import submit
from tillhouse.sources.extract import write_product_file


@pytest.fixture
def run(spark, lake, tmp_path):
    write_product_file(make_products(spark, {}), str(tmp_path / "products"))
    drop_folder = write_till_file(
        tmp_path / "drop",
        "north.csv",
        make_csv_line(),
        make_csv_line(transaction_id="T2", product_id="P9", total_amount=5),
        make_csv_line(transaction_id="T3", total_amount=-1),
        make_csv_line(transaction_id="", total_amount=100),
    )
    return DailyRun(
        lake,
        str(tmp_path / "products"),
        drop_folder,
        march_timestamp(5),
        retry_delay_seconds=0,
    )


def fail_after(monkeypatch, job_name, times):
    """Patch a job to complete and then raise on its first `times` calls, simulating a lost acknowledgement."""
    job, calls = getattr(daily_run, job_name), []

    def flaky_job(*args):
        calls.append(job(*args))
        if len(calls) <= times:
            raise ConnectionError
        return calls[-1]

    monkeypatch.setattr(daily_run, job_name, flaky_job)
    return calls


def test_run_propagates_files_and_staged_corrections_to_all_marts(run, any_lake):
    submit(any_lake.staging, body(total_amount=30), march_timestamp(4))

    reports = replace(run, lake=any_lake).execute()

    assert [(r.step, r.rows) for r in reports] == list(
        zip(STEPS, [1, 5, 3, 3, 1, 1, 1])
    )
    assert values(summarise_run(any_lake, reports)) == values(summarise_run(any_lake))
    assert values(summarise_run(any_lake)) == [
        ("bronze", 5, 154.0),
        ("bronze_products", 1, None),
        ("daily_margin_by_category", 1, 30.0),
        ("daily_sales_by_category", 1, 35.0),
        ("daily_sales_by_region", 1, 35.0),
        ("silver", 3, 34.0),
        ("silver_enriched", 3, 34.0),
        ("silver_rejects", 1, 100.0),
    ]


def test_next_run_applies_corrections_and_new_costs(spark, run, tmp_path):
    run.execute()
    write_product_file(
        make_products(spark, {"cost_price": 9.0}), str(tmp_path / "dearer")
    )
    drop_folder = write_till_file(
        tmp_path / "next", "west.csv", make_csv_line(transaction_id="T2", region="West")
    )

    DailyRun(
        run.lake, str(tmp_path / "dearer"), drop_folder, march_timestamp(6)
    ).execute()

    region_sales_df = REGION_SALES.table(run.lake).read()
    assert values(region_sales_df, "region", "total_revenue") == [
        ("North", 20.0),
        ("West", 20.0),
    ]
    assert values(CATEGORY_MARGIN.table(run.lake).read(), "total_cost") == [(36.0,)]
    assert values(run.lake.run_metrics.read().groupBy("run_at").count()) == [
        (march_timestamp(5), 13),
        (march_timestamp(6), 13),
    ]


def test_run_metrics_count_each_row_once(run):
    submit(run.lake.staging, body(total_amount=30), march_timestamp(4))
    write_till_file(
        Path(run.csv_folder),
        "south.csv",
        make_csv_line(transaction_id="T4", quantity="x"),
    )

    for _ in range(2):
        run.execute()

    assert values(run.lake.run_metrics.read(), "step", "metric", "row_count") == [
        ("bronze", "csv_malformed", 1),
        ("bronze", "csv_rows", 5),
        ("bronze", "staged_rows", 1),
        ("bronze_products", "products_loaded", 1),
        ("silver", "null_key", 1),
        ("silver", "rows_merged", 4),
        ("silver", "rows_read", 6),
        ("silver", "superseded", 1),
        ("silver_enriched", "costed", 1),
        ("silver_enriched", "inactive_product", 0),
        ("silver_enriched", "invalid", 1),
        ("silver_enriched", "no_cost", 1),
        ("silver_enriched", "unknown_product", 1),
    ]


def test_retried_step_does_not_append_twice(run, monkeypatch):
    fail_after(monkeypatch, "ingest", times=2)

    (report,) = run.execute(["bronze"])

    assert report.attempts == 3
    assert run.lake.bronze.read().count() == 4


def test_run_fails_after_two_retries_and_resumes_from_failed_step(
    spark, run, monkeypatch
):
    ingest_calls = fail_after(monkeypatch, "ingest", times=0)
    merge_calls = fail_after(monkeypatch, "update_silver", times=3)
    with pytest.raises(ConnectionError):
        run.execute()
    assert len(merge_calls) == 3 and not run.lake.enriched.exists()

    replace(run, lake=Lakehouse(spark, run.lake.root)).execute()

    assert len(ingest_calls) == 1
    assert values(CATEGORY_MARGIN.table(run.lake).read(), "gross_margin") == [(12.0,)]


def test_step_raises_when_upstream_steps_are_incomplete(run):
    with pytest.raises(StepOrderError):
        run.execute(["silver"])


def test_lock_prevents_concurrent_runs(run):
    with exclusive_run(run.lake), pytest.raises(RunInProgressError):
        run.execute()

    assert run.execute(["bronze_products"])


def test_active_run_renews_its_lease(lake):
    with exclusive_run(lake, lease_seconds=1.5):
        time.sleep(2)
        with pytest.raises(RunInProgressError), exclusive_run(lake, lease_seconds=1.5):
            pass


def test_stale_lock_is_ignored_after_lease_expires(run):
    lock_file = Path(run.lake.root, "_active_runs", "killed")
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (0, time.time() - LEASE_SECONDS - 5))

    assert run.execute(["bronze_products"])
