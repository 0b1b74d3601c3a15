import os
import time
from functools import partial

import pytest

from tests.support import (
    DEFAULT_SALE,
    body,
    make_csv_line,
    make_df,
    make_posts,
    values,
    write_edge_case_till_files,
    write_till_file,
)
from tillhouse.plans.staging import StagingError, stage_posts
from tillhouse.schemas import STAGED_SCHEMA
from tillhouse.sources.compaction import compact
from tillhouse.sources.inbox import Inbox
from tillhouse.streaming.ingest import pick_up_staging, pick_up_till_files
from tillhouse.streaming.runner import StreamRunner


def test_till_files_are_ingested_exactly_once(lake, work_off, tmp_path):
    job = partial(pick_up_till_files, lake, str(tmp_path))
    work_off(job)
    assert values(lake.bronze.read()) == []

    write_till_file(tmp_path, "north 1.csv", make_csv_line(), make_csv_line(), "")
    work_off(job, crash=True)
    write_till_file(
        tmp_path, "east.csv", make_csv_line(transaction_id="", quantity="two")
    )
    work_off(job)
    work_off(job)

    assert values(lake.bronze.read(), "_source_file", "transaction_id", "quantity") == [
        ("east.csv", None, None),
        ("north 1.csv", "T1", 2),
        ("north 1.csv", "T1", 2),
    ]


def test_file_with_old_modification_time_is_ingested_exactly_once(
    lake, work_off, tmp_path
):
    job = partial(
        pick_up_till_files, lake, write_till_file(tmp_path, "new.csv", make_csv_line())
    )
    work_off(job)
    write_till_file(tmp_path, "old.csv", make_csv_line())
    os.utime(tmp_path / "old.csv", (0, time.time() - 60 * 86_400))
    work_off(job)
    work_off(job)

    assert values(lake.bronze.read(), "_source_file") == [("new.csv",), ("old.csv",)]


def test_edge_case_till_files_are_ingested_without_missing_or_extra_rows(
    lake, work_off, tmp_path
):
    expected = write_edge_case_till_files(tmp_path)

    for crash in (True, False):
        work_off(partial(pick_up_till_files, lake, str(tmp_path)), crash)

    assert values(lake.bronze.read(), "_source_file", "transaction_id") == expected


def test_post_retried_after_failed_publish_is_ingested_exactly_once(
    spark, lake, work_off, monkeypatch
):
    def ingest_then_fail(*_):
        work_off(partial(pick_up_staging, lake))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StagingError):
        patch.setattr(Inbox, "_publish", ingest_then_fail)
        stage_posts(lake.staging, make_posts(spark, body()))
    assert values(lake.bronze.read()) == []

    stage_posts(lake.staging, make_posts(spark, body()))
    work_off(partial(pick_up_staging, lake))
    assert values(lake.bronze.read(), "transaction_id") == [("T1",)]


def test_running_stream_ingests_new_files(lake, tmp_path):
    drop_dir = write_till_file(tmp_path / "drop", "first.csv", make_csv_line())
    write_till_file(tmp_path, "second.csv", make_csv_line())
    query = pick_up_till_files(
        lake, drop_dir, StreamRunner(str(tmp_path / "checkpoint"), "100 milliseconds")
    )
    try:
        query.processAllAvailable()
        (tmp_path / "second.csv").rename(tmp_path / "drop" / "second.csv")
        query.processAllAvailable()
    finally:
        query.stop()

    assert values(lake.bronze.read(), "_source_file") == [
        ("first.csv",),
        ("second.csv",),
    ]


def test_staged_rows_are_ingested_exactly_once_despite_bronze_compaction(
    spark, lake, work_off
):
    for stage_id in (1, 2):
        lake.staging.append(
            make_df(spark, STAGED_SCHEMA, [{**DEFAULT_SALE, "stage_id": stage_id}])
        )
        work_off(partial(pick_up_staging, lake), crash=stage_id == 2)
    assert compact(lake.bronze) == 2
    work_off(partial(pick_up_staging, lake))

    assert values(lake.bronze.read(), "stage_id", "_source_file") == [
        (1, "staging"),
        (2, "staging"),
    ]
