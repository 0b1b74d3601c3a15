import threading

import pytest

from tests.support import body, march_timestamp, make_posts, values
from tillhouse.plans.staging import StagingError, find_post_errors, stage_posts, submit
from tillhouse.schemas import STAGING_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.sources.inbox import Inbox


def test_posts_are_deduplicated_by_request_id_not_body(spark, lake):
    posts_df = make_posts(spark, body(), body(), body(quantity=0))
    duplicated_df = posts_df.union(posts_df)

    assert stage_posts(lake.staging, duplicated_df) == 2
    assert values(lake.staging.read(), "request_id", "staged_at") == [
        (0, march_timestamp(4)),
        (1, march_timestamp(4)),
    ]
    assert values(find_post_errors(duplicated_df)) == [(2, "quantity", "range")]


def test_submit_stages_post_or_returns_validation_errors(lake):
    assert submit(lake.staging, body(region="Atlantis"), march_timestamp(4)) == {
        "region": "range"
    }
    assert not lake.staging.exists()

    assert submit(lake.staging, body(), march_timestamp(4)) == {}
    assert values(lake.staging.read(), "transaction_id") == [("T1",)]


def test_failed_write_raises_staging_error(spark, tmp_path):
    (tmp_path / "a_file").touch()

    staging = Inbox(spark, str(tmp_path / "a_file" / "staging"), STAGING_SCHEMA)
    with pytest.raises(StagingError):
        stage_posts(staging, make_posts(spark, body()))


def test_posts_are_staged_concurrently(spark, lake, monkeypatch):
    publish_barrier = threading.Barrier(3, timeout=60)
    original_publish = Inbox._publish
    monkeypatch.setattr(
        Inbox,
        "_publish",
        lambda *args: (publish_barrier.wait(), original_publish(*args)),
    )

    run_concurrently(
        spark,
        lambda n: submit(lake.staging, body(quantity=n), march_timestamp(4)),
        [1, 2, 3],
    )

    assert values(lake.staging.read(), "quantity") == [(1,), (2,), (3,)]
