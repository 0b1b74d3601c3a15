"""Tests for the streaming jobs that process posts. All request bodies are synthetic."""

from functools import partial

from tests.support import body, make_df, march_timestamp, values
from tillhouse.schemas import POSTS_SCHEMA
from tillhouse.streaming import posts
from tillhouse.streaming.runner import StreamRunner


def make_post_log(spark, *rows):
    return make_df(spark, POSTS_SCHEMA, rows)


def test_requests_are_routed_exactly_once(spark, lake, work_off, land):
    valid_post = (1, march_timestamp(4, 9, 59), body())
    malformed_post = (2, march_timestamp(4, 10), "{")
    for batch in (
        [valid_post, valid_post, malformed_post],
        [valid_post, (3, march_timestamp(1, 9), None)],
    ):
        work_off(
            partial(posts.route_posts, lake, land(make_post_log(spark, *batch))),
            crash=True,
        )

    assert values(posts.get_hourly_outcomes(lake)) == [
        (march_timestamp(1, 9), 0, 1),
        (march_timestamp(4, 9), 1, 0),
        (march_timestamp(4, 10), 0, 1),
    ]
    assert values(lake.rejected_posts.read(), "request_id", "body") == [
        (2, "{"),
        (3, None),
    ]


def test_posted_sale_counts_in_four_sliding_windows_even_when_late(
    spark, lake, work_off, land
):
    sale = (1, march_timestamp(4, 10, 15), body(total_amount=5))
    batches = [
        [
            sale,
            (2, march_timestamp(9), body(customer_id="")),
            (3, march_timestamp(9), body(quantity=0)),
        ],
        [sale, (4, march_timestamp(4, 10, 14, 59), body())],
    ]
    for batch in batches:
        work_off(
            partial(
                posts.track_posted_revenue, lake, land(make_post_log(spark, *batch))
            ),
            crash=True,
        )

    assert values(
        lake.posted_revenue.read(), "window_start", "posts", "posted_amount"
    ) == [
        (march_timestamp(4, 9, 15), 1, 20.0),
        (march_timestamp(4, 9, 30), 2, 25.0),
        (march_timestamp(4, 9, 45), 2, 25.0),
        (march_timestamp(4, 10, 0), 2, 25.0),
        (march_timestamp(4, 10, 15), 1, 5.0),
    ]


def test_routing_keeps_late_posts_and_uses_rocksdb_state_store(
    spark, lake, land, tmp_path
):
    for batch in (
        [(1, march_timestamp(31), body())],
        [(2, march_timestamp(1), body())],
    ):
        query = posts.route_posts(
            lake, land(make_post_log(spark, *batch)), StreamRunner(str(tmp_path))
        )
        query.awaitTermination()

    assert values(lake.staging.read(), "request_id") == [(1,), (2,)]
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_late_post_merges_two_retry_bursts(spark, lake, work_off, land):
    def ingest_and_get_bursts(*rows):
        work_off(partial(posts.track_attempts, lake, land(make_post_log(spark, *rows))))
        return values(posts.find_retry_bursts(lake))

    def ts(minute, second=0):
        return march_timestamp(4, 10, minute, second)

    retries = [(9, ts(0), "a"), (2, ts(1), "a"), (4, ts(21), "a"), (3, ts(21), "a")]
    non_retries = [
        (5, ts(31, 1), "a"),
        (6, ts(1), "b"),
        (6, ts(1), "b"),
        (7, ts(1), ""),
        (8, ts(1), ""),
    ]

    assert ingest_and_get_bursts(*retries, *non_retries) == [
        (3, ts(21), ts(21), 2),
        (9, ts(0), ts(1), 2),
    ]
    assert ingest_and_get_bursts((1, ts(11), "a")) == [(9, ts(0), ts(21), 5)]
