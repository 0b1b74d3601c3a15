"""Streaming routing, aggregation and retry detection for posted transactions.

Posts may arrive arbitrarily late, so the state store retains every request ID on disk.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import floor_time, utc_date
from tillhouse.functions.rules import holds, is_sale
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.merging import upsert_latest
from tillhouse.session import cached
from tillhouse.sources.posts import (
    get_accepted_posts,
    is_accepted,
    get_rejected_posts,
    validate_posts,
)
from tillhouse.sources.tables import Table
from tillhouse.streaming.runner import StreamRunner

BURST_GAP_SECONDS = 600


def route_posts(
    lake: Lakehouse, posts: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate requests, append accepted ones to staging, and quarantine the rest."""

    def route_batch(batch: DataFrame, batch_key: str) -> None:
        with cached(validate_posts(batch)) as validated:
            # A replayed batch may skip both writes, but must be consumed to commit its state.
            validated.count()
            lake.staging.append(get_accepted_posts(validated), once=batch_key)
            lake.rejected_posts.append(get_rejected_posts(validated), once=batch_key)

    return runner.start(_deduplicate_posts(posts), route_batch)


def get_hourly_outcomes(lake: Lakehouse) -> DataFrame:
    """Count the staged and quarantined requests per UTC hour."""
    staged = lake.staging.read().select("staged_at", lit(True).alias("is_accepted"))
    rejected = lake.rejected_posts.read().select("received_at", lit(False))
    return (
        staged.union(rejected)
        .groupBy(floor_time(col("staged_at"), 3600).alias("hour_start"))
        .agg(
            count_if("is_accepted").alias("accepted"),
            count_if(~col("is_accepted")).alias("rejected"),
        )
    )


def track_posted_revenue(
    lake: Lakehouse, posts: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Aggregate posted sales by region over one-hour windows that slide every 15 minutes."""
    sales = validate_posts(posts).where(is_accepted() & is_sale())
    windows = (
        _deduplicate_posts(
            sales.select("request_id", "received_at", "region", "total_amount")
        )
        .groupBy(F.window("received_at", "1 hour", "15 minutes"), "region")
        .agg(count("*").alias("posts"), F.sum("total_amount").alias("posted_amount"))
        .select(
            col("window.start").alias("window_start"),
            "region",
            "posts",
            "posted_amount",
        )
    )
    return _upsert_totals(
        lake.posted_revenue, windows, "window_start", "region", "posts", runner
    )


def track_attempts(
    lake: Lakehouse, posts: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Count requests with identical bodies in tumbling windows of ``BURST_GAP_SECONDS``.

    Such requests always belong to the same burst within a window, so partial aggregation before
    the shuffle is lossless, and a client flooding the log with one body does not cause skew.
    """
    digests = posts.where(col("body") != "").select(
        "request_id", "received_at", unhex(sha2("body", 256)).alias("body_digest")
    )
    windows = (
        _deduplicate_posts(digests)
        .groupBy(F.window("received_at", f"{BURST_GAP_SECONDS} seconds"), "body_digest")
        .agg(
            count("*").alias("attempts"),
            F.min(struct("received_at", "request_id")).alias("first"),
            F.max("received_at").alias("ended_at"),
        )
        .select(
            col("window.start").alias("slot"),
            "body_digest",
            "attempts",
            "first",
            "ended_at",
        )
    )
    return _upsert_totals(
        lake.post_attempts, windows, "slot", "body_digest", "attempts", runner
    )


def find_retry_bursts(lake: Lakehouse) -> DataFrame:
    """Find bursts of two or more requests with the same body, with gaps up to ``BURST_GAP_SECONDS``.

    Windows are sessionized at read time, so a late-arriving post can still merge two bursts.
    """
    window = Window.partitionBy("body_digest").orderBy("slot")
    gap_micros = unix_micros("first.received_at") - unix_micros(
        lag("ended_at").over(window)
    )
    is_burst_start = ~holds(gap_micros <= BURST_GAP_SECONDS * 1_000_000)
    return (
        lake.post_attempts.read()
        .withColumn("opening_slot", when(is_burst_start, col("slot")))
        .withColumn("burst", F.max("opening_slot").over(window))
        .groupBy("body_digest", "burst")
        .agg(
            F.min("first")["request_id"].alias("first_request_id"),
            F.min("first")["received_at"].alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
        )
        .where(col("attempts") > 1)
        .drop("body_digest", "burst")
    )


def _deduplicate_posts(posts: DataFrame) -> DataFrame:
    return posts.dropDuplicates(["request_id", "received_at"])


def _upsert_totals(
    table: Table,
    totals: DataFrame,
    time_col: str,
    key_col: str,
    count_col: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Upsert the totals updated by each batch. Counts only increase, so the highest is the latest."""

    def upsert_batch(batch: DataFrame, _batch_key: str) -> None:
        updates = batch.withColumn(table.partition_by, utc_date(col(time_col)))
        upsert_latest(
            table, updates, [table.partition_by, time_col, key_col], [count_col]
        )

    return runner.start(totals, upsert_batch, "update")
