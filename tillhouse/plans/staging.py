"""Staging layer: validate posts and store the accepted ones for the next run to ingest."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.latest import latest_per_key
from tillhouse.session import ensure_parallelism
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.posts import (
    get_accepted_posts,
    explode_validation_errors,
    validate_posts,
)


class StagingError(RuntimeError):
    """The posts could not be written. None were staged, so it is safe to retry."""


def stage_posts(staging: Inbox, posts: DataFrame) -> int:
    """Validate a log of posts, append the accepted ones to staging, and return their count.

    The log is deduplicated by request id. Concurrent writers are supported.
    """
    accepted = get_accepted_posts(
        validate_posts(latest_per_key(posts, ["request_id"], ["received_at"]))
    )
    try:
        return staging.append(accepted)
    except Exception as error:
        raise StagingError(f"could not stage transactions in {staging.path}") from error


def find_post_errors(posts: DataFrame) -> DataFrame:
    """Return the request, field and failed rule for each error, deduplicating after validation."""
    return explode_validation_errors(
        validate_posts(ensure_parallelism(posts))
    ).distinct()


def submit(staging: Inbox, body: str, received_at: datetime) -> dict[str, str]:
    """Stage a single post if it is valid. Return the error reason for each invalid field."""
    post = staging.spark.range(1).select(
        lit(uuid.uuid4().int % 2**63).cast("bigint").alias("request_id"),
        lit(received_at).alias("received_at"),
        lit(body).alias("body"),
    )
    errors = {
        field: reason
        for _, field, reason in explode_validation_errors(
            validate_posts(post)
        ).collect()
    }
    if not errors:
        stage_posts(staging, post)
    return errors
