"""Incremental updates to silver and the marts from a possibly out-of-order bronze stream.

Corrections can arrive arbitrarily late, so no watermark could safely evict state. The target table
serves as the state instead: each batch rewrites only the affected files, and the marts recompute
only the affected dates. Retracting a sale therefore leaves no residual error in aggregates, and
replays are idempotent.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.gold import refresh_mart
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import CATEGORY_MARGIN, Mart
from tillhouse.plans.silver import (
    enrich,
    merge_into_silver,
    merge_versions,
    to_silver_versions,
)
from tillhouse.streaming.runner import StreamRunner


def maintain_silver(
    lake: Lakehouse, bronze: DataFrame, runner: StreamRunner, marts: Sequence[Mart] = ()
) -> StreamingQuery:
    """Upsert each batch into silver, then refresh the given sales marts."""

    def process_batch(batch: DataFrame, _batch_key: str) -> None:
        merge_into_silver(lake, batch, datetime.now(timezone.utc))
        for mart in marts:
            refresh_mart(lake, mart)

    return runner.start(bronze, process_batch)


def maintain_margin(
    lake: Lakehouse, bronze: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Enrich each batch from the products table, upsert it, and refresh the margin mart.

    A new product snapshot applies to rows that arrive after it; the daily run restates earlier rows.
    """

    def process_batch(batch: DataFrame, _batch_key: str) -> None:
        versions = to_silver_versions(batch, datetime.now(timezone.utc))
        merge_versions(lake.enriched, enrich(versions, lake.products.read()))
        refresh_mart(lake, CATEGORY_MARGIN)

    return runner.start(bronze, process_batch)
