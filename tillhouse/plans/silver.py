"""Silver layer: the current version of each transaction, with typed columns and a validity flag."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, when

from tillhouse.functions.dates import parse_iso_date
from tillhouse.functions.rules import holds, is_sale
from tillhouse.operators.joins import (
    BROADCAST_BYTES,
    fits_broadcast,
    lookup_join,
    select_hot_rows,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.bulk import is_bulk, upsert_latest_in_bulk
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.merging import upsert_latest
from tillhouse.schemas import BRONZE_SCHEMA
from tillhouse.session import MaterializedSteps
from tillhouse.sources.changes import catching_up
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

MERGE_KEYS = ("transaction_id",)

VERSION_ORDER = ("_ingested_at", "row_id")
"""Versions are ordered by ingestion time, with ``row_id`` breaking ties within a run."""

PRODUCT_ORDER = ("launch_date", "cost_price", "is_active", "supplier")
"""Ordering used to deduplicate a product that appears more than once in a snapshot."""

OUTCOMES = ("invalid", "unknown_product", "inactive_product", "no_cost", "costed")
"""Enrichment outcomes for a current transaction. The margin mart includes only the last two."""


@dataclass(frozen=True)
class MergeReport:
    """Metrics for one silver merge. ``rows_merged`` counts transactions inserted or replaced."""

    rows_read: int
    rows_rejected: int
    rows_merged: int


def filter_with_transaction_id(bronze: DataFrame) -> DataFrame:
    """Return the rows with a non-null transaction id."""
    return bronze.where(col("transaction_id").isNotNull())


def get_latest_rows(bronze: DataFrame) -> DataFrame:
    """Return the latest bronze row for each transaction, unmodified."""
    return latest_per_key(filter_with_transaction_id(bronze), MERGE_KEYS, VERSION_ORDER)


def cast_and_validate(rows: DataFrame) -> DataFrame:
    """Parse ``event_date`` as a date and add the ``_is_valid`` flag."""
    return rows.withColumns(
        {"event_date": parse_iso_date(col("event_date")), "_is_valid": is_sale()}
    )


def filter_valid(silver: DataFrame) -> DataFrame:
    """Return the silver rows that are valid sales."""
    return silver.where(col("_is_valid"))


def get_current_transactions(bronze: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, valid or not, with typed columns.

    Casting happens first so that the shuffle carries a date and a boolean instead of two strings.
    """
    return get_latest_rows(cast_and_validate(bronze))


def get_current_sales(bronze: DataFrame) -> DataFrame:
    """Return the current valid sales. A voided sale does not fall back to an older version."""
    return filter_valid(get_current_transactions(bronze))


def to_silver_versions(bronze: DataFrame, run_at: datetime) -> DataFrame:
    """Convert every bronze row that has a transaction id to the silver schema."""
    return cast_and_validate(
        filter_with_transaction_id(bronze).select(*BRONZE_SCHEMA.names)
    ).withColumn("_updated_at", lit(run_at))


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep one row per product so that duplicates cannot fan out sales in a join."""
    return latest_per_key(
        products.where(col("product_id").isNotNull()), ["product_id"], PRODUCT_ORDER
    )


def select_product_details(products: DataFrame) -> DataFrame:
    """Deduplicate products and select the columns used for enrichment."""
    return deduplicate_products(products).select(
        "product_id", "supplier", "cost_price", "is_active"
    )


def enrich(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Add supplier, cost and active flag; they are null for an unknown product."""
    return lookup_join(
        transactions, select_product_details(products), ["product_id"], "left"
    )


def with_outcomes(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Add product details and the first applicable ``OUTCOMES`` value to typed transactions."""
    joined = lookup_join(
        transactions, details.withColumn("_known", lit(True)), ["product_id"], "left"
    )
    return joined.withColumn("fate", _classify_outcome()).drop("_known")


def merge_versions(table: Table, versions: DataFrame, in_bulk: bool = False) -> int:
    """Upsert silver rows by transaction id. An older version never replaces a newer one."""
    upsert_fn = upsert_latest_in_bulk if in_bulk else upsert_latest
    return upsert_fn(table, versions, MERGE_KEYS, VERSION_ORDER)


def merge_into_silver(
    lake: Lakehouse, bronze: DataFrame, run_at: datetime
) -> MergeReport:
    """Upsert bronze rows into silver and quarantine those without an id. Safe to rerun."""
    rows_read, rows_rejected = _quarantine_missing_ids(lake.silver_rejects, bronze)
    rows_merged = merge_versions(
        lake.silver, to_silver_versions(bronze, run_at), is_bulk(rows_read)
    )
    report = MergeReport(rows_read, rows_rejected, rows_merged)
    log.info("silver: %s", report)
    return report


def update_silver(lake: Lakehouse, run_at: datetime) -> MergeReport:
    """Update silver incrementally, reading only the bronze partitions that have new files."""
    with catching_up(lake.silver, lake.bronze, "updated") as dates:
        return merge_into_silver(lake, lake.bronze.read(dates), run_at)


def rebuild_enriched(
    lake: Lakehouse, broadcast_bytes: int = BROADCAST_BYTES
) -> dict[str, int]:
    """Rewrite the enriched table in full, since a new product file can change any row.

    If the products fit in ``broadcast_bytes``, they are broadcast and silver keeps its date
    partitioning without a shuffle. Otherwise only the hot keys (best sellers) are broadcast, and
    the remaining rows are shuffled for the join and again for the write. Returns the number of
    rows written per outcome.
    """
    silver = lake.silver.read()
    products = lake.products.read()
    details = select_product_details(products)
    observation = Observation()
    counts = [count_if(col("fate") == outcome).alias(outcome) for outcome in OUTCOMES]
    with MaterializedSteps() as steps:
        if fits_broadcast(products.select(*details.columns), broadcast_bytes):
            enriched = with_outcomes(silver, broadcast(details))
        else:
            product_counts = steps.store(
                details.join(silver.groupBy("product_id").count(), "product_id")
            )
            hot_products = broadcast(
                select_hot_rows(product_counts, "count", broadcast_bytes)
            )
            hot_rows, cold_rows = (
                lookup_join(silver, hot_products, ["product_id"], how)
                for how in ("semi", "anti")
            )
            enriched = with_outcomes(hot_rows, hot_products).union(
                lake.enriched.laid_out(with_outcomes(cold_rows, details))
            )
        lake.enriched.overwrite(
            enriched.observe(observation, *counts).drop("fate"), as_is=True
        )
    return observation.get


def _classify_outcome() -> Column:
    failure_conditions = (
        ~col("_is_valid"),
        col("_known").isNull(),
        ~holds(col("is_active")),
        col("cost_price").isNull() | col("quantity").isNull(),
    )
    return coalesce(*map(when, failure_conditions, OUTCOMES), lit(OUTCOMES[-1]))


def _quarantine_missing_ids(rejects: Table, bronze: DataFrame) -> tuple[int, int]:
    """Idempotently quarantine rows with a null id. Return the total and rejected row counts."""
    observation = Observation()
    is_missing_id = col("transaction_id").isNull()
    rows = bronze.observe(
        observation, count("*").alias("all"), count_if(is_missing_id).alias("no_id")
    )
    rows = rows.where(is_missing_id).select(*BRONZE_SCHEMA.names)
    rejects.recover()
    if not rejects.exists():
        rejects.append(rows)
    else:
        with MaterializedSteps() as steps:
            rows = steps.store(rows)
            if observation.get["no_id"]:
                existing = rejects.read().select(*VERSION_ORDER)
                rejects.append(
                    lookup_join(rows, existing, VERSION_ORDER, "left_anti").hint(
                        "rebalance"
                    )
                )
    return observation.get["all"], observation.get["no_id"]
