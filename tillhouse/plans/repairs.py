"""Repairs that span every layer: rolling back loads and erasing customer ids.

Both derive their changes from bronze and update bronze last, so an interrupted repair can be
completed by rerunning it.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.dates import is_in_dates
from tillhouse.functions.rules import is_blank
from tillhouse.operators.joins import lookup_join
from tillhouse.periods import Period
from tillhouse.plans.gold import refresh_mart
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import MARTS
from tillhouse.plans.merging import Batch, rewrite_matching
from tillhouse.plans.silver import (
    MERGE_KEYS,
    get_latest_rows,
    enrich,
    filter_with_transaction_id,
    to_silver_versions,
)
from tillhouse.session import MaterializedSteps, materialize, run_concurrently
from tillhouse.sources.tables import Table

ERASED = "ERASED"


@dataclass(frozen=True)
class ErasureReport:
    """The number of rows changed per table, and the folders holding replaced files.

    No table reads those folders, but they may contain the original ids until their owner deletes
    them.
    """

    rows_changed: dict[str, int]
    folders_to_destroy: list[str]


def retract_loads(lake: Lakehouse, period: Period, run_at: datetime) -> DataFrame:
    """Roll back the rows ingested during a period in every layer, as if they were never loaded.

    Returns each affected transaction with its old and new amount. Its ``outcome`` is ``kept`` if
    its current version remains, ``restored`` if it reverted to an older version, or ``deleted``.
    """
    for table in (lake.bronze, lake.silver_rejects, lake.silver, lake.enriched):
        table.recover()
    dates = {day for day in lake.bronze.dates() if day in period}
    is_retracted = is_in_dates(col("ingestion_date"), dates)
    with MaterializedSteps() as steps:
        ids = (
            filter_with_transaction_id(lake.bronze.read(dates))
            .select(*MERGE_KEYS)
            .distinct()
        )
        affected = Batch(steps.store(ids), MERGE_KEYS)
        before = affected.joined(lake.silver.read(), "left_semi")
        old_amount = col("total_amount").alias("old_amount")
        before = steps.store(
            before.select(*MERGE_KEYS, old_amount, is_retracted.alias("is_lost"))
        )

        retracted = Batch(before.where("is_lost").select(*MERGE_KEYS), MERGE_KEYS)
        remaining = retracted.joined(
            lake.bronze.read().where(~is_retracted), "left_semi"
        )
        restored = steps.store(to_silver_versions(get_latest_rows(remaining), run_at))
        # Update silver after the enriched table: a rerun needs it to identify the retracted rows.
        if lake.enriched.exists():
            products = lake.products.read()
            rewrite_matching(
                lake.enriched, retracted.rows, lambda _: enrich(restored, products)
            )
        rewrite_matching(lake.silver, retracted.rows, lambda _: restored)
        marts = [mart for mart in MARTS if mart.source(lake).exists()]
        run_concurrently(lake.spark, partial(refresh_mart, lake), marts)

        outcomes = materialize(
            _classify_retractions(
                before, affected.joined(lake.silver.read(), "left_semi")
            )
        )
    if dates:
        lake.silver_rejects.overwrite(lake.silver_rejects.read().where(~is_retracted))
        lake.bronze.replace_dates(lake.bronze.read(()), clear=dates)
    return outcomes


def erase_customers(lake: Lakehouse, inactive_since: datetime) -> ErasureReport:
    """Mask the id of each customer whose bronze rows were all ingested before ``inactive_since``.

    Blank ids are left as is and the placeholder is not blank, so sale validity and mart figures
    are unaffected. Staging, the quarantine tables and the SCD type 2 history are not covered.
    """
    tables = {
        "silver_enriched": lake.enriched,
        "silver": lake.silver,
        "silver_rejects": lake.silver_rejects,
        "bronze": lake.bronze,
    }
    for table in tables.values():
        table.recover()
    customer_id = col("customer_id")
    last_seen = (
        lake.bronze.read()
        .where(~is_blank(customer_id) & (customer_id != ERASED))
        .groupBy(customer_id)
        .agg(F.max("_ingested_at").alias("last_seen"))
    )
    with MaterializedSteps() as steps:
        inactive_ids = steps.store(
            last_seen.where(col("last_seen") < inactive_since).select(customer_id)
        )
        inactive_ids = Batch(inactive_ids, ["customer_id"])
        rows_changed = {
            name: _erase_customer_ids(table, inactive_ids)
            for name, table in tables.items()
            if table.exists()
        }
    return ErasureReport(rows_changed, lake.replaced_folders())


def _classify_retractions(before: DataFrame, after: DataFrame) -> DataFrame:
    after = after.select(*MERGE_KEYS, "total_amount", "_ingested_at")
    after = after.toDF(*MERGE_KEYS, "new_amount", "new_ingested_at")
    outcome = (
        when(col("new_ingested_at").isNull(), "deleted")
        .when(col("is_lost"), "restored")
        .otherwise("kept")
    )
    return lookup_join(before, after, MERGE_KEYS, "left").select(
        *MERGE_KEYS,
        outcome.alias("outcome"),
        "old_amount",
        "new_amount",
        "new_ingested_at"
    )


def _erase_customer_ids(table: Table, customers: Batch) -> int:
    matched = customers.joined(customers.reach(table), "left_semi")
    counts_by_file = dict(matched.groupBy("_file").count().collect())
    if counts_by_file:
        replacements = Batch(
            customers.rows.withColumn("_new", lit(ERASED)),
            customers.keys,
            customers.is_small,
        )
        rows = replacements.joined(table.read_files(counts_by_file), "left")
        rows = rows.withColumn("customer_id", coalesce("_new", "customer_id")).drop(
            "_new"
        )
        table.replace_files(
            counts_by_file, rows if customers.is_small else table.laid_out(rows)
        )
    return sum(counts_by_file.values())
