"""Entry points for running the lakehouse jobs on an extract.

Jobs that write tables use a new scratch lakehouse in the shared folder and return the table as
read back from storage.
"""

from contextlib import suppress
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.latest import latest_per_key, latest_per_key_with_ties
from tillhouse.operators.merge import find_merge_conflicts
from tillhouse.periods import CUTOFF, RUN_AT, Period
from tillhouse.plans import bronze, gold, repairs, silver
from tillhouse.plans.from_extract import build_lakehouse, build_mart
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.loads import merge_load
from tillhouse.plans.marts import CATEGORY_MARGIN, CATEGORY_SALES, MARTS, REGION_SALES
from tillhouse.plans.merging import AmbiguousMergeError, upsert
from tillhouse.plans.silver import MERGE_KEYS, get_latest_rows, get_current_sales
from tillhouse.plans.staging import find_post_errors, stage_posts
from tillhouse.schemas import SOURCE_FIELDS
from tillhouse.session import materialize
from tillhouse.sources.extract import Extract
from tillhouse.sources.tables import Table

AMOUNT_FIELDS = (
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "total_amount",
)
BACKFILL_PERIOD = Period(date(2024, 5, 1), date(2024, 6, 30))
REFRESH_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)
FAULTY_WEEK = Period(date(2024, 6, 10), date(2024, 6, 16))
INACTIVE_SINCE = datetime(2024, 3, 1, tzinfo=timezone.utc)


def bronze_products_load(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load the latest product snapshot into bronze, then overwrite it with the current file."""
    extract = Extract(spark, folder)
    table = Lakehouse.scratch(spark).products
    snapshots = extract.product_snapshots()
    latest_date = snapshots.select(F.max("snapshot_date")).scalar()
    bronze.load_products(
        table, snapshots.where(col("snapshot_date") == latest_date), run_at
    )
    bronze.load_products(table, extract.products(), run_at)
    return table.read()


def bronze_schema_evolution(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Append a batch with new columns to bronze. Existing rows get nulls in those columns."""
    extract = Extract(spark, folder)
    table = Lakehouse.scratch(spark).bronze
    table.append_scan(extract.bronze().drop("row_id"))
    bronze.append_run(
        table, bronze.with_source_file(extract.extended(), "extended"), run_at
    )
    return table.read()


def catalog_bronze_append(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Append all staged rows to a bronze catalog table in each of two daily runs."""
    table = Lakehouse.scratch(spark, named=True).bronze
    staged = bronze.with_source_file(
        Extract(spark, folder).staged(), bronze.STAGING_SOURCE
    )
    for run_time in (run_at, run_at + timedelta(days=1)):
        bronze.append_run(table, staged, run_time)
    return table.read()


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the log of posts and load the accepted ones into the staging table."""
    staging = Lakehouse.scratch(spark).staging
    stage_posts(staging, Extract(spark, folder).posts())
    return staging.read().drop("stage_id")


def rejected_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request, field and failed rule for each validation error in the posts."""
    return find_post_errors(Extract(spark, folder).posts())


def silver_transform(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = CUTOFF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build silver as of the cutoff, then upsert all of bronze in a second run."""
    extract = Extract(spark, folder)
    lake = Lakehouse.scratch(spark)
    initial_load, _ = extract.bronze_split(cutoff)
    silver.merge_into_silver(lake, initial_load, cutoff)
    silver.merge_into_silver(lake, extract.bronze(), run_at)
    return lake.silver.read().drop("row_id")


def silver_enrich(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Enrich every silver row with its product's supplier, cost and active flag."""
    extract = Extract(spark, folder)
    table = Lakehouse.scratch(spark).enriched
    transactions = silver.to_silver_versions(
        get_latest_rows(extract.bronze()), run_at
    ).drop("row_id")
    table.overwrite(silver.enrich(transactions, extract.products()))
    return table.read()


def dedup_latest_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rows per transaction, keeping duplicates that tie on ingestion time."""
    latest = silver.cast_and_validate(
        latest_per_key_with_ties(
            Extract(spark, folder).bronze(), MERGE_KEYS, ["_ingested_at"]
        )
    )
    return latest.select(
        *(name for name in latest.columns if name != "tied_rows"), "tied_rows"
    )


def gold_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of daily sales by region."""
    return build_mart(spark, folder, REGION_SALES).read()


def gold_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of daily sales by category."""
    return build_mart(spark, folder, CATEGORY_SALES).read()


def gold_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of daily margin by category."""
    return build_mart(spark, folder, CATEGORY_MARGIN).read()


def gold_backfill_dates(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = CUTOFF,
    period: Period = BACKFILL_PERIOD,
) -> DataFrame:
    """Build the region mart as of the cutoff, then backfill one period from all of bronze."""
    extract = Extract(spark, folder)
    lake = Lakehouse.scratch(spark)
    initial_load, _ = extract.bronze_split(cutoff)
    gold.replace_mart_dates(lake, REGION_SALES, get_current_sales(initial_load))
    gold.backfill_mart(lake, REGION_SALES, get_current_sales(extract.bronze()), period)
    return REGION_SALES.table(lake).read()


def gold_incremental_refresh(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = REFRESH_CUTOFF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build the category mart as of the cutoff, then refresh it incrementally from later rows."""
    lake = Lakehouse.scratch(spark)
    for load, run_time in zip(
        Extract(spark, folder).bronze_split(cutoff), (cutoff, run_at)
    ):
        silver.merge_into_silver(lake, load, run_time)
        gold.refresh_mart(lake, CATEGORY_SALES)
    return CATEGORY_SALES.table(lake).read()


def catalog_run(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = CUTOFF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Merge two loads through catalog tables into the sales marts and return the category mart."""
    lake = Lakehouse.scratch(spark, named=True)
    for load, run_time in zip(
        Extract(spark, folder).bronze_split(cutoff), (cutoff, run_at)
    ):
        merge_load(lake, load, run_time)
    return CATEGORY_SALES.table(lake).read()


def posted_to_gold(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stage posted sales and corrections, run the pipeline, and return the region mart."""
    extract = Extract(spark, folder)
    lake = Lakehouse.scratch(spark)
    lake.bronze.append_scan(extract.bronze())
    stage_posts(lake.staging, extract.posts())
    bronze.ingest(lake, None, run_at)
    silver.update_silver(lake, run_at)
    gold.refresh_mart(lake, REGION_SALES)
    return REGION_SALES.table(lake).read()


def upsert_transactions(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load the transactions from before the cutoff, then upsert the later ones."""

    def prepare_batch(rows: DataFrame) -> DataFrame:
        null_id_rows = rows.where(col("transaction_id").isNull())
        return (
            get_latest_rows(rows)
            .union(null_id_rows)
            .select("row_id", *SOURCE_FIELDS, "_ingested_at")
        )

    table = Lakehouse.scratch(spark).table("transactions")
    initial_load, incremental_load = Extract(spark, folder).bronze_split(cutoff)
    upsert(table, prepare_batch(initial_load), MERGE_KEYS)
    upsert(
        table,
        prepare_batch(incremental_load),
        MERGE_KEYS,
        action_column="merge_action",
        distinct_keys=True,
    )
    return _read_with_default_action(table)


def upsert_column_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged corrections into current transactions, updating only the amount columns."""
    extract = Extract(spark, folder)
    table = Lakehouse.scratch(spark).table("transactions")
    upsert(table, get_latest_rows(extract.bronze()).select(*SOURCE_FIELDS), MERGE_KEYS)
    corrections = latest_per_key(extract.staged(), MERGE_KEYS, ["stage_id"]).select(
        *SOURCE_FIELDS
    )
    upsert(
        table,
        corrections,
        MERGE_KEYS,
        AMOUNT_FIELDS,
        action_column="merge_action",
        distinct_keys=True,
    )
    return _read_with_default_action(table)


def upsert_composite_key(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the region mart as of the cutoff, then upsert a full recompute on date and region."""
    extract = Extract(spark, folder)
    table = REGION_SALES.table(Lakehouse.scratch(spark))
    initial_load, _ = extract.bronze_split(cutoff)
    upsert(
        table,
        REGION_SALES.aggregate(get_current_sales(initial_load)),
        REGION_SALES.keys,
    )
    recomputed = REGION_SALES.aggregate(get_current_sales(extract.bronze()))
    upsert(
        table,
        recomputed,
        REGION_SALES.keys,
        action_column="merge_action",
        distinct_keys=True,
    )
    return _read_with_default_action(table)


def merge_conflict_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys that conflict when merging staging, as is, into current transactions.

    The merge is attempted, and is rejected without modifying the table if any match is ambiguous.
    """
    extract = Extract(spark, folder)
    table = Lakehouse.scratch(spark).table("transactions")
    upsert(table, get_latest_rows(extract.bronze()).select(*SOURCE_FIELDS), MERGE_KEYS)
    conflicts = materialize(
        find_merge_conflicts(table.read(), extract.staged(), MERGE_KEYS, "stage_id")
    )
    with suppress(AmbiguousMergeError):
        upsert(table, extract.staged().select(*SOURCE_FIELDS), MERGE_KEYS)
    return conflicts


def retract_bad_loads(
    spark: SparkSession,
    folder: str,
    period: Period = FAULTY_WEEK,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Roll back a period's loads in all layers and return each affected transaction's outcome."""
    return repairs.retract_loads(
        build_lakehouse(spark, folder, run_at, MARTS), period, run_at
    )


def erase_lapsed_customers(
    spark: SparkSession,
    folder: str,
    since: datetime = INACTIVE_SINCE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Erase inactive customers' ids from bronze and its downstream layers, and return bronze."""
    lake = build_lakehouse(spark, folder, run_at)
    repairs.erase_customers(lake, since)
    return lake.bronze.read()


def _read_with_default_action(table: Table) -> DataFrame:
    return table.read().fillna({"merge_action": "kept"})
