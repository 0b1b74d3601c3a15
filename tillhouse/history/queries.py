"""Predefined history queries on an extract's transactions, products and reported metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.history import products, restatements, transactions
from tillhouse.periods import CUTOFF
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import margin_by_category
from tillhouse.plans.silver import get_current_sales
from tillhouse.sources.extract import Extract


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row-level changes that each run made to silver."""
    return transactions.build_change_feed(Extract(spark, folder).bronze())


def silver_history_scd2(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the SCD Type 2 transaction history by merging two batches split at the cutoff."""
    history = Lakehouse.scratch(spark).history
    for batch in Extract(spark, folder).bronze_split(cutoff):
        transactions.merge_scd2_history(history, batch)
    return history.read().drop("ingestion_date")


def merge_metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transactions that each run actually inserted, updated or left unchanged."""
    return transactions.compute_merge_metrics(Extract(spark, folder).bronze())


def affected_dates_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart dates that must be overwritten after each run."""
    return transactions.find_affected_dates(Extract(spark, folder).bronze())


def reverted_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find corrections that were reverted by reloading an older version."""
    return transactions.find_reverted_corrections(Extract(spark, folder).bronze())


def staged_revenue_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how the staged transactions will change the region mart."""
    extract = Extract(spark, folder)
    return restatements.compute_staged_impact(extract.bronze(), extract.staged())


def gold_restatements(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Find regional totals reported at the cutoff that late-arriving rows or corrections changed."""
    sales = restatements.get_cutoff_and_current_sales(
        Extract(spark, folder).bronze(), cutoff
    )
    return restatements.find_restatements(*sales, cutoff.date())


def mart_stale_rows(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Find region mart rows that existed at the cutoff but no longer have any sales."""
    sales = restatements.get_cutoff_and_current_sales(
        Extract(spark, folder).bronze(), cutoff
    )
    return restatements.find_stale_groups(*sales)


def product_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's supplier, cost and active status."""
    return products.build_product_scd2(Extract(spark, folder).product_snapshots())


def margin_at_historic_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily margin by category using product cost and active status as of the sale date."""
    extract = Extract(spark, folder)
    sales = products.enrich_as_of_sale(
        get_current_sales(extract.bronze()), extract.product_snapshots()
    )
    return margin_by_category(sales)
