"""Data quality queries that run on an extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import TRADING_PERIOD, Period
from tillhouse.plans.from_extract import sales_in, read_current_transactions
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.quality import feeds, sales
from tillhouse.sources.extract import Extract
from tillhouse.sources.till_files import malformed_lines


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the till file lines that don't match the declared schema."""
    quarantine = Lakehouse.scratch(spark).malformed_lines
    quarantine.append(malformed_lines(Extract(spark, folder).csv_lines()))
    return quarantine.read()


def source_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each source file was loaded and how many of its rows still feed silver."""
    return feeds.summarise_file_lineage(Extract(spark, folder).bronze())


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and amounts from bronze through to the margin mart."""
    extract = Extract(spark, folder)
    return feeds.reconcile_layers(extract.bronze(), extract.products())


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many days transactions take to reach bronze, by region."""
    return feeds.compute_arrival_lags(Extract(spark, folder).bronze())


def store_feed_gaps(
    spark: SparkSession, folder: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Find the date ranges for which a store reported no transactions."""
    return feeds.find_feed_gaps(read_current_transactions(spark, folder), period)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column by ingestion date to help detect data drift."""
    return feeds.profile_columns(Extract(spark, folder).bronze())


def data_quality_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each data quality rule per store."""
    return sales.build_store_scorecard(read_current_transactions(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants of regions, categories and payment methods that split report groups."""
    return sales.find_spelling_variants(sales_in(spark, folder))


def amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales that reach the marts despite an inconsistent discount or total."""
    return sales.find_amount_mismatches(sales_in(spark, folder))


def product_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between sales and the product file, with the revenue affected."""
    return sales.find_product_mismatches(
        sales_in(spark, folder), Extract(spark, folder).products()
    )


def double_charge_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate charges recorded under different transaction IDs."""
    return sales.find_duplicate_charges(sales_in(spark, folder))


def store_revenue_anomalies(
    spark: SparkSession, folder: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Find days on which a store's revenue is an outlier for that store and weekday."""
    return sales.find_revenue_anomalies(sales_in(spark, folder), period)
