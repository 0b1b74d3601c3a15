"""Convenience functions for reading sales and building lakehouse layers and marts from an extract."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.bronze import load_products
from tillhouse.plans.gold import refresh_mart, replace_mart_dates
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import Mart
from tillhouse.plans.silver import (
    get_current_sales,
    get_current_transactions,
    enrich,
    rebuild_enriched,
    update_silver,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import Extract
from tillhouse.sources.tables import Table


def read_current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return an extract's current transactions, including invalid ones, with silver column types."""
    return get_current_transactions(Extract(spark, folder).bronze())


def sales_in(spark: SparkSession, folder: str) -> DataFrame:
    """Return an extract's current sales."""
    return get_current_sales(Extract(spark, folder).bronze())


def enriched_sales_in(spark: SparkSession, folder: str) -> DataFrame:
    """Return an extract's current sales with supplier, cost and state from its product file."""
    return enrich(sales_in(spark, folder), Extract(spark, folder).products())


def build_mart(
    spark: SparkSession, folder: str, mart: Mart, named: bool = False
) -> Table:
    """Build one mart from an extract in a scratch lakehouse, without writing upstream layers."""
    lake = Lakehouse.scratch(spark, named)
    read_sales = enriched_sales_in if mart.needs_products else sales_in
    replace_mart_dates(lake, mart, read_sales(spark, folder))
    return mart.table(lake)


def build_lakehouse(
    spark: SparkSession, folder: str, run_at: datetime, marts: Sequence[Mart] = ()
) -> Lakehouse:
    """Load an extract's bronze and products into a scratch lakehouse and build downstream layers."""
    extract = Extract(spark, folder)
    lake = Lakehouse.scratch(spark)
    load_products(lake.products, extract.products(), run_at)
    lake.bronze.append_scan(extract.bronze())
    update_silver(lake, run_at)
    rebuild_enriched(lake)
    run_concurrently(spark, partial(refresh_mart, lake), marts)
    return lake
