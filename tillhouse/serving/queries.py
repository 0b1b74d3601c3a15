"""Serving and SQL report queries that run on an extract. Each builds the marts it needs."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.periods import RUN_AT
from tillhouse.plans.from_extract import enriched_sales_in, build_mart
from tillhouse.plans.gold import refresh_mart
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import (
    CATEGORY_MARGIN,
    CATEGORY_SALES,
    REGION_SALES,
    SALES_MARTS,
    Mart,
)
from tillhouse.plans.silver import update_silver
from tillhouse.serving import sql_reports
from tillhouse.serving.date_ranges import (
    ENDPOINTS,
    evaluate_requests,
    export_json_lines,
    read_mart_range,
)
from tillhouse.session import (
    tune_for_small_files,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from tillhouse.sources.catalog import describe_namespace
from tillhouse.sources.extract import Extract

START, END = date(2024, 1, 1), date(2024, 6, 30)
TODAY = date(2024, 7, 15)


def serve_sales_by_region(
    spark: SparkSession, folder: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the region mart's records for a date range."""
    return _serve(spark, folder, REGION_SALES, start=start, end=end)


def serve_sales_by_category(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the category mart's records for the default date range."""
    return _serve(spark, folder, CATEGORY_SALES, today=today)


def serve_margin(
    spark: SparkSession, folder: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the margin mart's records for a date range."""
    return _serve(spark, folder, CATEGORY_MARGIN, start=start, end=end)


def serve_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute status, row count and revenue for every logged request in one pass over the sales."""
    revenue = materialize(
        enriched_sales_in(spark, folder)
        .groupBy("event_date", "region", "category", "is_active")
        .agg(F.sum("total_amount").alias("revenue"))
    )

    def aggregate_revenue(mart: Mart) -> DataFrame:
        filtered = revenue.where(col("is_active")) if mart.needs_products else revenue
        return filtered.groupBy(*mart.keys).agg(F.sum("revenue").alias("total_revenue"))

    marts = {endpoint: aggregate_revenue(mart) for endpoint, mart in ENDPOINTS.items()}
    return evaluate_requests(Extract(spark, folder).report_requests(), marts)


def adhoc_region_first_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first ten rows of the region mart, ordered by date and region."""
    return _run_sql_report(spark, folder, REGION_SALES, sql_reports.FIRST_TEN_BY_REGION)


def adhoc_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank regions by all-time revenue."""
    return _run_sql_report(spark, folder, REGION_SALES, sql_reports.REGIONS_BY_REVENUE)


def adhoc_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by all-time revenue, with the mean of their daily average prices."""
    return _run_sql_report(
        spark, folder, CATEGORY_SALES, sql_reports.CATEGORIES_BY_REVENUE
    )


def catalog_list_tables(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Publish bronze, silver and the sales marts to a catalog namespace and list its tables."""
    lake = Lakehouse.scratch(spark, named=True)
    with tune_for_small_files(spark):
        lake.bronze.append(Extract(spark, folder).bronze())
        update_silver(lake, run_at)
        run_concurrently(spark, partial(refresh_mart, lake), SALES_MARTS)
    return describe_namespace(spark, lake.namespace)


def _serve(spark: SparkSession, folder: str, mart: Mart, **dates: date) -> DataFrame:
    df = read_mart_range(build_mart(spark, folder, mart), **dates)
    return export_json_lines(df, new_scratch_path(spark, "response"))


def _run_sql_report(
    spark: SparkSession, folder: str, mart: Mart, statement: str
) -> DataFrame:
    return sql_reports.query_mart(
        build_mart(spark, folder, mart, named=True), statement
    )
