"""Compare previously reported daily regional totals with their current values."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, struct, when

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.silver import (
    MERGE_KEYS,
    VERSION_ORDER,
    get_current_sales,
    filter_with_transaction_id,
    cast_and_validate,
    filter_valid,
)


def get_cutoff_and_current_sales(
    bronze: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the sales as of the cutoff and the current sales, with date, region and amount.

    Both come from the same aggregation, so a query that uses both reads and shuffles bronze once.
    """
    version = struct(
        *VERSION_ORDER, "event_date", "region", "total_amount", "_is_valid"
    )
    latest_versions = array(
        F.max(when(col("_ingested_at") < cutoff, version)), F.max(version)
    )
    latest_df = (
        cast_and_validate(filter_with_transaction_id(bronze))
        .groupBy(*MERGE_KEYS)
        .agg(latest_versions.alias("newest"))
    )
    latest_df = latest_df.select(posexplode("newest").alias("period", "sale"))
    cutoff_sales, current_sales = (
        filter_valid(latest_df.where(col("period") == i).select("sale.*"))
        for i in range(2)
    )
    return cutoff_sales, current_sales


def find_restatements(
    old_sales: DataFrame, new_sales: DataFrame, before: date
) -> DataFrame:
    """Find the (date, region) groups before the given date whose sales count or revenue changed."""
    was_reported = col("event_date") < before
    return _find_changed_totals(
        old_sales.where(was_reported), new_sales.where(was_reported)
    )


def compute_staged_impact(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute how the totals per date and region will change once the staged rows are ingested.

    Only the staged transactions are looked up in bronze, so this is far cheaper than a full run.
    """
    latest_staged = latest_per_key(staged, MERGE_KEYS, ["stage_id"])
    replaced_sales = get_current_sales(
        lookup_join(bronze, latest_staged.select(*MERGE_KEYS), MERGE_KEYS, "left_semi")
    )
    return _find_changed_totals(
        replaced_sales, filter_valid(cast_and_validate(latest_staged))
    ).select(
        "event_date",
        "region",
        (col("new_transactions") - col("old_transactions")).alias(
            "transactions_change"
        ),
        (col("new_revenue") - col("old_revenue")).alias("revenue_change"),
    )


def find_stale_groups(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Find mart rows with no remaining sales, and flag whether overwriting by date removes them."""
    date_has_sales = (
        F.max("new_transactions").over(Window.partitionBy("event_date")) > 0
    )
    totals = _aggregate_old_and_new(old_sales, new_sales).withColumn(
        "date_survives", date_has_sales
    )
    return totals.where(col("new_transactions") == 0).select(
        "event_date",
        "region",
        col("old_transactions").alias("stale_transactions"),
        col("old_revenue").alias("stale_revenue"),
        "date_survives",
    )


def _find_changed_totals(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    totals = _aggregate_old_and_new(old_sales, new_sales)
    rounded_totals = totals.withColumns(
        {c: F.round(c, 2) for c in ("old_revenue", "new_revenue")}
    )
    return rounded_totals.where(
        (col("old_transactions") != col("new_transactions"))
        | (col("old_revenue") != col("new_revenue"))
    )


def _aggregate_old_and_new(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Compute old and new totals in a single aggregation, so null keys match each other."""

    def tag_sales(sales: DataFrame, is_old: bool) -> DataFrame:
        return sales.select(
            "event_date", "region", "total_amount", lit(is_old).alias("is_old")
        )

    def sum_revenue(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("total_amount")))

    is_old_sale = col("is_old")
    return (
        tag_sales(old_sales, True)
        .union(tag_sales(new_sales, False))
        .groupBy("event_date", "region")
        .agg(
            count_if(is_old_sale).alias("old_transactions"),
            count_if(~is_old_sale).alias("new_transactions"),
            sum_revenue(is_old_sale).alias("old_revenue"),
            sum_revenue(~is_old_sale).alias("new_revenue"),
        )
    )
