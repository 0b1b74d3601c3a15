"""Margin by supplier and by discount level, from enriched transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.dates import sales_month
from tillhouse.functions.numbers import is_finite, sum_or_zero
from tillhouse.functions.rules import all_not_null
from tillhouse.plans.marts import filter_active_sales, margin_measures

_HALF_A_CENT = 0.005


def compute_supplier_margins(enriched_sales: DataFrame) -> DataFrame:
    """Compute monthly margin per supplier, and count the sales whose missing cost inflates it."""
    uncosted_count = count_if(~all_not_null(["cost_price", "quantity"])).alias(
        "uncosted_sales"
    )
    grouped = filter_active_sales(enriched_sales).groupBy(sales_month(), "supplier")
    return grouped.agg(*margin_measures(), uncosted_count)


def compute_discount_impact(enriched_sales: DataFrame) -> DataFrame:
    """Compute discount totals, margin and below-cost sale counts by category and discount level."""
    amount = col("total_amount")
    cost = col("cost_price") * col("quantity")
    return (
        filter_active_sales(enriched_sales)
        .where(col("quantity").isNotNull() & is_finite(col("cost_price")))
        .groupBy("category", "discount_pct")
        .agg(
            count("*").alias("transactions"),
            F.sum("quantity").alias("units"),
            F.sum(amount).alias("revenue"),
            sum_or_zero("discount_amount").alias("discount_given"),
            (F.sum(amount) - F.sum(cost)).alias("gross_margin"),
            count_if(cost - amount > _HALF_A_CENT).alias("below_cost"),
        )
    )
