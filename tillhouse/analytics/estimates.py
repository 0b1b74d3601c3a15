"""Approximate aggregates that shuffle one fixed-size sketch per group and task instead of rows."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from tillhouse.functions.dates import sales_month
from tillhouse.functions.sketches import SKETCH_BITS, distinct_sketch
from tillhouse.operators.joins import lookup_join

PERCENTILES = (50, 90, 99)


def build_daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build a transaction count and an HLL sketch of customer IDs for each day and region."""
    return (
        sales.where(col("event_date").isNotNull())
        .groupBy("event_date", "region")
        .agg(
            count("*").alias("transactions"),
            distinct_sketch(col("customer_id")).alias("customer_sketch"),
        )
    )


def estimate_distinct_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by region and month, by month and overall from daily sketches."""
    grain = (
        when(grouping("sales_month") == 1, "all")
        .when(grouping("region") == 1, "month")
        .otherwise("region_month")
    )
    return (
        daily_sketches.select("*", sales_month())
        .rollup("sales_month", "region")
        .agg(
            grain.alias("grain"),
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("customer_sketch")).alias("customers"),
        )
        .select("grain", "sales_month", "region", "transactions", "customers")
    )


def estimate_amount_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median and upper percentiles of sale amount for each month and category."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx("total_amount", fractions, math.ceil(1 / rank_error))
    return sales.groupBy(sales_month(), "category").agg(
        count("*").alias("transactions"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(PERCENTILES)
        ),
    )


def find_heavy_hitter_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all products with at least ``min_share`` of a region's sales, and none below half that.

    A frequent-items sketch that tracks k products has an error below 3.5 / k of the sales count.
    It is sized to keep the error under a quarter of ``min_share``, and the filter threshold is
    three quarters of ``min_share``.
    """
    max_items_tracked = math.ceil(4 * 3.5 / min_share)
    top_k = math.ceil(2 / min_share)
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(top_k), lit(max_items_tracked)
    )
    return (
        sales.where(col("product_id").isNotNull())
        .groupBy("region")
        .agg(top_products.alias("top"), count("*").alias("region_sales"))
        .select(
            "region",
            inline("top").alias("product_id", "estimated_sales"),
            "region_sales",
        )
        .where(col("estimated_sales") >= 0.75 * min_share * col("region_sales"))
    )


def estimate_category_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of categories.

    Sales are aggregated to one theta sketch per category, and only the sketches are combined,
    once per output row.
    """
    sketches = (
        sales.where(col("category").isNotNull())
        .groupBy("category")
        .agg(theta_sketch_agg("customer_id", SKETCH_BITS))
        .withColumn("position", row_number().over(Window.orderBy("category")))
    )
    preceding_positions = explode(sequence(lit(1), col("position") - 1))
    sketches_b = sketches.toDF("category_b", "b", "position").where(col("position") > 1)
    sketches_a = sketches.toDF("category_a", "a", "position")
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return lookup_join(
        sketches_b.withColumn("position", preceding_positions), sketches_a, ["position"]
    ).select(
        "category_a",
        "category_b",
        union_size.alias("either_customers"),
        least(intersection_size, union_size).alias("shared_customers"),
    )
