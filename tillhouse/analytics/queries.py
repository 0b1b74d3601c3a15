"""Business report queries that run directly on an extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, estimates, margins, revenue
from tillhouse.periods import TRADING_PERIOD, Period
from tillhouse.plans.from_extract import enriched_sales_in, sales_in
from tillhouse.plans.lakehouse import Lakehouse


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals for every combination of month, region and category, with subtotals."""
    return revenue.cube(sales_in(spark, folder))


def region_revenue_trend(
    spark: SparkSession, folder: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Return daily, rolling 7-day and month-to-date revenue and week-over-week ratio by region."""
    return revenue.compute_region_trend(sales_in(spark, folder), period)


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each category and month."""
    return revenue.get_top_products(sales_in(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign products to ABC classes that account for 80, 15 and 5 percent of revenue."""
    return revenue.assign_abc_classes(sales_in(spark, folder))


def payment_mix_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's daily revenue by payment method, for settlement."""
    return revenue.compute_payment_mix(sales_in(spark, folder))


def supplier_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, cost and margin for each supplier."""
    return margins.compute_supplier_margins(enriched_sales_in(spark, folder))


def discount_margin_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return discount totals, margin and below-cost sale counts by category and discount level."""
    return margins.compute_discount_impact(enriched_sales_in(spark, folder))


def customer_rfm(
    spark: SparkSession, folder: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(sales_in(spark, folder), period)


def cohort_retention(
    spark: SparkSession, folder: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(sales_in(spark, folder), period)


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of products that are bought together, with confidence and lift."""
    return baskets.run_basket_analysis(sales_in(spark, folder), baskets.product_pairs)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all frequent product itemsets, as candidates for bundles."""
    return baskets.run_basket_analysis(sales_in(spark, folder), baskets.product_sets)


def product_affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group products that are linked, directly or transitively, by co-purchases."""
    return baskets.run_basket_analysis(sales_in(spark, folder), baskets.affinity_groups)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers by region and month, with rollups, from stored daily sketches."""
    sketch_table = Lakehouse.scratch(spark).table(
        "gold_daily_customers", None, "event_date"
    )
    sketch_table.overwrite(
        estimates.build_daily_customer_sketches(sales_in(spark, folder))
    )
    return estimates.estimate_distinct_customers(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amount by category and month."""
    return estimates.estimate_amount_quantiles(sales_in(spark, folder))


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter products that account for a large share of each region's sales."""
    return estimates.find_heavy_hitter_products(sales_in(spark, folder))


def approx_category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    return estimates.estimate_category_overlap(sales_in(spark, folder))
