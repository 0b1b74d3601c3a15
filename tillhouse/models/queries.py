"""Entry points that train and apply the models on an extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import demand
from tillhouse.models.churn import predict_churn
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.segments import segment_customers
from tillhouse.models.suspicious_sales import (
    compute_review_yield,
    compute_anomaly_scores,
)
from tillhouse.periods import TRADING_PERIOD, Period
from tillhouse.plans.from_extract import enriched_sales_in, sales_in
from tillhouse.sources.extract import Extract

LAST_MONTH = Period(date(2024, 7, 1), TRADING_PERIOD.last)
LAST_TWO_MONTHS = Period(date(2024, 6, 1), TRADING_PERIOD.last)
BEFORE_LAST_MONTH = Period(TRADING_PERIOD.first, LAST_MONTH.day_before)


def product_demand_smoothing(
    spark: SparkSession, folder: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Estimate each product's daily demand for replenishment."""
    return demand.estimate_daily_demand(sales_in(spark, folder), period)


def region_revenue_forecast(
    spark: SparkSession,
    folder: str,
    training_period: Period = BEFORE_LAST_MONTH,
    horizon: Period = LAST_MONTH,
) -> DataFrame:
    """Forecast each region's daily revenue a month ahead, alongside actuals."""
    return demand.forecast_revenue(sales_in(spark, folder), training_period, horizon)


def discount_response_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of discounts on units per sale for each category."""
    return demand.fit_discount_response(sales_in(spark, folder))


def customer_segments(
    spark: SparkSession, folder: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segment_customers(sales_in(spark, folder), period)


def customer_churn_scores(
    spark: SparkSession,
    folder: str,
    history_start: date = TRADING_PERIOD.first,
    horizon: Period = LAST_TWO_MONTHS,
) -> DataFrame:
    """Predict each customer's two-month churn probability, alongside the actual outcome."""
    return predict_churn(sales_in(spark, folder), history_start, horizon)


def product_recommendations(
    spark: SparkSession, folder: str, training_period: Period = BEFORE_LAST_MONTH
) -> DataFrame:
    """Recommend five products that each customer has not yet purchased."""
    return recommend_products(sales_in(spark, folder).where(training_period.covers()))


def suspicious_sale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sales by anomalies in quantity, price, discount, payment, margin and arithmetic."""
    return compute_anomaly_scores(enriched_sales_in(spark, folder))


def suspicion_review_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reviewed sales confirmed as fraud in each 5% band of the anomaly ranking."""
    reviews = Extract(spark, folder).sale_reviews()
    return compute_review_yield(suspicious_sale_scores(spark, folder), reviews)
