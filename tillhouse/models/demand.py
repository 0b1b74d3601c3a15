"""Models for product demand, regional revenue and discount response."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_diff,
    explode,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
)

from tillhouse.analytics.revenue import compute_daily_region_revenue
from tillhouse.functions.numbers import finite_or_null
from tillhouse.functions.rules import DISCOUNT_RANGE, REGIONS
from tillhouse.periods import Period


def estimate_daily_demand(
    sales: DataFrame, period: Period, alpha: float = 0.1
) -> DataFrame:
    """Estimate daily demand per product using Croston's method for intermittent demand.

    Demand size and the interval between demand days are smoothed separately. Sales are aggregated
    by day first, so even a best seller's series is bounded by the length of the period.
    """

    def update_state(state: Column, demand: Column) -> Column:
        def smooth(field: str, observed: Column) -> Column:
            return coalesce(
                (1 - alpha) * state[field] + alpha * observed, observed
            ).alias(field)

        interval = date_diff(demand["day"], state["day"])
        return struct(
            demand["day"].alias("day"),
            smooth("size", demand["units"]),
            smooth("gap", interval),
        )

    null_double = lit(None).cast("double")
    initial_state = struct(
        lit(period.day_before).alias("day"),
        null_double.alias("size"),
        null_double.alias("gap"),
    )
    series = sort_array(collect_list(struct("day", "units")))
    return (
        sales.where(
            period.covers() & (col("quantity") > 0) & col("product_id").isNotNull()
        )
        .groupBy("product_id", col("event_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            count("*").cast("int").alias("demand_days"),
            aggregate(series, initial_state, update_state).alias("final"),
        )
        .select(
            "product_id",
            "demand_days",
            col("final.size").alias("demand_size"),
            col("final.gap").alias("demand_interval"),
            (col("final.size") / col("final.gap")).alias("daily_demand"),
        )
    )


def forecast_revenue(
    sales: DataFrame, training_period: Period, horizon: Period, trend_weeks: int = 13
) -> DataFrame:
    """Return forecast and actual revenue for each region and day in ``horizon``.

    The forecast is the product of the recent chain-wide linear trend, a weekday factor and the
    region's share. Trend and weekday factors are fitted across all regions because a single
    region's series is too noisy. Sales are aggregated to one row per region and day in one pass.
    """
    # Add a zero-revenue sale per region so that regions without sales still get calendar rows.
    placeholder_sales = sales.sparkSession.range(1).select(
        explode(lit(list(REGIONS))).alias("region"),
        lit(training_period.first),
        lit(0.0),
    )
    regional_sales = sales.where(col("region").isin(*REGIONS))
    daily_revenue = compute_daily_region_revenue(
        regional_sales.select("region", "event_date", "total_amount").union(
            placeholder_sales
        ),
        Period(training_period.first, horizon.last),
    )

    global_window = Window.partitionBy(lit(0))
    observed = when(training_period.covers(), col("revenue"))

    def compute_factor(group: Column) -> Column:
        return try_divide(
            avg(observed).over(Window.partitionBy(group)),
            avg(observed).over(global_window),
        )

    daily_revenue = daily_revenue.withColumns(
        {
            "weekday_factor": compute_factor(weekday("event_date")),
            "region_factor": compute_factor(col("region")),
        }
    )
    is_recent = col("event_date") > training_period.last - timedelta(weeks=trend_weeks)
    level = when(is_recent, try_divide(observed, "weekday_factor"))
    time = date_diff("event_date", lit(training_period.last))
    trend = (
        regr_intercept(level, time).over(global_window)
        + regr_slope(level, time).over(global_window) * time
    )
    baseline = coalesce(trend, avg(level).over(global_window))
    forecast = finite_or_null(baseline * col("weekday_factor") * col("region_factor"))
    return daily_revenue.select(
        "region",
        "event_date",
        greatest(forecast, lit(0.0)).alias("forecast_revenue"),
        col("revenue").alias("actual_revenue"),
    ).where(horizon.covers())


def fit_discount_response(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount percentage for each category."""
    y, x = log("quantity"), col("discount_pct")

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    return (
        sales.where((col("quantity") > 0) & x.between(*DISCOUNT_RANGE))
        .groupBy("category")
        .agg(
            count("*").alias("observations"),
            when(has_variance("discount_pct"), regr_slope(y, x)).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            when(has_variance("quantity"), regr_r2(y, x)).alias("r_squared"),
        )
        .where((col("observations") >= min_sales) & col("slope").isNotNull())
    )
