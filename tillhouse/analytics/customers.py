"""Customer analytics: RFM (recency, frequency, monetary) scores and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_diff,
    floor,
    least,
    lit,
    months_between,
    size,
)

from tillhouse.functions.dates import sales_month
from tillhouse.operators.ranking import with_running_totals
from tillhouse.periods import Period
from tillhouse.session import materialize

SCORE_LEVELS = 5


def compute_customer_activity(sales: DataFrame, period: Period) -> DataFrame:
    """Compute each customer's recency in days, distinct purchase days and spend in a period."""
    return (
        sales.where(period.covers())
        .groupBy("customer_id")
        .agg(
            date_diff(lit(period.day_after), F.max("event_date")).alias("recency_days"),
            # The period bounds the set size, and a distinct count would need a second shuffle.
            size(collect_set("event_date")).alias("frequency"),
            F.sum("total_amount").alias("spend"),
        )
    )


def compute_rfm_scores(sales: DataFrame, period: Period) -> DataFrame:
    """Score each customer by exact quintile, from 1 to 5, on recency, frequency and spend.

    Ties get the same score. Scoring only needs the four quintile boundaries of each measure,
    which avoids a global sort of the customers.
    """
    activity = compute_customer_activity(sales, period)
    customers = materialize(activity.withColumn("spend", F.round("spend", 2)))
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "spend_score": col("spend"),
    }
    boundaries = _compute_quantile_boundaries(customers, measures)
    return customers.withColumns(
        {
            name: sum(
                ((measure > boundary).cast("int") for boundary in boundaries[name]),
                lit(1),
            )
            for name, measure in measures.items()
        }
    )


def _compute_quantile_boundaries(
    df: DataFrame, measures: dict[str, Column]
) -> dict[str, list[float]]:
    """Return each measure's smallest values whose cumulative frequency reaches 20%, 40%, etc."""
    histogram = (
        df.select(
            *(value.cast("double").alias(name) for name, value in measures.items())
        )
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_running_totals(histogram, ["measure", "value"], count=col("count"))
    # The running total spans all measures in sequence, and each measure counts every row once.
    row_count = (col("overall_count") / len(measures)).cast("bigint")
    rows_below = (col("running_count") - col("count")) % row_count

    def quantile_index(count: Column) -> Column:
        return least(floor(SCORE_LEVELS * count / row_count), lit(SCORE_LEVELS - 1))

    crossings = quantile_index(rows_below + col("count")) - quantile_index(rows_below)
    boundaries = {name: [] for name in measures}
    for measure, value, num_crossings in (
        ranked.where(crossings > 0).select("measure", "value", crossings).collect()
    ):
        boundaries[measure] += [value] * num_crossings
    return boundaries


def compute_cohort_retention(sales: DataFrame, period: Period) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month within the period."""
    first_month = F.min("sales_month").over(Window.partitionBy("customer_id"))
    months_since = months_between("sales_month", "cohort_month").cast("int")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        sales.where(period.covers())
        .groupBy("customer_id", sales_month())
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )
