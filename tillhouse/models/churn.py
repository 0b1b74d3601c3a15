"""Churn prediction: the probability that a customer makes no purchase in the coming months."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    exists,
    exp,
    lit,
    log,
    log1p,
    size,
)

from tillhouse.periods import Period
from tillhouse.session import materialize


def predict_churn(sales: DataFrame, history_start: date, horizon: Period) -> DataFrame:
    """Return ``churn_score`` and ``churned`` for each customer who bought before ``horizon``.

    A logistic regression is trained on the equal-length period just before the horizon, whose
    outcomes are already known. Sales within the horizon are used only for the ``churned`` label.
    """
    visits = materialize(
        sales.where(Period(history_start, horizon.last).covers())
        .groupBy("customer_id")
        .agg(collect_set("event_date").alias("days"))
    )
    training_period = Period(
        horizon.first - (horizon.day_after - horizon.first), horizon.day_before
    )
    training_df = _build_labeled_examples(visits, training_period)
    scoring_df = _build_labeled_examples(visits, horizon)
    return scoring_df.select(
        "customer_id",
        _fit_score_expression(training_df).alias("churn_score"),
        "churned",
    )


def _fit_score_expression(training_df: DataFrame) -> Column:
    """Fit the model and return the churn probability as a standalone expression over ``habits``."""
    num_examples, num_churned = training_df.agg(count("*"), count_if("churned")).first()
    if num_churned in (0, num_examples):
        # Fitting requires both classes, so fall back to the smoothed base rate.
        return lit((num_churned + 1) / (num_examples + 2))
    labelled = training_df.select(
        array_to_vector("habits").alias("features"),
        col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(labelled)
    terms = (
        col("habits")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_labeled_examples(visits: DataFrame, period: Period) -> DataFrame:
    """Return each existing customer's features at the start of ``period`` and churn label."""
    history = visits.select(
        "customer_id",
        F.filter("days", lambda day: day < period.first).alias("past"),
        (~exists("days", lambda day: day.between(period.first, period.last))).alias(
            "churned"
        ),
    )
    frequency = size("past")
    recency = date_diff(lit(period.first), array_max("past"))
    active_span_days = date_diff(array_max("past"), array_min("past"))
    # Visits per day while active, smoothed by 30 days so a single visit doesn't give a high rate.
    visit_rate = frequency / (active_span_days + 30)
    features = array(
        log(frequency), log(recency), log(visit_rate), log1p(visit_rate * recency)
    )
    return history.where(frequency > 0).select(
        "customer_id", features.alias("habits"), "churned"
    )
