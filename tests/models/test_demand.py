import math
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import get_extract_path, make_sales, fetch_sql_rows, values
from tillhouse.functions.rules import REGIONS
from tillhouse.models.demand import (
    fit_discount_response,
    forecast_revenue,
    estimate_daily_demand,
)
from tillhouse.models.queries import (
    BEFORE_LAST_MONTH,
    LAST_MONTH,
    region_revenue_forecast,
)
from tillhouse.periods import Period

MARCH = Period(date(2024, 3, 4), date(2024, 3, 31))
APRIL = Period(date(2024, 4, 1), date(2024, 4, 7))


def test_demand_size_and_interval_are_smoothed_separately(spark):
    demands = [
        ("2024-03-05", 4),
        ("2024-03-05", 6),
        ("2024-03-17", 20),
        ("2024-03-18", 0),
    ]
    sales = make_sales(
        spark, [{"event_date": day, "quantity": units} for day, units in demands]
    )

    ((_, *result),) = values(estimate_daily_demand(sales, MARCH))

    assert result == pytest.approx([2, 11, 3, 11 / 3])


def test_discount_response_recovers_log_linear_slope(spark):
    sales = [{"discount_pct": 10 * step, "quantity": 2**step} for step in range(3)] * 10
    inelastic = [{**sale, "category": "Salt", "quantity": 1} for sale in sales]
    undiscounted = [{**sale, "category": "Stamps", "discount_pct": 0} for sale in sales]

    kitchen, salt = values(
        fit_discount_response(make_sales(spark, sales + inelastic + undiscounted))
    )

    assert kitchen[1:] == pytest.approx((30, math.log(2) / 10, 0, 1))
    assert salt == ("Salt", 30, 0, 0, None)


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    days = [MARCH.first + timedelta(n) for n in range(28)]
    history = [
        {"event_date": str(day), "total_amount": 10.0 + day.weekday()} for day in days
    ]
    sales = make_sales(
        spark, [*history, {"event_date": "2024-04-02", "total_amount": 1e6}]
    )

    result = values(forecast_revenue(sales, MARCH, APRIL))

    assert len(result) == 7 * len(REGIONS)
    for region, day, forecast, _ in result:
        assert forecast == pytest.approx(10 + day.weekday() if region == "North" else 0)


def query_daily_revenue(extract_path):
    query = (
        "SELECT region, event_date, sum(total_amount) FROM period_sales GROUP BY ALL"
    )
    return {
        (region, day): revenue
        for region, day, revenue in fetch_sql_rows(extract_path, query)
    }


def test_every_region_and_day_gets_a_forecast(spark, any_extract):
    revenue = query_daily_revenue(any_extract)

    result = values(region_revenue_forecast(spark, any_extract))

    assert len({row[:2] for row in result}) == len(result) == 31 * len(REGIONS)
    for region, day, forecast, actual in result:
        assert 0 <= forecast < math.inf
        assert actual == pytest.approx(revenue.get((region, day), 0))


def test_forecast_beats_mean_baseline_on_a_held_out_month(spark):
    extract_path = get_extract_path("sf0.1")
    mean_revenue = Counter()
    for (region, day), revenue in query_daily_revenue(extract_path).items():
        if day in BEFORE_LAST_MONTH:
            mean_revenue[region] += (
                revenue / (LAST_MONTH.first - BEFORE_LAST_MONTH.first).days
            )

    result = values(region_revenue_forecast(spark, extract_path))

    error = sum(abs(forecast - actual) for *_, forecast, actual in result)
    assert error <= 0.7 * sum(
        abs(mean_revenue[region] - actual) for region, *_, actual in result
    )
