from datetime import date

import pytest

from tests.support import make_sales, values
from tillhouse.analytics.customers import compute_cohort_retention, compute_rfm_scores
from tillhouse.periods import TRADING_PERIOD


@pytest.mark.parametrize(
    "spends", [[5], [1, 2], [1, 1, 1, 1, 9], [*range(1, 12), 4, 4, 4, 11]]
)
def test_rfm_score_counts_strictly_lower_ranked_customers(spark, spends):
    sales = make_sales(
        spark,
        [
            {"customer_id": f"C{n}", "total_amount": float(s)}
            for n, s in enumerate(spends)
        ],
    )

    assert values(
        compute_rfm_scores(sales, TRADING_PERIOD),
        "spend",
        "spend_score",
        "recency_score",
    ) == [
        (spend, 1 + 5 * sum(other < spend for other in spends) // len(spends), 1)
        for spend in sorted(spends)
    ]


def test_cohort_retention_spans_year_boundary(spark):
    visits = [
        ("A", "2023-12-31"),
        ("B", "2023-12-01"),
        ("A", "2024-02-01"),
        ("A", "2000-01-01"),
    ]
    sales = make_sales(
        spark,
        [{"customer_id": customer, "event_date": day} for customer, day in visits],
    )

    assert values(compute_cohort_retention(sales, TRADING_PERIOD)) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 40.0),
        (date(2023, 12, 1), 2, 2, 1, 0.5, 20.0),
    ]
