from datetime import date

import numpy as np
import pytest

from tests.support import get_extract_path, make_sales, fetch_sql_rows, values
from tillhouse.models.churn import predict_churn
from tillhouse.models.queries import LAST_TWO_MONTHS, customer_churn_scores


def test_every_existing_customer_gets_a_churn_probability_and_label(spark, any_extract):
    result = values(customer_churn_scores(spark, any_extract))

    assert all(0 <= score <= 1 for _, score, _ in result)
    assert [(customer, churned) for customer, _, churned in result] == fetch_sql_rows(
        any_extract,
        "SELECT customer_id, max(day) < DATE '2024-06-01' FROM period_sales"
        " GROUP BY ALL HAVING min(day) < DATE '2024-06-01'",
    )


def test_scores_have_no_leakage_from_the_prediction_period(spark):
    def compute_scores(visits):
        sales = [
            {"customer_id": customer, "event_date": f"2024-0{month}-15"}
            for customer, month in visits
        ]
        result_df = predict_churn(
            make_sales(spark, sales), date(2024, 1, 1), LAST_TWO_MONTHS
        )
        return dict(values(result_df, "customer_id", "churn_score"))

    history = [("ONCE", 1), *(("LOYAL", month) for month in range(1, 6))]
    baseline = compute_scores(history)

    assert baseline["ONCE"] > baseline["LOYAL"]
    assert compute_scores([*history, ("ONCE", 6), ("NEW", 7)]) == pytest.approx(
        baseline
    )


def test_held_out_scores_meet_auc_threshold_and_are_calibrated(spark):
    result = customer_churn_scores(spark, get_extract_path("sf0.1")).toArrow()
    scores = np.array(result["churn_score"])
    churned = np.array(result["churned"])

    retained_scores = np.sort(scores[~churned])
    churner_ranks = [
        np.searchsorted(retained_scores, scores[churned], side)
        for side in ("left", "right")
    ]

    assert np.mean(churner_ranks) / len(retained_scores) >= 0.75
    assert scores.mean() == pytest.approx(churned.mean(), abs=0.1)
