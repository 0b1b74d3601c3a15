"""The suspicious sales in these tests are synthetic."""

import math
import random

from tests.support import (
    make_df,
    march_timestamp,
    make_products,
    make_sales,
    fetch_sql_rows,
    values,
)
from tillhouse.models.queries import suspicious_sale_scores
from tillhouse.models.suspicious_sales import (
    compute_review_yield,
    compute_anomaly_scores,
)
from tillhouse.plans.silver import enrich
from tillhouse.schemas import SALE_REVIEWS_SCHEMA


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    anomalies = {
        "quantity": {"quantity": 400, "total_amount": 4000.0},
        "price": {"unit_price": 0.5},
        "discount": {"discount_pct": 95},
        "payment": {"store_id": "WEB", "payment_method": "Cash"},
        "margin": {"total_amount": 0.4},
    }
    rng = random.Random(4)
    payment_variants = [
        {},
        {"payment_method": None},
        {"store_id": "WEB", "payment_method": "Online Transfer"},
    ]
    normal_sales = [
        {
            "quantity": units,
            "total_amount": 10.0 * units,
            **rng.choice(payment_variants),
        }
        for units in rng.choices([1, 2, 3], k=400)
    ]
    sales = enrich(
        make_sales(spark, [*anomalies.values(), *normal_sales]),
        make_products(spark, {}),
    )

    top_ranked_df = compute_anomaly_scores(sales).where("suspicion_rank <= 5")

    assert values(top_ranked_df, "transaction_id", "main_reason") == [
        (f"T{number:06}", reason) for number, reason in enumerate(anomalies)
    ]


def test_every_sale_is_ranked_by_descending_score(spark, any_extract):
    result = values(
        suspicious_sale_scores(spark, any_extract),
        "transaction_id",
        "score",
        "suspicion_rank",
    )

    scores = sorted((score for _, score, _ in result), reverse=True)
    assert [row[:1] for row in result] == fetch_sql_rows(
        any_extract, "SELECT transaction_id FROM sales"
    )
    assert all(
        0 <= score < math.inf and rank == scores.index(score) + 1
        for _, score, rank in result
    )


def test_review_yield_per_band_uses_latest_conclusive_review_of_each_sale(spark):
    ranked = [("A", 9.0, 1), ("B", 7.0, 2), ("C", 2.0, 3), ("D", 1.0, 4)]
    scores = make_df(
        spark, "transaction_id string, score double, suspicion_rank long", ranked
    )
    verdicts = [("A", "honest"), ("A", "FRAUD"), ("A", "inconclusive"), ("B", "honest")]
    verdicts += [("C", "fraud"), ("D", None), (None, "fraud"), ("unknown", "fraud")]
    reviews = make_df(
        spark,
        SALE_REVIEWS_SCHEMA,
        [(n, march_timestamp(4), *v) for n, v in enumerate(verdicts)],
    )

    assert values(compute_review_yield(scores, reviews, bands=2)) == [
        (1, 2, 7.0, 2, 1, 0.5, 0.5),
        (2, 2, 1.0, 1, 1, 1.0, 1.0),
    ]
