import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    get_extract_path,
    make_sales,
    fetch_sql_rows,
    values,
)
from tillhouse.models.queries import customer_segments
from tillhouse.models.segments import segment_customers
from tillhouse.periods import TRADING_PERIOD


def test_every_customer_gets_a_segment(spark, any_extract):
    result = values(customer_segments(spark, any_extract))

    expected_rfm = fetch_sql_rows(
        any_extract,
        "SELECT customer_id, DATE '2024-08-01' - max(day), count(DISTINCT day), sum(total_amount)"
        " FROM period_sales GROUP BY ALL",
    )
    assert_same_rows([row[:-1] for row in result], expected_rfm)
    assert {segment for *_, segment in result} <= set(range(5))


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_segment_ids_are_ordered_by_spend(spark, kinds):
    sales = [
        {"customer_id": f"C{n}", "total_amount": 10.0 ** (n % kinds)} for n in range(20)
    ]

    result_df = segment_customers(make_sales(spark, sales), TRADING_PERIOD)

    assert set(values(result_df, "spend", "segment")) == {
        (10.0**tier, tier) for tier in range(kinds)
    }


@pytest.mark.parametrize("extract", ["sf0.001", "sf0.1"])
def test_segments_cluster_tightly_around_their_centroids(spark, extract):
    result = customer_segments(spark, get_extract_path(extract)).toArrow()
    features = np.stack(
        [result["recency_days"], np.log(result["frequency"]), np.log(result["spend"])],
        1,
    )
    features, segments = (features - features.mean(0)) / features.std(0), np.array(
        result["segment"]
    )

    centroids = np.stack(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)

    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()
