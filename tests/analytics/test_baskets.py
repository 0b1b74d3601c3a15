import pytest

from tests.support import make_sales, values
from tillhouse.analytics.baskets import affinity_groups, build_baskets, product_pairs


@pytest.fixture(scope="module")
def baskets(spark):
    """Baskets linking A to B and B to C, plus a best seller Z bought with A as often as B is."""
    contents = ["ABB", "BC", "AZ"] * 3 + ["Z"] * 31
    sales = [
        {"customer_id": f"C{n}", "product_id": p}
        for n, basket in enumerate(contents)
        for p in basket
    ]
    return build_baskets(
        make_sales(spark, [*sales, {"product_id": "A", "store_id": None}])
    )


def test_confidence_and_lift_count_baskets_not_sales(baskets):
    assert values(product_pairs(baskets).where("product_a = 'B'")) == [
        ("B", "C", 3, 0.5, 1.0, pytest.approx(0.5 * 40 / 3))
    ]


def test_best_seller_stays_in_separate_affinity_group(baskets):
    assert values(affinity_groups(baskets)) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("Z", "Z", 1),
    ]
