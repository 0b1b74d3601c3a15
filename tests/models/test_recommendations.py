import itertools
import random
from collections import Counter, defaultdict

import pytest

from tests.support import get_extract_path, make_sales, fetch_sql_rows, values
from tillhouse.models.queries import product_recommendations
from tillhouse.models.recommendations import recommend_products


def query_purchases(extract_path, predicate):
    purchases = defaultdict(set)
    query = f"SELECT customer_id, product_id FROM period_sales WHERE {predicate}"
    for customer, product in fetch_sql_rows(
        extract_path, f"{query} AND product_id IS NOT NULL"
    ):
        purchases[customer].add(product)
    return purchases


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    catalogue = {
        f"P{number:02}": rng.choice(["Toys", "Garden", None]) for number in range(40)
    }
    purchases = {
        f"C{n:02}": set(rng.sample(sorted(catalogue), rng.randint(1, 9)))
        for n in range(30)
    }
    purchases |= {"NEARLY_ALL": set(catalogue) - {"P07", "P08"}, "ALL": set(catalogue)}
    sales = [
        {"customer_id": customer, "product_id": product, "category": catalogue[product]}
        for customer in purchases
        for product in purchases[customer]
    ]
    buyer_counts, category_counts = (
        Counter(sale[key] for sale in sales) for key in ("product_id", "category")
    )

    def compute_score(customer, product):
        category = catalogue[product]
        n_purchased = sum(catalogue[other] == category for other in purchases[customer])
        affinity = (n_purchased + 5 * category_counts[category] / len(sales)) / (
            len(purchases[customer]) + 5
        )
        return affinity * buyer_counts[product] / category_counts[category]

    result = values(recommend_products(make_sales(spark, sales + sales[::3])))

    for customer in purchases:
        expected_scores = sorted(
            (
                compute_score(customer, p)
                for p in catalogue.keys() - purchases[customer]
            ),
            reverse=True,
        )
        assert [row[3] for row in result if row[0] == customer] == pytest.approx(
            expected_scores[:5]
        )
    assert all(
        score == pytest.approx(compute_score(customer, product))
        for customer, _, product, score in result
    )


def test_every_customer_gets_five_unpurchased_products_when_available(
    spark, any_extract
):
    purchases = query_purchases(any_extract, "day < DATE '2024-07-01'")
    sold_products = set().union(*purchases.values())

    result = values(product_recommendations(spark, any_extract))

    assert [row[:2] for row in result] == [
        (customer, rank + 1)
        for customer in sorted(purchases)
        for rank in range(min(5, len(sold_products - purchases[customer])))
    ]
    assert all(
        product in sold_products - purchases[customer]
        for customer, _, product, _ in result
    )


def test_recommendations_beat_popularity_baseline_on_a_held_out_month(spark):
    extract_path = get_extract_path("sf0.1")
    train, held_out = (
        query_purchases(extract_path, f"day {op} DATE '2024-07-01'")
        for op in ("<", ">=")
    )
    buyer_counts = Counter(itertools.chain.from_iterable(train.values()))
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def count_baseline_hits(customer):
        candidates = (
            product for product in best_sellers if product not in train[customer]
        )
        return len(held_out[customer].intersection(itertools.islice(candidates, 5)))

    result = values(
        product_recommendations(spark, extract_path), "customer_id", "product_id"
    )

    assert sum(product in held_out[customer] for customer, product in result) > sum(
        map(count_baseline_hits, train)
    )
