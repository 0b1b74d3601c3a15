"""Compare each estimate with the exact result computed from all sales in plain Python."""

import itertools
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit, when

from tests.support import assert_close, fetch_sql_rows, values
from tillhouse.analytics import estimates, queries

MONTH_SQL = "date_trunc('month', event_date)::DATE"


def query_groups(folder, statement):
    groups = defaultdict(list)
    for *key, value in fetch_sql_rows(folder, statement):
        groups[tuple(key)].append(value)
    return groups


def test_distinct_customers_are_counted_once_at_every_grain(spark, any_extract):
    grains = [
        f"'region_month', {MONTH_SQL}, region",
        f"'month', {MONTH_SQL}, NULL",
        "'all', NULL, NULL",
    ]
    grain_queries = (
        f"SELECT {keys}, customer_id FROM sales WHERE day IS NOT NULL"
        for keys in grains
    )
    customers_by_group = query_groups(any_extract, " UNION ALL ".join(grain_queries))

    result = values(queries.approx_distinct_customers(spark, any_extract))

    assert len(result) == len(customers_by_group)
    for *key, transactions, customers in result:
        assert transactions == len(customers_by_group[tuple(key)])
        assert_close(customers, len(set(customers_by_group[tuple(key)])))


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, any_extract):
    groups = query_groups(
        any_extract, f"SELECT {MONTH_SQL}, category, total_amount FROM sales"
    )

    result = values(queries.approx_amount_quantiles(spark, any_extract))

    assert len(result) == len(groups)
    for month, category, count, *quantiles in result:
        amounts = sorted(groups[month, category])
        tolerance = 0.005 * count + 1
        assert count == len(amounts) and set(quantiles) <= set(amounts)
        for percentile, amount in zip(estimates.PERCENTILES, quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_and_exclude_rare_products(spark, any_extract):
    products_by_region = query_groups(
        any_extract, "SELECT region, product_id FROM sales WHERE product_id IS NOT NULL"
    )

    result = values(queries.approx_heavy_products(spark, any_extract))

    for region, product, estimate, total in result:
        count = products_by_region[(region,)].count(product)
        assert total == len(products_by_region[(region,)])
        assert count >= 0.005 * total >= abs(estimate - count)
    for (region,), products in products_by_region.items():
        heavy_hitters = {
            product
            for product, n in Counter(products).items()
            if n >= 0.01 * len(products)
        }
        assert heavy_hitters <= {row[1] for row in result if row[0] == region}


def test_overlap_is_estimated_for_every_category_pair(spark, any_extract):
    customers_by_category = query_groups(
        any_extract,
        "SELECT category, customer_id FROM sales WHERE category IS NOT NULL",
    )

    result = values(queries.approx_category_overlap(spark, any_extract))

    assert [row[:2] for row in result] == [
        a + b for a, b in itertools.combinations(sorted(customers_by_category), 2)
    ]
    for category_a, category_b, union_size, intersection_size in result:
        a, b = set(customers_by_category[(category_a,)]), set(
            customers_by_category[(category_b,)]
        )
        assert_close(union_size, len(a | b))
        assert abs(intersection_size - len(a & b)) <= max(2, 0.05 * len(a | b))


def test_estimates_stay_accurate_when_sketches_are_saturated(spark):
    row_id = col("id")
    product = when(row_id % 3 == 0, "HOT").when(row_id % 90 == 1, "WARM")
    sales = spark.range(360_000).select(
        lit("2024-03-04").cast("date").alias("event_date"),
        lit("North").alias("region"),
        when(row_id < 180_000, "Toys").otherwise("Garden").alias("category"),
        (row_id % 300_000).cast("string").alias("customer_id"),
        product.otherwise(row_id.cast("string")).alias("product_id"),
    )

    customers = estimates.estimate_distinct_customers(
        estimates.build_daily_customer_sketches(sales)
    ).first()
    overlap = estimates.estimate_category_overlap(sales).first()
    heavy_hitters = dict(
        values(
            estimates.find_heavy_hitter_products(sales), "product_id", "estimated_sales"
        )
    )

    assert_close(customers.customers, 300_000)
    assert_close(overlap.either_customers, 300_000)
    assert_close(overlap.shared_customers, 60_000)
    assert heavy_hitters.keys() == {"HOT", "WARM"}
    assert abs(heavy_hitters["WARM"] - 4000) <= 0.005 * 360_000
