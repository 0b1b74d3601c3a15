import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support import make_df, values
from tillhouse.operators import itemsets
from tillhouse.operators.itemsets import BasketLimits, find_frequent_itemsets, gather


@pytest.mark.parametrize(
    ("sizes", "max_size"),
    [
        (BasketLimits(), None),
        (BasketLimits(block=3), 3),
        (BasketLimits(block=3, huge=3), 3),
        (BasketLimits(block=2, huge=6), 2),
    ],
    ids=["small", "large", "huge", "mixed"],
)
def test_itemsets_match_brute_force_counts(spark, sizes, max_size):
    rng = random.Random(5)
    baskets = [rng.sample("abcdefghij", rng.choice([1, 2, 3, 5])) for _ in range(40)]
    baskets += [list("abcdefghij"), ["", "a", "rare"]]
    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    grouped_baskets = gather(
        make_df(spark, "basket int, item string", items + items[::4]), sizes
    )
    itemsets_df = find_frequent_itemsets(grouped_baskets, 3, max_size)

    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, (max_size or len(basket)) + 1)
        for subset in itertools.combinations(sorted(basket), size)
    )
    assert values(itemsets_df) == sorted(
        (list(subset), n) for subset, n in counts.items() if n >= 3
    )
    assert grouped_baskets.count() == len(baskets)
    assert dict(values(grouped_baskets.item_counts())) == Counter(
        item for _, item in items
    )


def test_counts_full_catalogue_basket_without_generating_all_pairs(spark):
    catalogue_df = spark.range(60_000).select(col("id").alias("item"))
    full_basket_df = catalogue_df.select(lit(-1).alias("basket"), "item")
    pair_baskets_df = catalogue_df.select(
        floor(col("item") / 2).alias("basket"), "item"
    )

    itemsets_df = find_frequent_itemsets(
        gather(full_basket_df.union(pair_baskets_df)), min_baskets=2, max_size=2
    )

    assert values(itemsets_df) == [
        ([item, item + 1], 2) for item in range(0, 60_000, 2)
    ]


def test_prunes_infrequent_items_before_pairing(spark, monkeypatch):
    pair_counts = []
    original_pairs_across = itemsets._pairs_across

    def spy_pairs_across(*args):
        pair_counts.append(original_pairs_across(*args).count())
        return original_pairs_across(*args)

    monkeypatch.setattr(itemsets, "_pairs_across", spy_pairs_across)
    rare_df = spark.range(3000).select(
        (col("id") % 3).alias("basket"), col("id").alias("item")
    )
    common_df = make_df(spark, rare_df.schema, itertools.product(range(3), [-2, -1]))

    assert values(
        find_frequent_itemsets(gather(rare_df.union(common_df)), min_baskets=2)
    ) == [([-2, -1], 3)]
    assert pair_counts == [3]


def test_excludes_itemsets_above_max_support_ratio(spark):
    items = [(n, "best") for n in range(5)] + [
        (n, item) for n in (0, 1) for item in "ab"
    ]
    baskets = gather(
        make_df(spark, "basket int, item string", items), BasketLimits(block=2, huge=2)
    )

    assert values(find_frequent_itemsets(baskets, 2, max_ratio=2)) == [(["a", "b"], 2)]
