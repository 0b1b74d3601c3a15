"""Market basket analysis. A basket is one customer's purchases in one store on one day."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, greatest, size, struct

from tillhouse.functions.rules import all_not_null
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import Baskets, find_frequent_itemsets, gather
from tillhouse.operators.joins import lookup_join
from tillhouse.session import MaterializedSteps, materialize

BASKET_KEY = ("event_date", "customer_id", "store_id")


def build_baskets(
    sales: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> Baskets:
    """Group sales into baskets, with product IDs as the items."""
    valid_sales = sales.where(all_not_null([*BASKET_KEY, "product_id"]))
    basket_items = valid_sales.select(struct(*BASKET_KEY), "product_id").toDF(
        "basket", "item"
    )
    return gather(basket_items, store=materialize_fn)


def run_basket_analysis(
    sales: DataFrame, analysis: Callable[[Baskets], DataFrame]
) -> DataFrame:
    """Build baskets, materialize the result of ``analysis``, then clean up the basket data."""
    with MaterializedSteps() as steps:
        return materialize(analysis(build_baskets(sales, steps.store)))


def product_pairs(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_baskets`` baskets, with lift and both confidences."""
    pair_count = col("baskets")
    confidence_ab = pair_count / col("baskets_a")
    return _count_cooccurrences(baskets, min_baskets).select(
        "product_a",
        "product_b",
        pair_count,
        confidence_ab.alias("confidence_ab"),
        (pair_count / col("baskets_b")).alias("confidence_ba"),
        (confidence_ab * baskets.count() / col("baskets_b")).alias("lift"),
    )


def product_sets(baskets: Baskets, min_baskets: int = 10) -> DataFrame:
    """Return the frequent itemsets, of any size, that occur in at least ``min_baskets`` baskets."""
    return find_frequent_itemsets(baskets, min_baskets).select(
        array_join("items", "|").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / baskets.count()).alias("support"),
    )


def affinity_groups(
    baskets: Baskets, min_baskets: int = 3, max_ratio: int = 10
) -> DataFrame:
    """Return the connected components of the co-purchase graph, including isolated products.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets, with a
    confidence of at least ``1 / max_ratio`` in both directions. The confidence threshold keeps a
    best seller from connecting everything, and prunes pairs with very different item frequencies
    before they are counted.
    """
    meets_confidence = col("baskets") * max_ratio >= greatest("baskets_a", "baskets_b")
    edges = _count_cooccurrences(baskets, min_baskets, max_ratio=max_ratio).where(
        meets_confidence
    )
    components = connected_components(
        baskets.item_counts().select(col("item").alias("node")),
        edges.select(col("product_a").alias("a"), col("product_b").alias("b")),
    )
    return components.select("node", "component", "size").toDF(
        "product_id", "group_id", "group_size"
    )


def _count_cooccurrences(
    baskets: Baskets, min_baskets: int, max_ratio: int | None = None
) -> DataFrame:
    pairs = find_frequent_itemsets(
        baskets, min_baskets, max_size=2, max_ratio=max_ratio
    ).select(
        col("items")[0].alias("product_a"),
        col("items")[1].alias("product_b"),
        "baskets",
    )
    for side in "ab":
        join_key = f"product_{side}"
        pairs = lookup_join(
            pairs, baskets.item_counts().toDF(join_key, f"baskets_{side}"), [join_key]
        )
    return pairs
