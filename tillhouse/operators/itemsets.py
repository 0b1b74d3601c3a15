"""Exact co-occurrence counts for items in baskets of any size.

Items below the minimum support are pruned before pairs are generated. Pair generation is still
quadratic in basket size, so a basket is only collected into a single row if it fits in one block.
Two optimisations handle larger baskets, and neither affects the counts:

* A large basket is split into blocks, and block pairs are distributed across tasks.
* A pair that occurs in ``n`` baskets occurs in at least one that is not among the ``n - 1`` largest
  of either item. Each item is therefore excluded from pair generation in that many huge baskets,
  which are only probed for candidate pairs found elsewhere (prefix filtering; Chaudhuri, Ganti and
  Kaushik, ICDE 2006).
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.operators.fan_out import explode_range, repartition_by_keys
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.latest import top_n_per_key
from tillhouse.session import MaterializedSteps, materialize

# Pairs are generated per basket and prefix, where the prefix is the itemset being extended.
_GROUP_KEYS = ("prefix", "basket")
_PAIR_KEYS = ("prefix", "item", "partner")


@dataclass(frozen=True)
class BasketLimits:
    """Size thresholds: items per ``block``, and the item count above which a basket is ``huge``."""

    block: int = 128
    huge: int = 1024


@dataclass(frozen=True)
class Baskets:
    """Materialized distinct (``basket``, ``item``) rows and the basket count for each item."""

    sizes: BasketLimits
    members: DataFrame
    counts: DataFrame

    def count(self) -> int:
        return self.members.select("basket").distinct().count()

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the ``count`` of baskets that contain it."""
        return self.counts


def gather(
    rows: DataFrame,
    sizes: BasketLimits = BasketLimits(),
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> Baskets:
    """Build baskets from (``basket``, ``item``) rows, dropping duplicates."""
    members = store(rows.distinct())
    return Baskets(sizes, members, store(members.groupBy("item").count()))


def find_frequent_itemsets(
    baskets: Baskets,
    min_baskets: int,
    max_size: int | None = None,
    max_ratio: int | None = None,
) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least ``min_baskets`` baskets.

    Each pass extends itemsets by one item, using only the baskets that contain them (Eclat; Zaki,
    TKDE 2000). The result has ``items``, sorted ascending, and the support count ``baskets``. A pair
    is skipped if one item occurs in more than ``max_ratio`` times as many baskets as the other.
    """
    frequent_items = broadcast_if_small(
        baskets.counts.where(col("count") >= min_baskets)
    )
    members = lookup_join(baskets.members, frequent_items, ["item"])
    is_within_ratio = lit(True)
    items = concat("prefix", array("item", "partner"))
    if max_ratio:
        members = members.withColumn("item", struct("item", "count"))
        items = items["item"]
        count_columns = "item.count", "partner.count"
        is_within_ratio = greatest(*count_columns) <= max_ratio * least(*count_columns)
    empty_prefix = array().cast(ArrayType(members.schema["item"].dataType))
    members = members.select(empty_prefix.alias("prefix"), "basket", "item")

    pass_results, may_have_large_baskets = [], True
    with MaterializedSteps() as steps:
        for size in itertools.count(2):
            generator = _PairGenerator(
                members, baskets.sizes, min_baskets, steps, may_have_large_baskets
            )
            pass_results.append(
                frequent_pairs := materialize(generator.frequent_pairs(is_within_ratio))
            )
            if (
                size == max_size
                or (
                    extendable := steps.store(_find_extendable_items(frequent_pairs))
                ).isEmpty()
            ):
                break
            # Groups only shrink between passes, so skip the size check once they are all small.
            may_have_large_baskets = generator.has_large_baskets
            members = lookup_join(
                members, broadcast_if_small(extendable), extendable.columns, "left_semi"
            )
            generator = _PairGenerator(
                members, baskets.sizes, min_baskets, steps, may_have_large_baskets
            )
            members = steps.store(
                _extend_prefixes(generator.occurrences(frequent_pairs))
            )
    return reduce(DataFrame.union, pass_results).select(items.alias("items"), "baskets")


class _PairGenerator:
    """Generates pairs with ``item`` < ``partner`` for each prefix and basket."""

    def __init__(
        self,
        members: DataFrame,
        sizes: BasketLimits,
        min_baskets: int,
        steps: MaterializedSteps,
        check_sizes: bool,
    ):
        self._min_baskets = min_baskets
        self._steps = steps
        self._held_back = None
        basket_sizes = members.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("size"))
        oversized = basket_sizes.where(col("size") > sizes.block)
        oversized = steps.store(oversized) if check_sizes else None
        self.has_large_baskets = check_sizes and not oversized.isEmpty()
        if not self.has_large_baskets:
            self._pairs = _generate_pairs_from_arrays(members)
            return

        oversized = broadcast_if_small(oversized)
        self._large = self._paired = steps.store(
            lookup_join(members, oversized, _GROUP_KEYS)
        )
        huge_baskets = self._large.where(col("size") > sizes.huge)
        if not huge_baskets.isEmpty():
            largest_first = [desc("size"), desc("basket")]
            largest = top_n_per_key(
                huge_baskets,
                ["prefix", "item"],
                largest_first,
                min_baskets - 1,
                "place",
            )
            self._held_back = steps.store(largest.select(*_GROUP_KEYS, "item"))
            self._paired = lookup_join(
                self._large, self._held_back, [*_GROUP_KEYS, "item"], "left_anti"
            )
        small = lookup_join(members, oversized, _GROUP_KEYS, "left_anti")
        self._pairs = _generate_pairs_from_arrays(small).union(
            _generate_pairs_by_block(self._paired, sizes.block)
        )

    def frequent_pairs(self, condition: Column) -> DataFrame:
        counts = (
            self._pairs.where(condition)
            .groupBy(*_PAIR_KEYS)
            .agg(F.count("*").alias("baskets"))
        )
        if self._held_back is not None:
            candidates = self._steps.store(counts)
            counts = candidates.union(
                self._probe(candidates).select(*_PAIR_KEYS, lit(1))
            )
            counts = counts.groupBy(*_PAIR_KEYS).agg(F.sum("baskets").alias("baskets"))
        return counts.where(col("baskets") >= self._min_baskets)

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return the baskets that contain each of the materialized ``pairs``."""
        matched = lookup_join(
            self._pairs, broadcast_if_small(pairs), _PAIR_KEYS, "left_semi"
        )
        return (
            matched
            if self._held_back is None
            else matched.unionByName(self._probe(pairs))
        )

    def _probe(self, pairs: DataFrame) -> DataFrame:
        by_item = _find_cooccurrences(
            pairs, self._held_back, "item", self._large, "partner"
        )
        return by_item.union(
            _find_cooccurrences(pairs, self._held_back, "partner", self._paired, "item")
        )


def _find_extendable_items(pairs: DataFrame) -> DataFrame:
    """Return items in at least two frequent pairs; only these can form a larger frequent itemset."""
    pair_items = pairs.select("prefix", explode(array("item", "partner")).alias("item"))
    return (
        pair_items.groupBy("prefix", "item")
        .count()
        .where(col("count") > 1)
        .drop("count")
    )


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    prefix = array_append("prefix", col("item")).alias("prefix")
    return occurrences.select(prefix, "basket", col("partner").alias("item"))


def _generate_pairs_from_arrays(members: DataFrame) -> DataFrame:
    arrays = members.groupBy(*_GROUP_KEYS).agg(collect_list("item").alias("items"))
    return _pairs_across(arrays.where(F.size("items") > 1), "items", "items")


def _find_cooccurrences(
    pairs: DataFrame,
    excluded: DataFrame,
    excluded_column: str,
    members: DataFrame,
    member_column: str,
) -> DataFrame:
    """Return baskets where one item of a pair is in ``excluded`` and the other is in ``members``."""
    excluded_items = excluded.withColumnRenamed("item", excluded_column)
    candidates = lookup_join(
        pairs.select(*_PAIR_KEYS), excluded_items, ["prefix", excluded_column]
    )
    member_items = members.withColumnRenamed("item", member_column)
    return lookup_join(
        candidates, member_items, [*_GROUP_KEYS, member_column], "left_semi"
    )


def _generate_pairs_by_block(members: DataFrame, block_size: int) -> DataFrame:
    block_counts = members.groupBy(*_GROUP_KEYS).agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        lookup_join(members, block_counts, _GROUP_KEYS)
        .groupBy(
            *_GROUP_KEYS,
            "blocks",
            (pmod(xxhash64("item"), "blocks") + 1).alias("block"),
        )
        .agg(collect_list("item").alias("items"))
    )
    partner_blocks = blocks.select(*_GROUP_KEYS, "block", "items").toDF(
        *_GROUP_KEYS, "other", "partners"
    )
    block_pairs = lookup_join(
        explode_range(blocks, "other", col("blocks")),
        partner_blocks,
        [*_GROUP_KEYS, "other"],
    )
    return _pairs_across(
        repartition_by_keys(block_pairs, *_GROUP_KEYS, "block", "other"),
        "items",
        "partners",
    )


def _pairs_across(rows: DataFrame, items: str, partners: str) -> DataFrame:
    return (
        rows.select(*_GROUP_KEYS, explode(items).alias("item"), partners)
        .select(*_GROUP_KEYS, "item", explode(partners).alias("partner"))
        .where(col("item") < col("partner"))
    )
