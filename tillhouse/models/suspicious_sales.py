"""Anomaly scores that help loss prevention prioritise sales for review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    lit,
    log2,
    lower,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.numbers import finite_or_null, is_finite
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ranking import with_running_totals
from tillhouse.quality.sales import AMOUNT_TOLERANCE
from tillhouse.session import MaterializedSteps, materialize

PEER_GROUP_COLUMNS = {
    "quantity": "category",
    "price": "category",
    "discount": "category",
    "payment": "store_id",
    "margin": "category",
    "arithmetic": "category",
}
"""Peer group column per feature. Payment is grouped by store so web shop transfers look normal."""

MIN_PRICE_OBSERVATIONS = 2

_OUTPUT_COLUMNS = (
    "transaction_id",
    "event_date",
    "store_id",
    "product_id",
    "total_amount",
)
_FEATURE_COLUMNS = (
    "category",
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "payment_method",
    "cost_price",
)


def compute_anomaly_scores(enriched_sales: DataFrame) -> DataFrame:
    """Return each sale with its surprisal per feature, their sum as ``score``, and its rank.

    One histogram is built per feature and peer group (Goldstein and Dengel, KI 2012). Surprisal
    is measured in bits relative to the peer group's most common bin: 10 means about a thousand
    times rarer. Missing values score zero, and tied scores share a rank.
    """
    with MaterializedSteps() as steps:
        sales = steps.store(enriched_sales.select(*_OUTPUT_COLUMNS, *_FEATURE_COLUMNS))
        # Product, bin and score can be heavily skewed join keys, so broadcast where possible.
        prices = broadcast_if_small(steps.store(_get_modal_prices(sales)))
        binned = lookup_join(sales, prices, ["product_id"], "left").withColumns(
            _build_bin_columns()
        )
        scored = materialize(
            _score_binned_sales(
                binned, broadcast_if_small(steps.store(_compute_bin_surprisal(binned)))
            )
        )
    return lookup_join(scored, broadcast_if_small(_ranks(scored)), ["score"])


def compute_review_yield(
    scores: DataFrame, reviews: DataFrame, bands: int = 20
) -> DataFrame:
    """Aggregate review outcomes into ``bands`` equal rank bands, with band 1 the most suspicious.

    Each sale uses its latest review with a ``fraud`` or ``honest`` verdict (case-insensitive).
    The cumulative share of frauds indicates how far down the ranking to review.
    """
    verdict = lower("verdict")
    resolved = reviews.where(verdict.isin("fraud", "honest"))
    resolved = latest_per_key(
        resolved, ["transaction_id"], ["reviewed_at", "review_id"]
    )
    band = floor((col("suspicion_rank") - 1) * bands / max(scores.count(), 1)) + 1
    fraud_count = F.sum("frauds")
    return (
        scores.join(resolved, "transaction_id", "left")
        .groupBy(band.cast("int").alias("band"))
        .agg(
            count("*").alias("sales"),
            F.min("score").alias("least_score"),
            count("verdict").alias("reviewed"),
            count_if(verdict == "fraud").alias("frauds"),
        )
        .withColumns(
            {
                "fraud_rate": try_divide("frauds", "reviewed"),
                "share_of_frauds_so_far": try_divide(
                    fraud_count.over(Window.orderBy("band")),
                    fraud_count.over(Window.partitionBy()),
                ),
            }
        )
    )


def _score_binned_sales(binned: DataFrame, bin_surprisal: DataFrame) -> DataFrame:
    for feature in PEER_GROUP_COLUMNS:
        surprisal_lookup = bin_surprisal.toDF(f"{feature}_bin", f"{feature}_surprise")
        binned = lookup_join(binned, surprisal_lookup, [f"{feature}_bin"], "left")
    bits = {
        feature: zeroifnull(f"{feature}_surprise") for feature in PEER_GROUP_COLUMNS
    }
    max_bits = greatest(*bits.values())
    reasons = (
        when((value == max_bits) & (value > 0), feature)
        for feature, value in bits.items()
    )
    return binned.select(
        *_OUTPUT_COLUMNS,
        *(value.alias(f"{feature}_surprise") for feature, value in bits.items()),
        sum(bits.values()).alias("score"),
        coalesce(*reasons).alias("main_reason"),
    )


def _get_modal_prices(sales: DataFrame) -> DataFrame:
    """Return the most frequent unit price for each product."""
    counts = (
        sales.where((col("unit_price") > 0) & is_finite(col("unit_price")))
        .groupBy("product_id", col("unit_price").alias("usual_price"))
        .count()
        .where(col("count") >= MIN_PRICE_OBSERVATIONS)
    )
    return latest_per_key(counts, ["product_id"], ["count", "usual_price"]).drop(
        "count"
    )


def _build_bin_columns() -> dict[str, Column]:
    """Build a bin id column for each feature by hashing the peer group and binned value."""

    def to_log_bin(ratio: Column, bins_per_doubling: int) -> Column:
        bin_index = floor(log2(ratio) * bins_per_doubling + 0.5)
        return when(ratio <= 0, float("-inf")).otherwise(bin_index)

    cost = col("cost_price") * col("quantity")
    gross_amount = col("quantity") * col("unit_price")
    discrepancy = greatest(
        F.abs(gross_amount * col("discount_pct") / 100 - col("discount_amount")),
        F.abs(gross_amount - col("discount_amount") - col("total_amount")),
    )
    binned_values = {
        "quantity": to_log_bin(col("quantity"), 2),
        "price": to_log_bin(try_divide("unit_price", "usual_price"), 2),
        "discount": floor(col("discount_pct") / 10),
        "payment": lower(trim("payment_method")),
        "margin": to_log_bin(try_divide("total_amount", when(cost > 0, cost)), 1),
        "arithmetic": finite_or_null(discrepancy) > AMOUNT_TOLERANCE,
    }
    return {
        f"{feature}_bin": when(
            value.isNotNull(),
            xxhash64(lit(feature), PEER_GROUP_COLUMNS[feature], value),
        )
        for feature, value in binned_values.items()
    }


def _compute_bin_surprisal(binned: DataFrame) -> DataFrame:
    """Build all histograms in one pass and return the surprisal of each ``bin`` as ``bits``."""

    def build_entry(feature: str) -> Column:
        peer_group = xxhash64(lit(feature), PEER_GROUP_COLUMNS[feature])
        return struct(peer_group.alias("peers"), col(f"{feature}_bin").alias("bin"))

    max_count = F.max("count").over(Window.partitionBy("peers"))
    return (
        binned.select(inline(array(*map(build_entry, PEER_GROUP_COLUMNS))))
        .where(col("bin").isNotNull())
        .groupBy("peers", "bin")
        .count()
        .select("bin", log2(max_count / col("count")).alias("bits"))
    )


def _ranks(scored: DataFrame) -> DataFrame:
    """Return the rank of each score, sorting only the distinct scores rather than all sales."""
    counts = scored.groupBy("score").count()
    scores = with_running_totals(counts, [desc("score")], sales=col("count"))
    rank = col("running_sales") - col("count") + 1
    return materialize(scores.select("score", rank.alias("suspicion_rank")))
