"""Audits of current transactions: rule violations, mismatches, duplicate charges and anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collate,
    count,
    count_if,
    desc,
    explode,
    lit,
    median,
    trim,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from tillhouse.functions import rules
from tillhouse.functions.numbers import is_finite, sum_to_cents
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import top_n_per_key
from tillhouse.periods import Period
from tillhouse.session import MaterializedSteps, materialize

AMOUNT_TOLERANCE = 0.011
"""Allows for a one-cent rounding difference in a till's discount calculation."""

DUPLICATE_CHARGE_KEYS = (
    "customer_id",
    "store_id",
    "event_date",
    "product_id",
    "quantity",
    "total_amount",
)

LABEL_COLUMNS = ("region", "category", "payment_method")

_MAD_TO_SIGMA = 1.4826


def build_store_scorecard(silver: DataFrame) -> DataFrame:
    """Count violations of each rule per store, including the rules for POST requests."""
    checks = {
        "bad_customer": rules.has_customer(),
        "bad_amount": rules.has_amount(),
        "bad_date": col("event_date").isNotNull(),
        "bad_region": col("region").isin(*rules.REGIONS),
        "bad_quantity": col("quantity").between(*rules.QUANTITY_RANGE),
        "bad_discount": col("discount_pct").between(*rules.DISCOUNT_RANGE),
        "bad_payment": col("payment_method").isin(*rules.PAYMENT_METHODS),
    }
    return silver.groupBy("store_id").agg(
        count("*").alias("transactions"),
        *(
            count_if(~rules.holds(condition)).alias(name)
            for name, condition in checks.items()
        ),
        (count_if("_is_valid") / count("*")).alias("valid_share"),
    )


def find_spelling_variants(
    sales: DataFrame, label_columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find values that differ from the most frequent spelling only in case, accents or padding.

    Reports group by exact string match, so each variant appears there as a separate row.
    """
    spellings = materialize(
        sales.unpivot("total_amount", list(label_columns), "field_name", "spelling")
        .where(col("spelling").isNotNull())
        .groupBy("field_name", "spelling")
        .agg(count("*").alias("transactions"), F.sum("total_amount").alias("revenue"))
    ).withColumn("label", collate(trim("spelling"), "UNICODE_CI_AI"))
    label_keys = ["field_name", "label"]
    canonical = top_n_per_key(
        spellings, label_keys, [desc("transactions"), asc("spelling")], 1, "place"
    )
    canonical = canonical.select(*label_keys, col("spelling").alias("usual_spelling"))
    is_variant = col("spelling") != col("usual_spelling")
    variants = spellings.join(canonical, label_keys).where(is_variant)
    return variants.select(
        "field_name", "spelling", "usual_spelling", "transactions", "revenue"
    )


def find_amount_mismatches(
    sales: DataFrame, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Find sales whose discount or total is inconsistent with their quantity and unit price."""
    discount = col("discount_amount")
    total = col("total_amount")
    gross = col("quantity") * col("unit_price")
    expected_discount = gross * col("discount_pct") / 100
    expected_total = gross - discount
    has_finite_amounts = is_finite(col("unit_price")) & is_finite(discount)
    checked = sales.where(
        has_finite_amounts & rules.all_not_null(["quantity", "discount_pct"])
    ).select(
        "transaction_id",
        discount,
        expected_discount.alias("expected_discount"),
        (F.abs(discount - expected_discount) > tolerance).alias("discount_wrong"),
        total,
        expected_total.alias("expected_total"),
        (F.abs(total - expected_total) > tolerance).alias("total_wrong"),
    )
    return checked.where(col("discount_wrong") | col("total_wrong"))


def find_product_mismatches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise, per product, sales with an unknown product, mismatched category or pre-launch date.

    Sales are pre-aggregated by day so that best-selling products don't skew the joins.
    """
    daily_sales = sales.groupBy("product_id", "category", "event_date").agg(
        count("*").alias("sales"), F.sum("total_amount").alias("total_amount")
    )
    product_lookup = products.groupBy("product_id").agg(
        F.min("launch_date").alias("launched"), count("category").alias("categorised")
    )
    categories = products.select(
        "product_id", "category", lit(True).alias("agrees")
    ).distinct()
    joined = lookup_join(daily_sales, product_lookup, ["product_id"], "left")
    joined = lookup_join(joined, categories, ["product_id", "category"], "left")
    is_category_mismatch = (
        col("category").isNotNull() & (col("categorised") > 0) & col("agrees").isNull()
    )
    issues = array(
        when(col("categorised").isNull(), "unknown"),
        when(is_category_mismatch, "other_category"),
        when(col("event_date") < col("launched"), "before_launch"),
    )
    return (
        joined.select(
            "product_id", "sales", "total_amount", explode(issues).alias("issue")
        )
        .where(col("issue").isNotNull())
        .groupBy("product_id", "issue")
        .agg(
            F.sum("sales").alias("transactions"), F.sum("total_amount").alias("revenue")
        )
    )


def find_duplicate_charges(sales: DataFrame) -> DataFrame:
    """Find sales that duplicate another on ``DUPLICATE_CHARGE_KEYS`` under a different ID.

    Each duplicate is paired only with its group's original (the lowest transaction ID), so the
    join stays linear in the group size.
    """
    has_all_keys = rules.all_not_null(DUPLICATE_CHARGE_KEYS)
    with MaterializedSteps() as steps:
        charges = steps.store(
            sales.where(has_all_keys).select("transaction_id", *DUPLICATE_CHARGE_KEYS)
        )
        # Count key hashes first to avoid shuffling full rows for the many sales with no duplicate.
        hashed = charges.withColumn("purchase", xxhash64(*DUPLICATE_CHARGE_KEYS))
        duplicate_hashes = steps.store(
            hashed.groupBy("purchase").count().where(col("count") > 1)
        )
        return materialize(
            _match_duplicates_to_originals(
                lookup_join(hashed, duplicate_hashes, ["purchase"], "left_semi")
            )
        )


def _match_duplicates_to_originals(candidates: DataFrame) -> DataFrame:
    duplicate_groups = (
        candidates.groupBy(*DUPLICATE_CHARGE_KEYS)
        .agg(F.min("transaction_id").alias("original_id"), count("*").alias("set_size"))
        .where(col("set_size") > 1)
    )
    is_duplicate = col("transaction_id") != col("original_id")
    return lookup_join(
        candidates, duplicate_groups, DUPLICATE_CHARGE_KEYS, where=is_duplicate
    ).select(
        "transaction_id",
        "original_id",
        "customer_id",
        "event_date",
        "total_amount",
        "set_size",
    )


def find_revenue_anomalies(
    sales: DataFrame, period: Period, min_days: int = 8, threshold: float = 3.5
) -> DataFrame:
    """Find days on which a store's revenue is an outlier against its median for that weekday.

    Uses a robust z-score, based on the median absolute deviation, so that outliers can't mask
    themselves by inflating the spread. Medians are taken over daily totals: one value per week.
    """
    weekday_window = Window.partitionBy("store_id", "weekday")
    deviation = col("revenue") - col("usual_revenue")
    z_score = try_divide(
        deviation, _MAD_TO_SIGMA * median(F.abs(deviation)).over(weekday_window)
    )
    return (
        sales.where(col("store_id").isNotNull() & period.covers())
        .groupBy("store_id", "event_date", weekday("event_date").alias("weekday"))
        .agg(sum_to_cents("total_amount").alias("revenue"))
        .withColumns(
            {
                "usual_revenue": median("revenue").over(weekday_window),
                "days": count("*").over(weekday_window),
            }
        )
        .where(col("days") >= min_days)
        .select(
            "store_id", "event_date", "revenue", "usual_revenue", z_score.alias("score")
        )
        .where(F.abs("score") > threshold)
    )
