"""Product history and point-in-time lookups built from product snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, max_by, struct, when

from tillhouse.functions.rules import holds
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.silver import PRODUCT_ORDER

TRACKED_FIELDS = ("supplier", "cost_price", "is_active")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep one row per product and snapshot date, which bounds the size of per-product windows."""
    keyed_snapshots = snapshots.where(col("product_id").isNotNull())
    return latest_per_key(
        keyed_snapshots, ["product_id", "snapshot_date"], PRODUCT_ORDER
    )


def build_product_scd2(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a product was present and unchanged."""
    next_snapshot_date = lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    snapshot_dates = (
        snapshots.select("snapshot_date")
        .distinct()
        .withColumn("next_date", next_snapshot_date)
    )

    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    tracked_values = struct(*TRACKED_FIELDS)
    in_previous_snapshot = lag("next_date").over(product_window) == col("snapshot_date")
    is_unchanged = holds(
        in_previous_snapshot
        & (lag(tracked_values).over(product_window) == tracked_values)
    )
    return (
        lookup_join(deduplicate_snapshots(snapshots), snapshot_dates, ["snapshot_date"])
        .withColumn("start", when(~is_unchanged, col("snapshot_date")))
        .withColumn("valid_from", F.max("start").over(product_window))
        .groupBy("product_id", "valid_from", *TRACKED_FIELDS)
        .agg(max_by("next_date", "snapshot_date").alias("valid_to"))
        .select(
            "product_id",
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            *TRACKED_FIELDS,
        )
    )


def enrich_as_of_sale(transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add cost and active status from the product's latest snapshot on or before the sale date.

    Transactions without such a snapshot are dropped. A snapshot is valid until the product's next
    one, so the as-of join is an equi-join on ``product_id`` with a date range condition.
    """
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    product_versions = deduplicate_snapshots(snapshots).select(
        "product_id",
        "cost_price",
        "is_active",
        col("snapshot_date").alias("_since"),
        lead("snapshot_date").over(product_window).alias("_until"),
    )
    event_date = col("event_date")
    valid_to = col("_until")
    is_effective = (event_date >= col("_since")) & (
        valid_to.isNull() | (event_date < valid_to)
    )
    return lookup_join(
        transactions, product_versions, ["product_id"], where=is_effective
    ).drop("_since", "_until")
