"""Ingestion audits: file lineage, layer reconciliation, late arrivals, gaps and column profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    date_sub,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.numbers import finite_or_null
from tillhouse.functions.rules import is_blank
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.joins import lookup_join
from tillhouse.periods import Period
from tillhouse.plans.silver import (
    MERGE_KEYS,
    VERSION_ORDER,
    get_latest_rows,
    get_current_transactions,
    filter_with_transaction_id,
    select_product_details,
    cast_and_validate,
    with_outcomes,
)
from tillhouse.schemas import SOURCE_TYPES, TEXT


def summarise_file_lineage(bronze: DataFrame) -> DataFrame:
    """Summarise how often each source file was loaded and how many of its rows are still current."""
    file_col = "_source_file"
    load_stats = bronze.groupBy(file_col).agg(
        count("*").alias("row_count"),
        size(collect_set("_ingested_at")).cast("long").alias("load_count"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
        count_distinct("transaction_id").alias("transactions"),
    )
    current_counts = (
        get_latest_rows(bronze).groupBy(file_col).agg(count("*").alias("current_rows"))
    )
    return lookup_join(
        load_stats, current_counts, [file_col], "left", match_nulls=True
    ).fillna({"current_rows": 0})


def reconcile_layers(bronze: DataFrame, products: DataFrame) -> DataFrame:
    """Reconcile row counts and amounts from bronze to the margin mart, by ingestion date and outcome.

    Superseded totals are derived by subtracting the current rows, which avoids a bronze self-join.
    Amounts are summed as decimals to keep that subtraction exact, unless they overflow the type.
    """
    amount = finite_or_null(col("total_amount"))
    decimal_amount = amount.try_cast("decimal(28, 12)")
    measures = {
        "row_count": lit(1),
        "exact": decimal_amount,
        "huge": when(decimal_amount.isNull(), amount),
    }

    def sum_by_outcome(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
        aggregations = (F.sum(value).alias(name) for name, value in exprs.items())
        return df.groupBy("ingestion_date", "fate").agg(*aggregations)

    default_outcome = when(col("transaction_id").isNull(), "null_key").otherwise(
        "superseded"
    )
    bronze_totals = sum_by_outcome(bronze.withColumn("fate", default_outcome), measures)
    current_totals = sum_by_outcome(
        with_outcomes(
            get_current_transactions(bronze), select_product_details(products)
        ),
        measures,
    )
    superseded_offset = struct(
        lit("superseded").alias("fate"), *((-col(n)).alias(n) for n in measures)
    )
    adjustments = current_totals.select(
        "ingestion_date", inline(array(struct("fate", *measures), superseded_offset))
    )

    net_totals = sum_by_outcome(
        bronze_totals.union(adjustments), {name: col(name) for name in measures}
    )
    net_amount = zeroifnull("exact").cast("double") + zeroifnull("huge")
    return (
        net_totals.where("row_count > 0")
        .withColumn("amount", net_amount)
        .drop("exact", "huge")
    )


def compute_arrival_lags(bronze: DataFrame) -> DataFrame:
    """Compute the distribution of days from sale to first ingestion into bronze, per region."""
    transactions = (
        cast_and_validate(filter_with_transaction_id(bronze))
        .groupBy(*MERGE_KEYS)
        .agg(
            F.min("ingestion_date").alias("first_seen"),
            F.max(struct(*VERSION_ORDER, "event_date", "region")).alias("current"),
        )
    )
    lag = date_diff("first_seen", "current.event_date")
    counts = (
        transactions.groupBy("current.region", lag.alias("lag_days"))
        .agg(count("*").alias("transactions"))
        .where(col("lag_days").isNotNull())
    )
    region_window = Window.partitionBy("region")
    total = F.sum("transactions")
    cumulative_share = total.over(region_window.orderBy("lag_days")) / total.over(
        region_window
    )
    return counts.withColumn("cumulative_share", cumulative_share)


def find_feed_gaps(silver: DataFrame, period: Period) -> DataFrame:
    """Find the date ranges within a period in which a store reported no transactions."""
    store_dates = (
        silver.where(col("store_id").isNotNull() & period.covers())
        .groupBy("store_id")
        .agg(array_sort(collect_set("event_date")).alias("days"))
    )
    adjacent_dates = arrays_zip(
        array_prepend("days", period.day_before).alias("before"),
        array_append("days", period.day_after).alias("after"),
    )
    gaps = store_dates.select("store_id", inline(adjacent_dates)).select(
        "store_id",
        date_add("before", 1).alias("gap_start"),
        date_sub("after", 1).alias("gap_end"),
        (date_diff("after", "before") - 1).alias("gap_days"),
    )
    return gaps.where(col("gap_days") > 0)


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile nulls, blanks, max length and approximate cardinality per column and ingestion date.

    All source columns are profiled in a single pass; only the daily aggregates are unpivoted.
    """

    def profile_column(name: str) -> Column:
        value = col(name)
        text = value if SOURCE_TYPES[name] == TEXT else lit(None).cast("string")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(is_blank(text)).alias("blank_count"),
            F.max(length(text)).alias("max_length"),
            hll_sketch_estimate(distinct_sketch(value)).alias("distinct_values"),
        )

    daily_profiles = bronze.groupBy("ingestion_date").agg(
        array(*map(profile_column, SOURCE_TYPES)).alias("all")
    )
    return daily_profiles.select("ingestion_date", inline("all"))
