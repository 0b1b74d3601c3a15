"""Revenue by period, location, product and payment method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    equal_null,
    explode,
    grouping_id,
    lag,
    lit,
    map_from_entries,
    rint,
    row_number,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import sales_month
from tillhouse.functions.numbers import sum_or_zero, sum_to_cents
from tillhouse.functions.rules import PAYMENT_METHODS, all_not_null, holds
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import top_n_per_key
from tillhouse.operators.ranking import with_running_totals
from tillhouse.periods import Period
from tillhouse.session import materialize

_CUBE_BITS = {"sales_month": 4, "region": 2, "category": 1}


def cube(sales: DataFrame) -> DataFrame:
    """Compute totals and exact customer counts for every combination of month, region and category.

    ``grouping_level`` is a bitmask of rolled-up dimensions: 4 for month, 2 for region and 1 for
    category. A distinct count would shuffle the per-customer aggregates once for every level.
    Instead, each customer's first row in a group is flagged, and the flags are summed like any
    other measure.
    """
    per_customer = sales.groupBy(
        sales_month(), "region", "category", "customer_id"
    ).agg(
        F.sum("total_amount").alias("revenue"),
        F.count("*").alias("transactions"),
        F.sum("quantity").alias("units"),
    )
    measures = ("revenue", "transactions", "units")
    flags = _first_customer_row_flags()
    sums = [F.sum(name).alias(name) for name in (*measures, *flags)]
    base_totals = per_customer.withColumns(flags).groupBy(*_CUBE_BITS).agg(*sums)
    level = grouping_id().cast("int").alias("grouping_level")
    customer_count = array(*flags)[col("grouping_level")].alias("customers")
    totals = base_totals.cube(*_CUBE_BITS).agg(level, *sums)
    return totals.select("grouping_level", *_CUBE_BITS, *measures, customer_count)


def _first_customer_row_flags() -> dict[str, Column]:
    """Build a flag per grouping level: 1 on a customer's first row in each group, otherwise 0.

    Every grouping set is a prefix of one of the three rotations of the dimensions, so three sorts
    cover all levels.
    """
    dimensions, flags_by_level = list(_CUBE_BITS), {}
    for offset in range(len(dimensions)):
        sort_columns = dimensions[offset:] + dimensions[:offset]
        window = Window.partitionBy("customer_id").orderBy(*sort_columns)
        level, is_first_row = sum(_CUBE_BITS.values()), row_number().over(window) == 1
        flags_by_level[level] = is_first_row
        for name in sort_columns:
            level -= _CUBE_BITS[name]
            is_first_row |= ~equal_null(name, lag(name).over(window))
            flags_by_level[level] = is_first_row
    return {
        f"first_{level}": flags_by_level[level].cast("int")
        for level in sorted(flags_by_level)
    }


def compute_daily_region_revenue(sales: DataFrame, period: Period) -> DataFrame:
    """Compute daily revenue for each region with sales in a period, filling missing days with 0."""
    revenue_by_day = map_from_entries(collect_list(struct("event_date", "revenue")))
    return (
        sales.where(period.covers())
        .groupBy("region", "event_date")
        .agg(F.sum("total_amount").alias("revenue"))
        .groupBy("region")
        .agg(revenue_by_day.alias("by_day"))
        .select("region", "by_day", explode(period.days()).alias("event_date"))
        .select(
            "region",
            "event_date",
            zeroifnull(try_element_at("by_day", "event_date")).alias("revenue"),
        )
    )


def compute_region_trend(sales: DataFrame, period: Period) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue and week-over-week ratio by region."""
    region_window = Window.partitionBy("region").orderBy("event_date")
    month_window = Window.partitionBy("region", trunc("event_date", "month")).orderBy(
        "event_date"
    )
    return compute_daily_region_revenue(sales, period).withColumns(
        {
            "revenue_7d": F.sum("revenue").over(region_window.rowsBetween(-6, 0)),
            "month_to_date": F.sum("revenue").over(month_window),
            "week_ratio": try_divide("revenue", lag("revenue", 7).over(region_window)),
        }
    )


def get_top_products(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue per month and category, with revenue share."""
    group_keys = ["sales_month", "category"]
    products = materialize(
        sales.where(all_not_null(["event_date", "product_id"]))
        .groupBy(sales_month(), "category", "product_id")
        .agg(
            sum_to_cents("total_amount").alias("revenue"),
            F.count("*").alias("transactions"),
        )
    )
    top_products = top_n_per_key(
        products, group_keys, _revenue_desc_order(), count, "revenue_rank"
    )
    totals = products.groupBy(*group_keys).agg(F.sum("revenue").alias("total"))
    return lookup_join(top_products, totals, group_keys, match_nulls=True).select(
        *group_keys,
        "revenue_rank",
        "product_id",
        "revenue",
        "transactions",
        try_divide("revenue", "total").alias("revenue_share"),
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 15
) -> DataFrame:
    """Rank products by revenue and classify each by the cumulative share of those ranked higher."""
    products = (
        sales.where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum_to_cents("total_amount").alias("revenue"))
    )
    # Whole cents sum exactly, so rounding error cannot misclassify a product on a class boundary.
    cents = rint(col("revenue") * 100)
    ranked = with_running_totals(
        products, _revenue_desc_order(), products=lit(1), cents=cents
    )

    def is_below_cutoff(percent: int) -> Column:
        return (col("running_cents") - cents) * 100 < col("overall_cents") * percent

    abc_class = when(is_below_cutoff(a_percent), "A").when(
        is_below_cutoff(a_percent + b_percent), "B"
    )
    return ranked.select(
        "product_id",
        "revenue",
        col("running_products").alias("revenue_rank"),
        try_divide("running_cents", "overall_cents").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_payment_mix(sales: DataFrame) -> DataFrame:
    """Compute each store's daily revenue, pivoted by payment method."""
    method = col("payment_method")

    def sum_revenue_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("total_amount")))

    columns = {name: name.lower().replace(" ", "_") for name in PAYMENT_METHODS}
    return sales.groupBy("store_id", "event_date").agg(
        *(
            sum_revenue_if(method == name).alias(column)
            for name, column in columns.items()
        ),
        sum_revenue_if(~holds(method.isin(*PAYMENT_METHODS))).alias("other_methods"),
        F.sum("total_amount").alias("revenue"),
    )


def _revenue_desc_order() -> list[Column]:
    return [desc("revenue"), asc("product_id")]
