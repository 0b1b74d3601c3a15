"""Definitions of the three daily marts and their aggregations over silver rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.silver import filter_valid
from tillhouse.sources.tables import Table


def sales_by_region(silver: DataFrame) -> DataFrame:
    """Aggregate revenue, sales count, units and average discount by date and region."""
    avg_discount = avg("discount_pct").alias("avg_discount_pct")
    return (
        filter_valid(silver)
        .groupBy("event_date", "region")
        .agg(*_volume_measures(), avg_discount)
    )


def sales_by_category(silver: DataFrame) -> DataFrame:
    """Aggregate revenue, sales count, units and unweighted average price by date and category."""
    avg_price = avg("unit_price").alias("avg_unit_price")
    return (
        filter_valid(silver)
        .groupBy("event_date", "category")
        .agg(*_volume_measures(), avg_price)
    )


def margin_by_category(enriched: DataFrame) -> DataFrame:
    """Aggregate revenue, cost and margin of active products by date and the sale's own category."""
    return (
        filter_active_sales(enriched)
        .groupBy("event_date", "category")
        .agg(*margin_measures())
    )


def filter_active_sales(enriched: DataFrame) -> DataFrame:
    """Return the valid sales used for margins, excluding unknown and discontinued products."""
    return filter_valid(enriched).where(col("is_active"))


def margin_measures() -> list[Column]:
    """Return revenue, cost and margin aggregates. A sale with a null cost adds only revenue."""
    revenue = F.sum("total_amount")
    cost = F.sum(col("cost_price") * col("quantity"))
    return [
        revenue.alias("total_revenue"),
        cost.alias("total_cost"),
        (revenue - cost).alias("gross_margin"),
        (100 * try_divide(revenue - cost, revenue)).alias("margin_pct"),
    ]


def _volume_measures() -> list[Column]:
    return [
        F.sum("total_amount").alias("total_revenue"),
        count("*").try_cast("int").alias("total_transactions"),
        F.sum("quantity").try_cast("int").alias("total_units"),
    ]


@dataclass(frozen=True)
class Mart:
    """A gold table with one row per date and ``dimension`` value."""

    name: str
    dimension: str
    aggregate: Callable[[DataFrame], DataFrame]
    needs_products: bool = False

    @property
    def keys(self) -> tuple[str, str]:
        return "event_date", self.dimension

    def table(self, lake: Lakehouse) -> Table:
        """Where the mart is stored: partitioned by day and clustered by its dimension."""
        return lake.table(f"gold_{self.name}", *self.keys)

    def source(self, lake: Lakehouse) -> Table:
        """Return the table that the mart is computed from."""
        return lake.enriched if self.needs_products else lake.silver


REGION_SALES = Mart("daily_sales_by_region", "region", sales_by_region)
CATEGORY_SALES = Mart("daily_sales_by_category", "category", sales_by_category)
CATEGORY_MARGIN = Mart("daily_margin_by_category", "category", margin_by_category, True)
SALES_MARTS = (REGION_SALES, CATEGORY_SALES)
MARTS = (*SALES_MARTS, CATEGORY_MARGIN)
