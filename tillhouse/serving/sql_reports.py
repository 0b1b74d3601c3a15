"""Common Spark SQL reports that query the marts by catalog name."""

from pyspark.sql import DataFrame

from tillhouse.sources.catalog import CatalogTable

FIRST_TEN_BY_REGION = """
    SELECT event_date, region, total_revenue, total_transactions, total_units, avg_discount_pct
    FROM IDENTIFIER(:mart)
    ORDER BY event_date NULLS LAST, region NULLS LAST
    LIMIT 10
"""

REGIONS_BY_REVENUE = """
    WITH totals AS (
        SELECT region, sum(total_revenue) AS revenue FROM IDENTIFIER(:mart) GROUP BY region
    )
    SELECT *, row_number() OVER (ORDER BY round(revenue, 2) DESC, region NULLS LAST) AS revenue_rank
    FROM totals
    ORDER BY revenue_rank
"""

CATEGORIES_BY_REVENUE = """
    WITH totals AS (
        SELECT category, sum(total_revenue) AS revenue, avg(avg_unit_price) AS avg_price
        FROM IDENTIFIER(:mart)
        GROUP BY category
    )
    SELECT *,
        row_number() OVER (ORDER BY round(revenue, 2) DESC, category NULLS LAST) AS revenue_rank
    FROM totals
    ORDER BY revenue_rank
"""


def query_mart(mart: CatalogTable, statement: str) -> DataFrame:
    """Run a SQL statement with ``IDENTIFIER(:mart)`` bound to the given mart."""
    mart.register()
    return mart.spark.sql(statement, args={"mart": mart.name})
