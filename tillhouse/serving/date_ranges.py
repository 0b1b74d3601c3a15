"""Serve date-range requests from the marts, individually or in batch from a request log."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    lit,
    nvl2,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import parse_iso_date, utc_date
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranges import sum_over_date_ranges
from tillhouse.periods import Period
from tillhouse.plans.marts import CATEGORY_MARGIN, CATEGORY_SALES, REGION_SALES
from tillhouse.sources.tables import Table

DEFAULT_DAYS_BACK = 30

# Maps each endpoint path to the mart it serves.
ENDPOINTS = {
    "/sales/by-region": REGION_SALES,
    "/sales/by-category": CATEGORY_SALES,
    "/sales/margin": CATEGORY_MARGIN,
}
OK, NOT_FOUND, UNPROCESSABLE = 200, 404, 422


def resolve_period(
    start: date | None, end: date | None, today: date | None = None
) -> Period:
    """Resolve the period. ``end`` defaults to today (UTC), ``start`` to 30 days before today."""
    today = today or datetime.now(timezone.utc).date()
    return Period(start or today - timedelta(days=DEFAULT_DAYS_BACK), end or today)


def read_mart_range(
    mart: Table,
    start: date | None = None,
    end: date | None = None,
    today: date | None = None,
) -> DataFrame:
    """Read a date range from a mart, with ISO date strings. Other partitions are never listed."""
    period = resolve_period(start, end, today)
    df = mart.read({day for day in mart.dates() if day in period})
    return df.withColumn("event_date", col("event_date").cast("string"))


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in the ``record`` column, keeping null fields."""
    return df.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
    )


def export_json_lines(df: DataFrame, output_path: str) -> DataFrame:
    """Write rows to a new folder as JSON Lines, then read them back as a client would."""
    to_json_records(df).write.text(output_path)
    return df.sparkSession.read.schema(df.schema).json(output_path, mode="FAILFAST")


def evaluate_requests(requests: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the response status, row count and revenue for each logged request.

    ``marts`` maps endpoints to mart DataFrames. Each distinct date range is aggregated once.
    """
    request_date = utc_date(col("requested_at"))
    start = col("start_date")
    end = col("end_date")
    status = (
        when(~col("endpoint").isin(*marts), NOT_FOUND)
        .when(col("first_day").isNull() | col("last_day").isNull(), UNPROCESSABLE)
        .otherwise(OK)
    )
    parsed_requests = requests.select(
        "request_id",
        "endpoint",
        nvl2(
            start, parse_iso_date(start), date_sub(request_date, DEFAULT_DAYS_BACK)
        ).alias("first_day"),
        nvl2(end, parse_iso_date(end), request_date).alias("last_day"),
    ).withColumn("status", status)

    def aggregate_by_day(endpoint: str) -> DataFrame:
        dated = marts[endpoint].where(col("event_date").isNotNull())
        grouped = dated.groupBy(
            lit(endpoint).alias("endpoint"), col("event_date").alias("day")
        )
        return grouped.agg(
            count("*").alias("row_count"), F.sum("total_revenue").alias("revenue")
        )

    is_ok = col("status") == OK
    measures = ["row_count", "revenue"]
    daily_totals = reduce(DataFrame.union, map(aggregate_by_day, marts))
    range_totals = sum_over_date_ranges(
        parsed_requests.where(is_ok), daily_totals, ["endpoint"], measures
    )
    return lookup_join(
        parsed_requests, range_totals, ["endpoint", "first_day", "last_day"], "left"
    ).select(
        "request_id",
        "status",
        *(when(is_ok, zeroifnull(name)).alias(name) for name in measures),
    )
