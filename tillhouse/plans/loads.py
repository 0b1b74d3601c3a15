"""Import bronze rows that already have lineage columns, e.g. when migrating from another system."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.plans.gold import merge_mart, replace_mart_dates
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import SALES_MARTS, Mart
from tillhouse.plans.silver import update_silver
from tillhouse.schemas import BIGINT, DOUBLE, INT, struct_of
from tillhouse.session import tune_for_small_files, build_report_df, run_concurrently
from tillhouse.sources.changes import catching_up

_LOAD_REPORT_SCHEMA = struct_of(
    load_no=INT,
    bronze_rows=BIGINT,
    silver_rows=BIGINT,
    mart_rows=BIGINT,
    mart_revenue=DOUBLE,
)


def merge_load(lake: Lakehouse, load: DataFrame, run_at: datetime) -> None:
    """Append a load to bronze, update silver, and merge the changes into both sales marts."""
    with tune_for_small_files(lake.spark):
        lake.bronze.append_scan(load)
        update_silver(lake, run_at)
        run_concurrently(lake.spark, partial(merge_mart, lake), SALES_MARTS)


def apply_loads(
    lake: Lakehouse, loads: Sequence[DataFrame], mart: Mart, run_at: datetime
) -> DataFrame:
    """Apply each load to bronze, silver and a mart, and report row counts and revenue after each.

    Replaying a load appends duplicates to bronze but leaves the downstream layers unchanged.
    """
    report_rows = []
    for load_no, load in enumerate(loads, start=1):
        lake.bronze.append_scan(load)
        update_silver(lake, run_at)
        with catching_up(mart.table(lake), lake.silver, "replaced") as dates:
            replace_mart_dates(lake, mart, lake.silver.read(dates))

        totals = (
            mart.table(lake)
            .read()
            .agg(count("*"), sum_or_zero("total_revenue"))
            .first()
        )
        report_rows.append(
            (load_no, lake.bronze.read().count(), lake.silver.read().count(), *totals)
        )
    return build_report_df(lake.spark, _LOAD_REPORT_SCHEMA, report_rows)
