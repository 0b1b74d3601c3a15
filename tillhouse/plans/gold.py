"""Gold layer: strategies for keeping a stored mart in sync with the transactions.

They differ in how they handle a stale group, one whose sales were all moved or voided.
``merge_mart`` keeps it, ``replace_mart_dates`` keeps it only if its date has no sales left, and
``refresh_mart`` always deletes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import is_in_dates
from tillhouse.functions.rules import all_not_null
from tillhouse.periods import Period
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import Mart
from tillhouse.plans.merging import upsert
from tillhouse.session import MaterializedSteps
from tillhouse.sources.changes import catching_up
from tillhouse.sources.compaction import compact
from tillhouse.sources.tables import Table


def refresh_mart(lake: Lakehouse, mart: Mart) -> int:
    """Recompute the dates that changed in the mart's source and return the number of rows written.

    The result matches a full rebuild, even if earlier refreshes were skipped or failed.
    """
    source = mart.source(lake)
    table = mart.table(lake)
    table.recover()
    with catching_up(table, source, "refreshed") as dates:
        if not dates and table.exists():
            return 0
        rows_written = table.replace_dates(
            mart.aggregate(source.read(dates)), clear=dates
        )
    compact(table)
    return rows_written


def replace_mart_dates(lake: Lakehouse, mart: Mart, transactions: DataFrame) -> int:
    """Overwrite only the date partitions for which the given silver rows contain sales."""
    table = mart.table(lake)
    rows_written = table.replace_dates(mart.aggregate(transactions))
    compact(table)
    return rows_written


def backfill_mart(
    lake: Lakehouse, mart: Mart, transactions: DataFrame, period: Period
) -> int:
    """Recompute one period of a mart from the given silver rows."""
    return replace_mart_dates(lake, mart, transactions.where(period.covers()))


def merge_mart(lake: Lakehouse, mart: Mart) -> int:
    """Upsert the aggregates for changed dates, keyed on date and dimension, without deleting rows.

    A group with a null merge key would never match and would be reinserted on every run, so such
    groups are quarantined instead (see ``get_unkeyed_groups_table``).
    """
    source = mart.source(lake)
    table = mart.table(lake)
    quarantine = get_unkeyed_groups_table(lake, mart)
    has_keys = all_not_null(mart.keys)
    quarantine.recover()
    with catching_up(table, source, "merged") as dates, MaterializedSteps() as steps:
        groups = steps.store(mart.aggregate(source.read(dates)))
        unkeyed = groups.where(~has_keys)
        if quarantine.exists():
            unkeyed = unkeyed.union(
                quarantine.read().where(~is_in_dates(col("event_date"), dates))
            )
        quarantine.overwrite(unkeyed.hint("rebalance"))
        rows_written = upsert(
            table, groups.where(has_keys), mart.keys, distinct_keys=True
        )
    compact(table)
    return rows_written


def get_unkeyed_groups_table(lake: Lakehouse, mart: Mart) -> Table:
    """Return the table where ``merge_mart`` quarantines groups with a null date or dimension."""
    return Table(lake.spark, f"{lake.root}/quarantine_{mart.name}")
