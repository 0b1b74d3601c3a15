"""Global ranks and running totals that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from tillhouse.session import materialize


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Add a cumulative sum ``running_<name>`` and a grand total ``overall_<name>`` per measure.

    Running totals include the current row, so ``lit(1)`` yields its rank. ``order`` must have no
    ties. Rows are range-partitioned by ``order`` and each partition is summed independently. Only
    one row per partition passes through a single task and is broadcast.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)

    by_range = Window.orderBy("_range")
    preceding = by_range.rowsBetween(Window.unboundedPreceding, -1)
    overall = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_range",
            *(
                zeroifnull(F.sum(name).over(preceding)).alias(f"running_{name}")
                for name in measures
            ),
            *(F.sum(name).over(overall).alias(f"overall_{name}") for name in measures),
        )
    )

    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}")
        + F.sum(measure).over(partition_window)
        for name, measure in measures.items()
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )
