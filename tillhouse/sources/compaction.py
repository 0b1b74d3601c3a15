"""Small-file compaction, with clustering to enable data skipping."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, struct, xxhash64

from tillhouse.session import tune_for_small_files
from tillhouse.sources.tables import Day, Table

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Also size by row count: tasks sort uncompressed rows, so disk size is a poor guide to memory use.
TARGET_FILE_ROWS = 2_000_000
TASK_ROWS = 500_000


@dataclass(frozen=True)
class PartitionLayout:
    """A partition's file statistics. ``overlapping`` ignores key ranges that only share an endpoint."""

    files: int
    size: int
    overlapping: bool
    rows: int

    def full_files(self, target_bytes: int) -> float:
        """Estimate the number of target-sized files needed, by bytes or rows, whichever is greater."""
        return max(self.size / target_bytes, self.rows / TARGET_FILE_ROWS)


def get_partition_layouts(
    table: Table, cluster_by: Sequence[str] = ()
) -> dict[Day, PartitionLayout]:
    """Return each partition's layout by date. An unpartitioned table has the single key None."""
    cluster_key = struct(*cluster_by) if cluster_by else lit(0)
    partition_date = (
        col(table.partition_by) if table.partition_by else lit(None).cast("date")
    )
    file_stats = (
        table.read()
        .select(
            partition_date.alias("day"),
            cluster_key.alias("key"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        .groupBy("day", "file_path", "file_size")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            count("*").alias("rows"),
        )
    )
    overlaps = lag("high").over(Window.partitionBy("day").orderBy("low", "high")) > col(
        "low"
    )
    partition_stats = (
        file_stats.withColumn("overlaps", overlaps)
        .groupBy("day")
        .agg(count("*"), F.sum("file_size"), count_if("overlaps") > 0, F.sum("rows"))
    )
    return {day: PartitionLayout(*layout) for day, *layout in partition_stats.collect()}


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partitions with small or unclustered files and return the number of rows rewritten.

    Other partitions are skipped, so compaction is idempotent. The old files stay in place until
    the new ones are fully written.
    """
    table.recover()
    with tune_for_small_files(table.spark):
        if len(table.read().inputFiles()) <= len(table.dates()):
            return 0
    layouts = get_partition_layouts(table, table.cluster_by)
    estimated_files = {
        day: layout.full_files(target_bytes)
        for day, layout in layouts.items()
        if layout.overlapping
        or layout.files > max(1, 2 * layout.full_files(target_bytes))
    }
    if not estimated_files:
        return 0
    if not table.partition_by:
        num_files = math.ceil(estimated_files[None])
        return table.overwrite(
            _in_ranges(table.read(), table.cluster_by, num_files), as_is=True
        )

    large_partitions = {
        day for day, estimate in estimated_files.items() if estimate > 2
    }
    small_partitions = estimated_files.keys() - large_partitions
    repartitioned_dfs = []
    if small_partitions:
        num_tasks = max(
            table.spark.sparkContext.defaultParallelism,
            math.ceil(sum(estimated_files[day] for day in small_partitions)),
            math.ceil(sum(layouts[day].rows for day in small_partitions) / TASK_ROWS),
        )
        # Range partitioning balances whole dates across tasks; hash partitioning would cause skew.
        repartitioned_dfs.append(
            table.read(small_partitions).repartitionByRange(
                num_tasks, table.partition_by
            )
        )
    if large_partitions:
        num_files = math.ceil(sum(estimated_files[day] for day in large_partitions))
        repartitioned_dfs.append(
            _in_ranges(
                table.read(large_partitions),
                [table.partition_by, *table.cluster_by],
                num_files,
            )
        )
    return table.replace_dates(reduce(DataFrame.union, repartitioned_dfs), as_is=True)


def _in_ranges(rows: DataFrame, columns: Sequence[str], num_files: int) -> DataFrame:
    """Range-partition evenly by ``columns``. A row hash tiebreaker lets a hot key span files."""
    return rows.repartitionByRange(num_files, *columns, xxhash64(*rows.columns))
