from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    sequence,
    sha2,
    substring_index,
)

from tests.support import make_failing_df, values
from tillhouse.sources import compaction
from tillhouse.sources.compaction import compact, get_partition_layouts

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def make_fragmented_df(spark, day, num_rows, num_files):
    """Build a skewed DataFrame with every region in each output file and half the rows in one region."""
    region = lit(["North", "North", "North", "South", "", None])[
        (col("id") % 6).cast("int")
    ]
    return spark.range(num_rows, numPartitions=num_files).select(
        lit(day).cast("date").alias("day"),
        region.alias("region"),
        sha2(col("id").cast("string"), 256).alias("payload"),
    )


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark, lake):
    table = lake.table("sales", "day", "region")
    for day, num_files in ((MONDAY, 4), (None, 3), (TUESDAY, 1)):
        table.append(make_fragmented_df(spark, day, 60, num_files), as_is=True)
    rows_before = values(table.read())
    tuesday_files = table.read({TUESDAY}).inputFiles()

    assert [compact(table), compact(table)] == [120, 0]

    assert values(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 3
    assert table.read({TUESDAY}).inputFiles() == tuesday_files


def test_large_partition_is_split_into_balanced_files_with_non_overlapping_region_ranges(
    spark, lake
):
    table = lake.table("sales", "day", "region")
    table.append(make_fragmented_df(spark, MONDAY, 12_000, 16), as_is=True)
    rows_before = values(table.read())

    compact(table, target_bytes=get_partition_layouts(table)[MONDAY].size // 6)

    layout = get_partition_layouts(table, ["region"])[MONDAY]
    row_counts_by_file = dict(
        values(table.read().groupBy("_metadata.file_path").count())
    )
    assert values(table.read()) == rows_before
    assert layout.files < 16 and not layout.overlapping
    assert max(row_counts_by_file.values()) < 12_000 / 3


def test_rows_per_sort_task_are_bounded_regardless_of_compression(
    spark, lake, monkeypatch
):
    table = lake.table("sales", "day", "region")
    num_days = 4 * spark.sparkContext.defaultParallelism
    day = explode(sequence(lit(MONDAY), date_add(lit(MONDAY), num_days - 1)))
    table.append(
        make_fragmented_df(spark, MONDAY, 60, 2).withColumn("day", day), as_is=True
    )
    rows_before = values(table.read())
    monkeypatch.setattr(compaction, "TASK_ROWS", 60)

    compact(table)

    task_prefix = substring_index("_metadata.file_name", "-", 2)
    assert (
        max(
            row_count
            for _, row_count in values(table.read().groupBy(task_prefix).count())
        )
        <= 120
    )
    assert (values(table.read()), len(table.read().inputFiles())) == (
        rows_before,
        num_days,
    )


def test_partition_below_target_bytes_is_split_by_row_count(spark, lake, monkeypatch):
    table = lake.table("sales", "day", "region")
    table.append(make_fragmented_df(spark, MONDAY, 1_200, 16), as_is=True)
    monkeypatch.setattr(compaction, "TARGET_FILE_ROWS", 300)

    assert [compact(table), compact(table)] == [1_200, 0]

    layout = get_partition_layouts(table, ["region"])[MONDAY]
    assert layout.files == 4 and not layout.overlapping


def test_compacting_unpartitioned_table_preserves_rows_and_schema(spark, any_lake):
    table = any_lake.table("posts")
    df = make_fragmented_df(spark, MONDAY, 40, 10)
    table.append(df)

    compact(table)

    assert len(table.read().inputFiles()) == 1
    assert (table.read().dtypes, values(table.read())) == (df.dtypes, values(df))


def test_failed_compaction_preserves_original_files(spark, lake, monkeypatch):
    table = lake.table("posts")
    table.append(make_fragmented_df(spark, MONDAY, 40, 10))
    rows_before = values(table.read())
    monkeypatch.setattr(compaction, "_in_ranges", lambda df, *_: make_failing_df(df))

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        compact(table)

    assert (values(table.read()), len(table.read().inputFiles())) == (rows_before, 10)
