from datetime import date

from pyspark.sql.functions import col, date_add, lit

from tests.support import (
    LARGE_FIELD_BYTES,
    make_large_bronze,
    march_timestamp,
    measure_shuffle_bytes,
    values,
)
from tillhouse.plans import bulk
from tillhouse.plans.loads import apply_loads
from tillhouse.plans.marts import REGION_SALES


def test_bulk_load_and_replay_update_mart_without_full_shuffle(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(bulk, "BULK_ROWS", 0)
    loads = [make_large_bronze(spark, range(8_000))] * 2
    summary_rows = []

    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: summary_rows.extend(
            values(apply_loads(lake, loads, REGION_SALES, march_timestamp(5)))
        ),
    )

    assert 0 < shuffle_bytes < 16_000 * LARGE_FIELD_BYTES / 3
    assert summary_rows == [
        (1, 8_000, 8_000, 2, 160_000.0),
        (2, 16_000, 8_000, 2, 160_000.0),
    ]


def test_append_scan_writes_one_file_per_date_when_dates_span_all_tasks(spark, lake):
    day = date_add(lit(date(2024, 3, 4)), (col("id") % 3).cast("int"))
    load_df = spark.range(60, numPartitions=6).withColumn("ingestion_date", day)

    assert [lake.bronze.append_scan(df) for df in (load_df.limit(0), load_df)] == [
        0,
        60,
    ]
    assert len(lake.bronze.read().inputFiles()) == 3
