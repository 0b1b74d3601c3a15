"""Fan-out operators that expand a few rows into many.

Spark sizes tasks by input bytes, so without repartitioning a fan-out would run in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, hashing on ``keys`` so that task retries are deterministic."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def explode_range(
    df: DataFrame, output_col: str, end: Column, block_size: int = 1024
) -> DataFrame:
    """Repeat each row with ``output_col`` from 1 to ``end``, splitting long ranges across tasks."""
    blocks = df.withColumn("_first", explode(sequence(lit(1), end, lit(block_size))))
    block = sequence("_first", least(col("_first") + block_size - 1, end))
    return (
        repartition_by_keys(blocks, *blocks.columns)
        .withColumn(output_col, explode(block))
        .drop("_first")
    )
