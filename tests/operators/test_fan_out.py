from pyspark.sql.functions import col

from tests.support import make_df, largest_task_share, values
from tillhouse.operators.fan_out import explode_range


def test_explodes_large_range_completely_without_skew(spark):
    upper_bounds = [1, 100, 101, 30_000]

    exploded_df = explode_range(
        make_df(spark, "last int", zip(upper_bounds)), "n", col("last"), block_size=100
    )

    assert values(exploded_df) == [
        (last, n + 1) for last in upper_bounds for n in range(last)
    ]
    assert largest_task_share(exploded_df) < 0.25
