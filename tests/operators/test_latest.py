from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.support import (
    SMALL_CLUSTER_CONF,
    assert_same_rows,
    configured,
    get_executed_plan,
    make_df,
    largest_task_share,
    values,
)
from tillhouse.operators.latest import latest_per_key, latest_per_key_with_ties

VERSIONS = st.lists(
    st.tuples(st.sampled_from(["a", "A", "", None]), st.sampled_from([None, 1, 2])),
    max_size=20,
)


@given(VERSIONS)
def test_keeps_latest_version_and_counts_ties(spark, versions):
    def get_latest_run(key):
        return max(
            (run for row_key, run in versions if row_key == key),
            key=lambda run: run or 0,
        )

    latest_rows = [(key, run) for key, run in versions if run == get_latest_run(key)]
    df = make_df(spark, "key string, run int", versions)

    assert_same_rows(
        values(latest_per_key(df, ["key"], ["run"])), list(set(latest_rows))
    )
    assert_same_rows(
        values(latest_per_key_with_ties(df, ["key"], ["run"])),
        [(*row, latest_rows.count(row)) for row in latest_rows],
    )


def test_drops_older_versions_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", col("id") % 2)

    pre_shuffle_plan = get_executed_plan(latest_per_key(df, ["key"], ["id"])).partition(
        "Exchange"
    )[2]

    assert "WindowGroupLimit" in pre_shuffle_plan


def test_keeps_all_rows_of_large_tie_without_skew(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(90_000, numPartitions=16).select(
        key, (col("id") % 3).alias("run"), "id"
    )

    with configured(spark, SMALL_CLUSTER_CONF):
        latest_df = latest_per_key_with_ties(df, ["key"], ["run"])

        assert latest_df.where("tied_rows = 30000").count() == 30_000
        assert largest_task_share(latest_df) < 0.2
