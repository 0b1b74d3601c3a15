from pyspark.sql.functions import col, when

from tests.support import (
    SMALL_CLUSTER_CONF,
    configured,
    get_executed_plan,
    make_df,
    largest_task_share,
    values,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def test_null_keys_match_only_when_match_nulls_is_set(spark):
    df = make_df(spark, "n int, key string", [(1, "a"), (2, None), (3, "A")])
    lookup_df = make_df(spark, "key string, detail int", [("a", 10), (None, 20)])

    assert values(lookup_join(df, lookup_df, ["key"], "left")) == [
        (1, "a", 10),
        (2, None, None),
        (3, "A", None),
    ]
    assert values(lookup_join(df, lookup_df, ["key"], match_nulls=True)) == [
        (1, "a", 10),
        (2, None, 20),
    ]


def test_key_equality_matches_standard_join(spark):
    df = make_df(spark, "n int, x double", [(1, 0.0), (2, float("nan"))])
    lookup_df = make_df(
        spark, "n bigint, x double", [(1, -0.0), (2, float("nan")), (2**40, 0.0)]
    )

    assert values(lookup_join(df, lookup_df, ["n", "x"]), "n") == [(1,), (2,)]


def test_broadcasts_small_lookup_table(spark):
    df = materialize(spark.range(1000))
    lookup_df = materialize(spark.range(10))

    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(df, lookup_df, ["id"], "left")
    )


def test_splits_skewed_key_when_lookup_is_too_large_to_broadcast(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(90_000, numPartitions=16).select(key, "id")
    lookup_df = spark.range(90_000).groupBy(col("id").cast("int").alias("key")).count()

    with configured(spark, SMALL_CLUSTER_CONF):
        joined_df = lookup_join(df, lookup_df, ["key"], "left")

        assert "skew=true" in get_executed_plan(joined_df)
        assert largest_task_share(joined_df) < 0.2
