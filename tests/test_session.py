from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import configured, values
from tillhouse.session import (
    MaterializedSteps,
    tune_for_small_files,
    materialize,
    ensure_parallelism,
    shared_folder,
    run_concurrently,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))

    assert values(df) == [(0,), (1,), (2,)]
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(file.startswith(checkpoint_uri) for file in df.inputFiles())


def test_materialized_steps_are_cleaned_up_on_failure(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.session.shared_folder", lambda _: str(tmp_path))
    with pytest.raises(ConnectionError), MaterializedSteps() as steps:
        first = steps.store(spark.range(1))
        second = steps.store(spark.range(2))
        steps.release(first)
        assert (len(list(tmp_path.iterdir())), second.count()) == (1, 2)
        raise ConnectionError

    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_tuning_respects_and_restores_session_conf(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with configured(spark, {conf_key: "2m"}):
        original_conf = spark.conf.getAll
        with tune_for_small_files(spark):
            assert spark.conf.get(conf_key) == "2m"
        assert spark.conf.getAll == original_conf


def test_concurrent_jobs_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        properties = run_concurrently(
            spark, sc.getLocalProperty, ["spark.jobGroup.id", "unset"]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert properties == ["nightly", None]


def test_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(100, numPartitions=1)
    parallel_df = spark.range(100, numPartitions=parallelism)

    assert ensure_parallelism(single_partition_df).rdd.getNumPartitions() == parallelism
    assert ensure_parallelism(parallel_df) is parallel_df
