"""Spark session setup and tuning, and materialization of intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from tillhouse.sources.files import Folder

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A duplicate key nested in one field of a POST body must not break parsing of the others.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

SPLIT_BYTES = 16 * 1024 * 1024


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config values, skipping keys that are already set."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark to balance partition discovery and writes across the cores.

    By default, Spark launches a job to list just a few dozen partitions, with one task each, and
    uses a single task to write all the files of a small result.
    """
    cores = spark.sparkContext.defaultParallelism
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    return defaults(spark, conf)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so that each task can sort its rows in memory.

    Rows can be up to 20 times larger in memory than in Parquet. The file open cost is scaled
    down with the split size, so each task still reads the same number of small files.
    """
    conf = {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": str(SPLIT_BYTES // 32),
    }
    return defaults(spark, conf)


def run_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Run ``job`` concurrently for each argument, so cores stay busy during query planning.

    An exception is raised only after all the other jobs have finished.
    """
    with tune_for_small_files(spark), limit_split_size(
        spark
    ), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
        return [future.result() for future in futures]


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of their modification time.

    By default, Spark silently ignores files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "365000d")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive parsing if the input has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. On a cluster such a folder would
    be lost with its machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates lineage and survives executor loss. Downstream steps also get column pruning
    and size statistics for join planning. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    return _write_and_reload(
        rows, f"{Folder(spark, shared_folder(spark)).temporary_path('step')}/rows", {}
    )


class MaterializedSteps(AbstractContextManager):
    """Tracks a job's materialized intermediate results and deletes any that remain on exit."""

    def __init__(self):
        self._stored: dict[DataFrame, ExitStack] = {}

    def store(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize a DataFrame (see ``materialize``) with the given Parquet writer options."""
        spark = rows.sparkSession
        with ExitStack() as cleanup:
            path = cleanup.enter_context(
                Folder(spark, shared_folder(spark)).draft("step")
            )
            materialized = _write_and_reload(rows, path, options or {})
            self._stored[materialized] = cleanup.pop_all()
        return materialized

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of materialized DataFrames that are no longer needed."""
        for df in dfs:
            self._stored.pop(df).close()

    def __exit__(self, *exc_info) -> None:
        self.release(*self._stored)


def _write_and_reload(
    rows: DataFrame, path: str, options: Mapping[str, str]
) -> DataFrame:
    spark = rows.sparkSession
    # Upstream shuffle files aren't needed after the write, so clean them up to free disk space.
    with defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Unlike ``materialize``, this leaves no files.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def build_report_df(
    spark: SparkSession, schema: StructType, records: Iterable[tuple]
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers of ``createDataFrame``."""
    structs = (
        struct(
            *(lit(value).cast(field.dataType) for value, field in zip(record, schema))
        )
        for record in records
    )
    return spark.tvf.inline(array(*structs).cast(ArrayType(schema)))
