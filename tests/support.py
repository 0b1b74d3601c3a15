"""Test data builders and assertion helpers. All rows built here are synthetic."""

import itertools
import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    lit,
    sha2,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.plans.silver import get_current_sales
from tillhouse.session import build_session
from tillhouse.statements import build_query_sql, with_shared_relations

DEFAULT_SALE = {
    "transaction_id": "T1",
    "event_date": "2024-03-04",
    "store_id": "S1",
    "region": "North",
    "customer_id": "C1",
    "product_id": "P1",
    "product_name": "Kettle",
    "category": "Kitchenware",
    "quantity": 2,
    "unit_price": 10.0,
    "discount_pct": 0,
    "discount_amount": 0.0,
    "total_amount": 20.0,
    "payment_method": "Cash",
}
DEFAULT_PRODUCT = {
    "product_id": "P1",
    "product_name": "Kettle",
    "category": "Kitchenware",
    "supplier": "Acme",
    "cost_price": 4.0,
    "launch_date": date(2020, 1, 1),
    "is_active": True,
}

# Scaled-down thresholds, so that test data is too large to broadcast or to fit in one task.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

LARGE_FIELD_BYTES = 256

_row_ids = itertools.count(1)


def create_local_session(base_dir: Path) -> SparkSession:
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return build_session("local[*]", conf)


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_extract_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the extracts")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def march_timestamp(
    day: int, hour: int = 2, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2024, 3, day, hour, minute, second, tzinfo=timezone.utc)


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from dicts or tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(struct, rows), struct)


def make_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_failing_df(df: DataFrame) -> DataFrame:
    """Wrap a DataFrame so that any task that evaluates one of its rows fails."""
    return df.repartition(2).where(assert_true(spark_partition_id() < 0).isNull())


def make_bronze_row(transaction_id: str | None, run: int = 5, **overrides) -> dict:
    """Build a bronze row ingested on day ``run`` of March. ``row_id`` increases with each call."""
    lineage = {
        "row_id": next(_row_ids),
        "_ingested_at": march_timestamp(run),
        "_source_file": "tills.csv",
        "ingestion_date": march_timestamp(run).date(),
    }
    return {**DEFAULT_SALE, **lineage, "transaction_id": transaction_id, **overrides}


def make_bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.BRONZE_SCHEMA, rows)


def make_large_bronze(spark: SparkSession, ids: range, run: int = 5) -> DataFrame:
    """Build one run's bronze rows in two partitions, each with its own event date.

    Product names are ``LARGE_FIELD_BYTES`` long and compress poorly.
    """
    row_id = col("id")
    name = concat(*(sha2(concat(row_id, lit(f"{run}{salt}")), 512) for salt in "ab"))
    columns = {
        column: lit(value) for column, value in make_bronze_row("", run).items()
    } | {
        "row_id": row_id,
        "transaction_id": concat(lit("T"), row_id),
        "event_date": concat(lit("2024-03-0"), spark_partition_id() + 1),
        "product_name": name,
    }
    df = spark.range(ids.start, ids.stop, ids.step, numPartitions=2)
    # Make every column nullable to match the stored bronze schema.
    return df.select(
        *(when(row_id >= 0, columns[c]).alias(c) for c in schemas.BRONZE_SCHEMA.names)
    )


def make_sales(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build one sale for each dict of overrides to ``DEFAULT_SALE``."""
    rows = (
        make_bronze_row(f"T{i:06}", **override) for i, override in enumerate(overrides)
    )
    return get_current_sales(make_bronze(spark, *rows))


def make_products(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(
        spark,
        schemas.PRODUCTS_SCHEMA,
        [{**DEFAULT_PRODUCT, **override} for override in overrides],
    )


def body(**overrides) -> str:
    return json.dumps({**DEFAULT_SALE, **overrides})


def make_posts(spark: SparkSession, *payloads: str | None) -> DataFrame:
    """Build a log of posted payloads, numbered from 0."""
    return make_df(
        spark,
        schemas.POSTS_SCHEMA,
        [(i, march_timestamp(4), payload) for i, payload in enumerate(payloads)],
    )


def make_csv_line(**overrides) -> str:
    return ",".join(str(value) for value in {**DEFAULT_SALE, **overrides}.values())


def write_till_file(folder: Path, name: str, *lines: str) -> str:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(
        "\n".join([",".join(DEFAULT_SALE), *lines]) + "\n", encoding="utf-8"
    )
    return str(folder)


def write_edge_case_till_files(folder: Path) -> list[tuple]:
    """Write till files, including some Spark's CSV reader mishandles; return expected row keys."""
    write_till_file(folder, "tab[1].csv", "\t", " ")
    for name in ("_resent.csv", ".dotted.csv", "half.csv.tmp", "products.parquet"):
        write_till_file(folder, name, make_csv_line())
    (folder / "headless.csv").write_text(f"\n{make_csv_line()}\n")
    names = (".dotted.csv", "_resent.csv", "headless.csv")
    return [*((name, "T1") for name in names), ("tab[1].csv", "\t")]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    return _sorted_tuples(df.select(*columns or ["*"]).toArrow())


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle bytes it wrote."""
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    bytes_written = (
        executor_sources.head().metricRegistry().counter("shuffleBytesWritten")
    )
    baseline = bytes_written.getCount()
    job()
    return bytes_written.getCount() - baseline


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def fetch_sql_rows(folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement over an extract's shared relations and return the sorted rows."""
    return _sorted_tuples(run_sql(folder, with_shared_relations(statement)))


def assert_close(estimate: int, exact: int) -> None:
    """Assert that an estimated count is off by at most 5 percent or 2, whichever is larger."""
    assert abs(estimate - exact) <= max(
        2, 0.05 * exact
    ), f"{estimate} is far from {exact}"


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(spark: SparkSession, query: Callable, folder: str) -> None:
    actual = query(spark, folder).toArrow()
    expected = run_sql(folder, build_query_sql(query))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_sorted_tuples(actual), _sorted_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_keys = [(0, 0) if v is None or isinstance(v, float) else (1, v) for v in row]
    float_keys = [f"{v:+025.6f}" if isinstance(v, float) else "" for v in row]
    return exact_keys, float_keys


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
