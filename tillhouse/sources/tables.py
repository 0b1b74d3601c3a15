"""Tables stored as plain Parquet directories, compatible with any Parquet reader::

    silver/event_date=2024-01-15/part-....parquet
    silver/event_date=2024-02-10/part-....parquet

Spark writes to a hidden temporary directory, which is then swapped in. A job can therefore read the
table it overwrites, and a failed job leaves the table unchanged. Tables are not versioned: the
directory contents are the current state, and only one writer at a time is supported.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import ExitStack
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from tillhouse.functions.numbers import finite_or_null
from tillhouse.schemas import AMOUNT_COLUMNS, struct_of
from tillhouse.session import file_stream_reader, tune_for_small_files, limit_split_size
from tillhouse.sources.files import Folder
from tillhouse.sources.swaps import await_swap, begin_swap, finish_swap, was_appended

log = logging.getLogger(__name__)

Day = date | None
"""A date partition value. Rows with a null date go in a separate partition."""

FILE_ROWS = 50_000
"""Number of rows that justifies a separate file, regardless of the partition's total size."""

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Avoids merging every Parquet footer on read, and preserves the schema of an empty table.
_SCHEMA_FILE = "_schema.json"


class Totals(NamedTuple):
    """Control totals: the row count and the sum of finite amounts, if any."""

    row_count: int
    amount: float | None

    @staticmethod
    def of(df: DataFrame) -> list[Column]:
        """Return the aggregate expressions for ``row_count`` and ``amount``."""
        amounts = [
            finite_or_null(col(name)) for name in AMOUNT_COLUMNS if name in df.columns
        ]
        amount = coalesce(*amounts, lit(None).cast("double"))
        return [count("*").alias("row_count"), F.sum(amount).alias("amount")]


class Table:
    """A Parquet table, optionally partitioned by date and sorted within each file.

    Writes return the number of rows written, as observed by the write job. They control file sizes
    by shuffling on the date, unless ``as_is`` indicates the caller already partitioned the data.
    ``totals`` holds the last write's metrics if it produced the entire table, and None otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self.totals: Totals | None = None

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def exists(self) -> bool:
        await_swap(self.folder)
        return self.folder.holds(_SCHEMA_FILE) or bool(self.folder.names())

    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        if not self.folder.holds(_SCHEMA_FILE):
            return self.spark.read.option("mergeSchema", True).parquet(self.path).schema
        return StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))

    def dates(self) -> set[Day]:
        """Return the partition dates that have files. Unpartitioned files map to None."""
        return set(map(self.day_of, self.folder.names()))

    def day_of(self, path: str) -> Day:
        """Parse the partition date from a path relative to the table root."""
        column, _, value = path.partition("/")[0].rpartition("=")
        if column != (self.partition_by or ""):
            raise ValueError(f"{self.path} is partitioned by {column or 'nothing'}")
        return (
            date.fromisoformat(value) if column and value != _NULL_PARTITION else None
        )

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the input files of a ``read`` result, relative to the table root."""
        return ["/".join(path.split("/")[-self._depth :]) for path in df.inputFiles()]

    def file_column(self) -> Column:
        """Return the table-relative input file path for each row of a ``read`` result."""
        return substring_index("_metadata.file_path", "/", -self._depth)

    def read(self, dates: Collection[Day] | None = None) -> DataFrame:
        """Read the table, or only ``dates``. Consume the result before its files are replaced."""
        schema = self.schema()
        partitions = {name: self.day_of(name) for name in self.folder.names()}
        selected = [
            name for name, day in partitions.items() if dates is None or day in dates
        ]
        return self._scan(
            schema,
            [""] if partitions and len(selected) == len(partitions) else selected,
        )

    def read_files(self, paths: Collection[str]) -> DataFrame:
        return self._scan(self.schema(), paths)

    def read_stream(self) -> DataFrame:
        """Stream rows from new files. Rewritten rows are emitted again."""
        schema = self.schema()
        read_schema = StructType(
            sorted(schema, key=lambda field: field.name == self.partition_by)
        )
        # Files only go missing when rewritten, in which case the stream reads their replacements.
        reader = (
            file_stream_reader(self.spark)
            .schema(read_schema)
            .option("ignoreMissingFiles", True)
        )
        return reader.parquet(self.path).select(*schema.names)

    def recover(self) -> None:
        """Complete a write that was interrupted mid-swap. Jobs call this before writing."""
        finish_swap(self.folder)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self.recover()
        if not self.exists():
            self.append(self._scan(schema, ()))

    def append(
        self, df: DataFrame, *, once: str | None = None, as_is: bool = False
    ) -> int:
        """Append rows, creating the table or adding new columns as needed.

        ``once`` is an idempotency key: later appends with the same key are no-ops.
        """
        return (
            0 if once and self.has_appended(once) else self._write(df, as_is, once=once)
        )

    def append_scan(self, df: DataFrame) -> int:
        """Append rows, skipping the shuffle if they are already clustered by date.

        Rows count as clustered if their tasks would write few files per date, or reasonably large
        files. ``df`` should be cheap to scan twice.
        """
        if not self.partition_by:
            return self.append(df)
        with limit_split_size(df.sparkSession):
            day = struct(self.partition_by).alias("day")
            file_groups = df.select(spark_partition_id().alias("task"), day).groupBy(
                "task", "day"
            )
            aggs = (
                count("*"),
                count_distinct("day"),
                count_distinct("task"),
                F.sum("count"),
            )
            file_count, date_count, task_count, row_count = (
                file_groups.count().agg(*aggs).first()
            )
            # Always shuffle a single task's input, or it would write the files for every date.
            as_is = task_count > 1 and file_count <= max(
                2 * date_count, row_count / FILE_ROWS
            )
            return self.append(df, as_is=as_is)

    def has_appended(self, once: str) -> bool:
        self.recover()
        return was_appended(self.folder, once)

    def overwrite(self, df: DataFrame, *, as_is: bool = False) -> int:
        """Overwrite the table's data and schema."""
        return self._write(df, as_is, lambda old, _: old, widen=False)

    def replace_dates(
        self, df: DataFrame, *, clear: Collection[Day] = (), as_is: bool = False
    ) -> int:
        """Overwrite the date partitions in ``df``, and drop any others listed in ``clear``."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")

        def get_replaced_paths(old: set[str], new: set[str]) -> set[str]:
            return {name for name in old if name in new or self.day_of(name) in clear}

        return self._write(df, as_is, get_replaced_paths)

    def replace_files(self, paths: Collection[str], df: DataFrame) -> int:
        """Replace the given files with ``df``, which the caller has already partitioned."""
        counts = Counter(path.partition("/")[0] for path in paths)
        full_partitions = {
            name for name, n in counts.items() if n == len((self.folder / name).names())
        }
        individual_files = {
            path for path in paths if path.partition("/")[0] not in full_partitions
        }
        return self._write(df, True, lambda *_: full_partitions | individual_files)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance by date so each small partition goes to one task and large ones are split."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    @property
    def _depth(self) -> int:
        return 2 if self.partition_by else 1

    def _scan(self, schema: StructType, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self.spark.read.schema(schema).parquet()
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        with tune_for_small_files(self.spark):
            return reader.parquet(*(f"{self.path}/{path}" for path in paths)).select(
                *schema.names
            )

    def _write(
        self,
        df: DataFrame,
        as_is: bool,
        get_replaced_paths: Callable[
            [set[str], set[str]], set[str]
        ] = lambda old, new: set(),
        widen: bool = True,
        once: str | None = None,
    ) -> int:
        self.recover()
        existing_schema = self.schema() if widen and self.exists() else StructType()
        schema = _merge_schemas(existing_schema, df.schema)
        observation = Observation()
        partition_cols = [self.partition_by] if self.partition_by else []
        df = (df if as_is else self.laid_out(df)).observe(observation, *Totals.of(df))
        if partition_cols or self.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *self.cluster_by)

        with self.folder.draft() as path:
            with ExitStack() as stack:
                if partition_cols:
                    stack.enter_context(tune_for_small_files(df.sparkSession))
                    stack.enter_context(limit_split_size(df.sparkSession))
                df.write.partitionBy(*partition_cols).parquet(path)
            temp_dir = Folder(self.spark, path)
            existing_paths = set(self.folder.names())
            replaced_paths = get_replaced_paths(existing_paths, set(temp_dir.names()))
            if schema != existing_schema:
                temp_dir.write_text(_SCHEMA_FILE, schema.json())
                replaced_paths = replaced_paths | set(
                    filter(self.folder.holds, [_SCHEMA_FILE])
                )
            self._publish(temp_dir, replaced_paths, once)
        totals = Totals(**observation.get)
        self.totals = totals if existing_paths <= replaced_paths else None
        log.info("wrote %d rows to %s", totals.row_count, self.path)
        return totals.row_count

    def _publish(
        self, temp_dir: Folder, replaced_paths: Iterable[str], once: str | None
    ) -> None:
        begin_swap(self.folder, temp_dir, replaced_paths, once)
        finish_swap(self.folder)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Fails if a column's type has changed."""
    types = {field.name: field.dataType for field in existing}
    for field in incoming.toNullable():
        expected_type = types.setdefault(field.name, field.dataType).simpleString()
        if expected_type != field.dataType.simpleString():
            raise ValueError(
                f"{field.name} is {expected_type}, not {field.dataType.simpleString()}"
            )
    return struct_of(**types)
