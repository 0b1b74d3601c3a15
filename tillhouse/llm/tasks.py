"""Helpers for running this package's NumPy code in Spark tasks on bounded-size batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillhouse.llm.arrays import RaggedArray, run_start_mask
from tillhouse.session import shared_folder
from tillhouse.sources.files import Folder

BATCH_BYTES = 1024 * 1024
BATCH_TEXTS = 4096

_MAX_RETAINED_BYTES = 32 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_configured_contexts: WeakSet[SparkContext] = WeakSet()


def iter_text_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[RaggedArray]:
    """Iterate over a binary column in batches, treating nulls as empty and never splitting a text."""
    return RaggedArray.of_binary(texts).batches(max_bytes, BATCH_TEXTS)


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[RaggedArray], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
    text_column: str = "text",
) -> Column:
    """Return a column computed by applying ``func`` to UTF-8 batches of ``text_column``."""
    _configure_session(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            func(batch).cast(arrow_type)
            for batch in iter_text_batches(texts, max_bytes)
        ]
        _release_arrow_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        docs[text_column].cast("binary")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields output batches as lists of columns."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_arrow_memory()

    return df.mapInArrow(process_partition, output_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Sequence]],
    output_schema: str,
    order: Sequence[str] = (),
    together: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Shuffle rows by an integer key and apply ``func`` to each group. Group size must be bounded.

    Small groups are batched in key order until they reach ``together`` rows or exceed the buffer
    size limit. For a few large groups with consecutive keys, set ``partitions`` to distribute them
    round-robin across that many partitions.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for groups in _iter_complete_groups(batches, key, together):
            yield from func(groups)

    if partitions:
        df = df.repartitionById(partitions, col(key).cast("int"))
    else:
        df = df.repartition(key)
    return map_batches(
        df.sortWithinPartitions(key, *order), apply_to_groups, output_schema
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    buffer, row_count, last_key = [], 0, None
    for batch in filter(len, batches):
        if sum(chunk.nbytes for chunk in buffer) > _MAX_RETAINED_BYTES:
            row_count = min_rows
        keys = batch[key].to_numpy()
        is_group_start = run_start_mask(keys)
        is_group_start[0] = keys[0] != last_key
        boundaries = np.flatnonzero(is_group_start)
        offset = 0
        while (
            index := np.searchsorted(boundaries, offset + min_rows - row_count)
        ) < len(boundaries):
            yield pa.Table.from_batches([*buffer, batch[offset : boundaries[index]]])
            buffer, row_count, offset = [], 0, boundaries[index]
        buffer.append(batch[offset:])
        row_count = row_count + len(batch) - offset
        last_key = keys[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _release_arrow_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this library to executors in case it is not installed."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    package_dir = Path(__file__).parent.parent
    if spark.sparkContext in _configured_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for path in package_dir.rglob("*.py"):
            archive.write(path, path.relative_to(package_dir.parent))
    folder = Folder(spark, Folder(spark, shared_folder(spark)).temporary_path("code"))
    name = f"tillhouse-{uuid.uuid4().hex}.zip"
    folder.create_file(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.full_path()}/{name}")
    _configured_contexts.add(spark.sparkContext)
