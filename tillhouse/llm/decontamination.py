"""Detect documents that contain an exact or approximate match of a benchmark item.

The benchmark is indexed in blocks of bounded size. Each block's index is broadcast and texts are
searched map-side, so the corpus is never shuffled or joined, regardless of its size.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    array_size,
    col,
    concat,
    floor,
    octet_length,
    sort_array,
    struct,
)

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.documents import unwrap_documents
from tillhouse.llm.passage_index import PassageIndex, MatchTolerance
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import MaterializedSteps, materialize

_SEARCH_BATCH_BYTES = 2 * 1024 * 1024
_MATCHES_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched ``item_ids`` and their ``least_edits`` to each row.

    ``benchmark`` must have an integer ``item_id`` and a ``text``. Matching ignores case, punctuation
    and whitespace, and every match is verified by exact edit distance. The three output columns
    overwrite existing columns of the same name; all other columns are preserved.

    Texts and items that are null or have no words never match. An item with a null id sets the flag
    but is omitted from ``item_ids``; items with identical text are all listed. Document ids may be
    null, duplicate rows get the same result, and long texts are not truncated. Empty ``docs``
    produces no rows, and an empty ``benchmark`` produces no matches.
    """
    item_ids = sort_array(array_distinct(array_compact("found.item_id")))
    return unwrap_documents(
        _with_benchmark_matches(docs, benchmark, tolerance, block_bytes),
        contaminated=array_size("found") > 0,
        item_ids=item_ids,
        least_edits=array_min("found.edits"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving all columns unchanged."""
    df = _with_benchmark_matches(docs, benchmark, tolerance, block_bytes)
    return unwrap_documents(df.where(array_size("found") == 0))


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> DataFrame:
    """Return each document as a ``doc`` struct, with its benchmark matches in ``found``.

    With multiple blocks, results are materialized after each so a task holds one index at a time.
    """
    blocks = _blocks(benchmark, block_bytes)
    matches = _search_benchmark_items(docs, "text", next(blocks), tolerance)
    df = docs.select(struct("*").alias("doc"), matches.alias("found"))
    materialized = []
    with MaterializedSteps() as steps:
        for items in blocks:
            df = steps.store(df)
            steps.release(*materialized)
            matches, materialized = _search_benchmark_items(
                df, "doc.text", items, tolerance
            ), [df]
            df = df.withColumn("found", concat("found", matches))
        return materialize(df) if materialized else df


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items as one or more Arrow tables, each over ``block_bytes`` by at most one item."""
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("binary"))
    text_bytes = octet_length("text")
    items = items.where(text_bytes > 0)
    num_blocks = math.ceil((items.agg(F.sum(text_bytes)).first()[0] or 0) / block_bytes)
    if num_blocks <= 1:
        yield items.toArrow()
        return
    items = with_running_totals(items.distinct(), ["item_id", "text"], bytes=text_bytes)
    block = floor((col("running_bytes") - 1) / block_bytes)
    items = materialize(items.select("item_id", "text", block.alias("block")))
    for block_id in range(num_blocks):
        yield items.where(col("block") == block_id).toArrow()


def _search_benchmark_items(
    docs: DataFrame, text_col: str, items: pa.Table, tolerance: MatchTolerance
) -> Column:
    index = PassageIndex(items["text"].combine_chunks(), tolerance)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].to_pylist())
    )

    def search(texts: RaggedArray) -> pa.Array:
        index, ids = broadcast_index.value
        results = index.search(texts)
        return pa.array(
            [[(ids[i], edits) for i, edits in hits.items()] for hits in results],
            _MATCHES_TYPE,
        )

    return_type = "array<struct<item_id: long, edits: int>>"
    return apply_text_udf(docs, search, return_type, _SEARCH_BATCH_BYTES, text_col)
