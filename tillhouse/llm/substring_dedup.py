"""Exact substring deduplication: remove all long repeated strings (Lee et al., ACL 2022).

Suffixes with a common prefix are adjacent in a suffix array, so a window is duplicated if and only
if its suffix shares that prefix with an adjacent one. ``stretches`` first collapses duplicates and
filters out text that cannot match, then ``difference_cover`` sorts the remaining suffixes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from tillhouse.llm.arrays import RaggedArray, concat_ranges
from tillhouse.llm.blocks import Arrays, Ranking, SortSizes, pack, store_blocks
from tillhouse.llm.difference_cover import sorted_suffixes
from tillhouse.llm.documents import unwrap_documents, wrap_documents
from tillhouse.llm.stretches import SPAN_SCHEMA, take_keys, find_candidate_spans
from tillhouse.llm.tasks import map_batches
from tillhouse.session import MaterializedSteps, materialize


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Remove all bytes covered by a ``length``-byte substring that occurs more than once.

    Every occurrence is removed, including overlapping ones and those within a single text. Matches
    are found on the original input and never cross documents. ``removed_spans`` lists the maximal
    ranges of removed UTF-8 bytes as ``start`` and ``end``, ``n_bytes`` is the original size and
    ``kept_bytes`` holds the exact remaining bytes. ``text`` is decoded from those bytes, with a
    replacement character wherever a span splits a character. Existing columns with these names are
    overwritten and all others are preserved.

    Null text is treated as empty, and its ``text`` stays null. IDs may be null. Duplicate rows
    match each other. Long texts are not truncated, and empty input gives empty output.
    """
    with_spans = wrap_documents(docs).join(
        find_duplicate_spans(docs, length, sizes), "key", "left"
    )
    with_spans = with_spans.withColumns(
        {
            "bytes": coalesce(col("doc.text").cast("binary"), lit(b"")),
            "starts": coalesce("starts", array()),
            "ends": coalesce("ends", array()),
        }
    )
    n_bytes = octet_length("bytes")
    # array_join only accepts strings, and casting binary to string preserves the bytes.
    retained_parts = zip_with(
        array_prepend("ends", 0),
        array_append("starts", n_bytes),
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    return unwrap_documents(
        with_spans.withColumn("kept", array_join(retained_parts, "")),
        text=when(isnotnull("doc.text"), make_valid_utf8("kept")),
        kept_bytes=col("kept").cast("binary"),
        removed_spans=arrays_zip(
            col("starts").alias("start"), col("ends").alias("end")
        ),
        n_bytes=n_bytes.cast("long"),
    )


def find_duplicate_spans(docs: DataFrame, length: int, sizes: SortSizes) -> DataFrame:
    """Return duplicate span ``starts`` and ``ends`` for each document ``key`` that has any."""
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    with MaterializedSteps() as steps:
        candidates = find_candidate_spans(docs, length, sizes, steps)
        excerpts = steps.store(
            _group_spans_by_document(candidates.where(~col("collapsed")))
        )
        text = col("doc.text").cast("binary").alias("text")
        excerpts = (
            wrap_documents(docs)
            .join(excerpts, "key")
            .select("key", text, "starts", "ends")
        )
        build_blocks = partial(
            _build_span_blocks, length=length, block_bytes=2 * sizes.records
        )
        blocks = store_blocks(
            map_batches(excerpts, build_blocks, "payload binary"), steps
        )
        with sorted_suffixes(blocks, length, sizes) as suffixes:
            matched = suffixes.to_rows(
                blocks, partial(_find_matching_spans, length=length), SPAN_SCHEMA
            )
            spans = matched.unionByName(candidates.where("collapsed").drop("collapsed"))
            return materialize(
                _merge_overlapping_spans(_group_spans_by_document(spans))
            )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    spans = spans.groupBy("key").agg(sorted_spans["start"], sorted_spans["end"])
    return spans.toDF("key", "starts", "ends")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. With starts and ends sorted independently, there is a
    gap between an end and the next start if and only if that start is greater."""
    spans = spans.select("key", "starts", sort_array("ends")).toDF("key", "low", "high")
    starts = F.filter(
        "low", lambda start, i: coalesce(get("high", i - 1) < start, lit(True))
    )
    ends = F.filter("high", lambda end, i: coalesce(get("low", i + 1) > end, lit(True)))
    return spans.select("key", starts.alias("starts"), ends.alias("ends"))


def _build_span_blocks(
    batches: Iterator[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[tuple]:
    """Yield blocks of span bytes, a window-start mask, and each span's key, offset and size."""
    for keys, texts, starts, ends in (batch.columns for batch in batches):
        doc_indices = starts.value_parent_indices().to_numpy()
        texts = RaggedArray.of_binary(texts)
        starts = starts.flatten().to_numpy()
        sizes = ends.flatten().to_numpy() - starts
        block_ids = np.cumsum(sizes) // block_bytes
        for chunk in np.split(
            np.arange(len(sizes)), np.flatnonzero(np.diff(block_ids)) + 1
        ):
            data = texts.values[
                concat_ranges(
                    texts.offsets[doc_indices[chunk]] + starts[chunk], sizes[chunk]
                )
            ]
            window_mask = concat_ranges(-sizes[chunk], sizes[chunk]) <= -length
            doc_keys = RaggedArray.of_binary(keys.take(doc_indices[chunk])).values
            yield ([pack([data, window_mask, doc_keys, starts[chunk], sizes[chunk]])],)


def _find_matching_spans(block: Arrays, suffixes: Ranking, length: int) -> Arrays:
    """Return the spans covered by windows that match the prefix of an adjacent suffix."""
    data, window_mask, keys, starts, sizes = block
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[window_mask.view(bool)] = suffixes.tied()
    excerpts = RaggedArray.of_lengths(data, sizes)
    run_starts, run_ends = excerpts.runs(is_duplicate)
    excerpt_indices = run_starts.owners()
    shift = starts[excerpt_indices] - excerpts.offsets[excerpt_indices]
    return (
        take_keys(keys, excerpt_indices),
        run_starts.values + shift,
        run_ends + shift + length - 1,
    )
