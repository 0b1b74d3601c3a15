"""Prefilter a corpus to the spans that need suffix sorting, without missing any duplicates.

Every window of the duplicate length has an *anchor*: the half window starting at the minimum-hash
position in its first half (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Equal windows
have equal anchors. Consecutive windows that share an anchor form a *segment* and are all distinct.
Identical segments are collapsed into one, regardless of the number of copies. A remaining segment
needs sorting only if a different segment has the same anchor, since nothing else can match it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    run_start_mask,
    dense_ranks,
    concat_ranges,
    hash_slices,
)
from tillhouse.llm.blocks import (
    Arrays,
    Ranking,
    SortSizes,
    pack,
    sample_sort,
    store_blocks,
)
from tillhouse.llm.documents import KEY_BYTES, document_key
from tillhouse.llm.tasks import map_batches, iter_text_batches
from tillhouse.session import MaterializedSteps

SPAN_SCHEMA = "key binary, start int, end int"

_HASH_BATCH_BYTES = 64 * 1024
# Split spans at multiples of this size so that even a single huge text is spread over many blocks.
_SPAN_BYTES = 64 * 1024


def find_candidate_spans(
    docs: DataFrame, length: int, sizes: SortSizes, steps: MaterializedSteps
) -> DataFrame:
    """Return materialized byte spans, by document ``key``, covering all duplicate windows.

    Windows are ``length`` bytes long. Spans flagged ``collapsed`` consist of duplicate segments;
    the others still need suffix sorting.
    """
    keyed_texts = docs.select(document_key(), col("text").cast("binary"))
    with MaterializedSteps() as local_steps:
        sort = partial(sample_sort, order=dense_ranks, sizes=sizes, steps=local_steps)
        segment_blocks = map_batches(
            keyed_texts, partial(_build_segment_blocks, length=length), "payload binary"
        )
        segment_blocks = store_blocks(segment_blocks, local_steps)
        content_ranking = sort(segment_blocks, lambda block: block[-2:])
        collapsed = store_blocks(
            content_ranking.to_blocks(segment_blocks, _collapse_duplicate_segments),
            local_steps,
        )
        local_steps.release(segment_blocks)
        anchor_ranking = sort(collapsed, lambda block: block[-1:])
        build_spans = partial(_build_candidate_spans, length=length)
        return steps.store(
            anchor_ranking.to_rows(
                collapsed, build_spans, f"{SPAN_SCHEMA}, collapsed boolean"
            )
        )


def take_keys(keys: np.ndarray, indices: np.ndarray) -> pa.Array:
    """Return the document keys at ``indices`` from a buffer of concatenated fixed-width keys."""
    return (
        RaggedArray(keys, np.arange(0, len(keys) + 1, KEY_BYTES))
        .to_binary()
        .take(indices)
    )


def _build_segment_blocks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple]:
    for batch in batches:
        segments = [
            _split_into_segments(texts, length)
            for texts in iter_text_batches(batch["text"], _HASH_BATCH_BYTES)
        ]
        keys = RaggedArray.of_binary(batch["key"]).values
        yield ([pack([keys, *map(np.concatenate, zip(*segments))])],)


def _split_into_segments(texts: RaggedArray, length: int) -> Arrays:
    """Return segment counts per text, and each segment's window count, anchor and content hashes."""
    n_positions = (length + 1) // 2
    anchor_bytes = length - n_positions + 1
    data = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    ngrams = np.ndarray(len(texts.values), "<u8", data, strides=1)
    ngrams = ngrams & np.uint64(256 ** min(8, anchor_bytes) - 1)

    # Pack the position into the low 32 bits so the minimum identifies the leftmost smallest hash.
    min_hashes = ngrams * HASH_MULTIPLIER & np.uint64(2**64 - 2**32) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    width = 1
    while width < n_positions:
        step = min(width, n_positions - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    window_starts = concat_ranges(
        texts.offsets[:-1], np.maximum(texts.lengths - length + 1, 0)
    )
    anchors = min_hashes.astype(np.uint32)[window_starts]
    boundaries = np.flatnonzero(run_start_mask(anchors))
    starts = window_starts[boundaries]
    sizes = np.diff(boundaries, append=len(window_starts))
    anchors = anchors[boundaries]
    return (
        np.diff(np.searchsorted(starts, texts.offsets)),
        sizes,
        hash_slices(data, anchors, anchors + anchor_bytes),
        hash_slices(data, starts, starts + sizes + length - 1),
    )


def _collapse_duplicate_segments(block: Arrays, content_ranking: Ranking) -> Arrays:
    keys, counts, sizes, anchors, _ = block
    is_first = content_ranking.leading()
    return keys, counts, sizes, content_ranking.tied(), is_first, anchors[is_first]


def _build_candidate_spans(
    block: Arrays, anchor_ranking: Ranking, length: int
) -> Arrays:
    keys, counts, sizes, is_duplicate, is_first, _ = block
    shares_anchor = np.zeros(len(sizes), bool)
    shares_anchor[is_first.view(bool)] = anchor_ranking.tied()

    segments = RaggedArray.of_lengths(sizes, counts)
    doc_indices = segments.owners()
    window_offsets = RaggedArray.of_lengths(sizes, sizes).offsets
    starts = window_offsets[:-1] - window_offsets[segments.offsets[doc_indices]]
    boundaries = np.flatnonzero(
        run_start_mask(doc_indices) | run_start_mask(starts // _SPAN_BYTES)
    )
    chunks = RaggedArray(sizes, np.append(boundaries, len(sizes)))

    (first, end), (shared_first, shared_end) = chunks.runs(
        is_duplicate.view(bool)
    ), chunks.runs(shares_anchor)
    first = np.append(first.values, shared_first.values)
    last = np.append(end, shared_end) - 1
    return (
        take_keys(keys, doc_indices[first]),
        starts[first],
        starts[last] + sizes[last] + length - 1,
        np.arange(len(first)) < len(end),
    )
