"""Bin packing of documents into training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose
size depends only on the capacity. The plan is global to the corpus, and each piece is assigned a
position based on its rank among pieces of the same length.
"""

import bisect
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    reduce,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import RaggedArray, concat_ranges
from tillhouse.llm.documents import unwrap_documents
from tillhouse.llm.tasks import map_batches, iter_text_batches
from tillhouse.llm.tokens import ENCODING_BATCH_BYTES, Vocabulary
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import materialize


class Placement(NamedTuple):
    """Assigns pieces of one length with ranks in ``[first_rank, end_rank)`` to consecutive
    sequences from ``first_sequence``, ``each`` per sequence, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, which holds little-endian
    unsigned 32-bit integers. Only documents longer than ``capacity`` are split: the first piece
    holds the remainder and the rest are full.

    Null or empty text produces one piece containing only ``end_id``. Null ids are preserved,
    duplicate rows are split independently, other columns are ignored, and empty input returns no
    rows.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_batches(batch["text"], ENCODING_BATCH_BYTES):
                ids = vocabulary.encode(texts, end_id)
                n_pieces = -(-ids.lengths // capacity)
                doc_idx = np.repeat(np.arange(len(ids)), n_pieces)
                piece_idx = concat_ranges(0, n_pieces)
                ends = ids.lengths[doc_idx] - capacity * (
                    n_pieces[doc_idx] - 1 - piece_idx
                )
                lengths = np.minimum(ends, capacity)
                pieces = RaggedArray.of_lengths(ids.values, lengths).to_binary()
                yield doc_ids.take(doc_idx), piece_idx, ends - lengths, lengths, pieces
                doc_ids = doc_ids[len(texts) :]

    df = docs.select("doc_id", col("text").cast("binary"))
    return map_batches(
        df,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both zero-based and gapless.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved. Duplicate rows
    get separate positions, and pieces of equal length are ordered by a hash of their content.
    """
    row_hash = xxhash64(to_json(struct("*")))
    df = pieces_df.select(struct("*").alias("doc"), "length", row_hash.alias("draw"))
    df = materialize(df)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces_df.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=Placement._fields)
    )
    ranked_df = _rank_within_length(df, math.isqrt(max(histogram.values(), default=1)))
    relative_rank = col("rank") - col("first_rank")
    joined_df = ranked_df.join(broadcast_if_small(plan), "length")
    return unwrap_documents(
        joined_df.where((relative_rank >= 0) & (col("rank") < col("end_rank"))),
        sequence_id=col("first_sequence")
        + call_function("div", relative_rank, col("each")),
        offset=col("first_offset") + relative_rank % col("each") * col("length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing its pieces' ``doc_ids`` and ``lengths``."""
    piece = struct("offset", "doc_id", "length", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    return sequences_df.select(
        "sequence_id",
        reduce("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("all.doc_id").alias("doc_ids"),
        col("all.length").alias("lengths"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths.

    A sequence holds at most two pieces longer than a third of the capacity. The longest of these
    is paired with the longest that still fits, which maximises the number of pairs. Shorter pieces
    are then packed by best-fit decreasing, opening a new sequence when no gap is large enough.
    """
    packer = _Packer(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths[
            : bisect.bisect_right(large_lengths, capacity - longest)
        ][-2:]
        available = [
            length
            for length in candidates
            if packer.waiting(length) > (length == longest)
        ]
        pattern = Counter([longest, *available[-1:]])
        packer.start_sequences(pattern)
        for length in pattern:
            if not packer.waiting(length):
                del large_lengths[bisect.bisect_left(large_lengths, length)]
    for length in sorted(histogram, reverse=True):
        while packer.waiting(length):
            packer.fill_tightest_gaps(length)
    return packer.placements


class _Packer:
    """Tracks groups of identically packed sequences as (free tokens, first sequence, count)."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._gaps: list[tuple[int, int, int]] = []
        self._sequences = 0

    def waiting(self, length: int) -> int:
        return self._histogram[length] - self._placed[length]

    def start_sequences(self, pattern: Mapping[int, int]) -> None:
        """Open as many sequences as possible using ``pattern``, a map of length to piece count."""
        count = min(
            self.waiting(length) // per_seq for length, per_seq in pattern.items()
        )
        free_tokens = self._capacity
        for length, per_seq in pattern.items():
            free_tokens = self._put(
                length, per_seq, free_tokens, self._sequences, count
            )
        bisect.insort(self._gaps, (free_tokens, self._sequences, count))
        self._sequences += count

    def fill_tightest_gaps(self, length: int) -> None:
        """Fill best-fit gaps in bulk, since a gap stays the best fit while another piece fits."""
        best_fit_idx = bisect.bisect_left(self._gaps, (length,))
        if best_fit_idx == len(self._gaps):
            self.start_sequences(
                {length: min(self._capacity // length, self.waiting(length))}
            )
            return
        free_tokens, first_seq, count = self._gaps.pop(best_fit_idx)
        per_seq = min(free_tokens // length, self.waiting(length))
        n_used = min(count, self.waiting(length) // per_seq)
        bisect.insort(
            self._gaps,
            (
                self._put(length, per_seq, free_tokens, first_seq, n_used),
                first_seq,
                n_used,
            ),
        )
        if n_used < count:
            bisect.insort(self._gaps, (free_tokens, first_seq + n_used, count - n_used))

    def _put(
        self, length: int, per_seq: int, free_tokens: int, first_seq: int, count: int
    ) -> int:
        """Record a placement and return the remaining capacity of each of its sequences."""
        rank = self._placed[length]
        self._placed[length] += per_seq * count
        offset = self._capacity - free_tokens
        self.placements.append(
            Placement(length, rank, self._placed[length], first_seq, per_seq, offset)
        )
        return free_tokens - per_seq * length


def _rank_within_length(df: DataFrame, n_salts: int) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting to avoid skew. If ``n_salts`` is the
    square root of the largest group's size, window partitions hold at most about that many rows.
    """
    df = df.withColumn("salt", pmod("draw", lit(n_salts)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts_df = df.groupBy("length", "salt").count()
    offsets_df = counts_df.select(
        "length", "salt", (running_total - col("count")).alias("earlier")
    )
    row_num = row_number().over(Window.partitionBy("length", "salt").orderBy("draw"))
    return df.join(offsets_df, ["length", "salt"]).withColumn(
        "rank", col("earlier") + row_num - 1
    )
