"""MinHash LSH over character shingles, to find similar lines without comparing all pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    RaggedArray,
    run_start_mask,
    combined_hash,
    concat_ranges,
    sliding_window_columns,
)
from tillhouse.llm.characters import code_points
from tillhouse.llm.tasks import map_batches, map_groups, iter_text_batches

# Small enough for a batch's shingles to stay in the CPU cache across all permutations.
_SIGNATURE_BATCH_BYTES = 96 * 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of length ``bands * rows`` over a line's character shingles.

    With the defaults, two lines collide in at least one band with probability 0.996 at a Jaccard
    similarity of 0.8, 0.9998 at 0.85, and about 1 in 50,000 at 0.1.
    """

    shingle_chars: int = 7
    bands: int = 18
    rows: int = 6
    seed: int = 1

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingle_starts(self, lines: RaggedArray) -> RaggedArray:
        counts = lines.lengths - self.shingle_chars + 1
        return RaggedArray.of_lengths(concat_ranges(lines.offsets[:-1], counts), counts)

    def buckets(self, lines: RaggedArray) -> np.ndarray:
        """Return a row of band hashes per line of code points. Each line must contain a shingle."""
        starts = self.shingle_starts(lines)
        hashes = combined_hash(
            sliding_window_columns(lines.values.astype(np.uint64), self.shingle_chars)
        )
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)[starts.values]
        num_perm = self.bands * self.rows
        # Multiplying by an odd number permutes the 32-bit values.
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=num_perm, dtype=np.uint32
        )
        min_hashes = [
            np.minimum.reduceat(hashes * multiplier, starts.offsets[:-1])
            for multiplier in multipliers | 1
        ]
        band_ids = np.repeat(np.arange(self.bands)[:, None], len(lines), axis=1)
        return combined_hash(
            [band_ids, *np.reshape(min_hashes, (self.rows, self.bands, len(lines)))]
        ).T


def find_candidate_buckets(
    lines_df: DataFrame, minhash: MinHash, shards: int
) -> DataFrame:
    """Return ``bucket`` and ``line_hash`` for each ``line`` sharing a band with a different line.

    Nearly all buckets are singletons, so entries are shuffled as packed arrays rather than rows.
    When lines collide within a batch, only one is partitioned by bucket and the rest by their own
    hash. This avoids the skew of sending a hot bucket to a single task. Entries are split into at
    least ``shards`` shards, and each task holds one shard in memory at a time.
    """
    partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = lines_df.select("line_hash", col("line").cast("binary"))
    pack_entries = partial(
        _pack_bucket_entries,
        minhash=minhash,
        shards=(shards // partitions + 1) * partitions,
    )
    entries_df = map_batches(
        df, pack_entries, "shard long, buckets binary, lines binary, shared binary"
    )
    schema = "bucket long, line_hash long"
    return map_groups(entries_df, "shard", _collisions, schema, partitions=partitions)


def _pack_bucket_entries(
    batches: Iterator[pa.RecordBatch], minhash: MinHash, shards: int
) -> Iterator[tuple]:
    for batch in batches:
        hashes, first_indices = np.unique(
            batch["line_hash"].to_numpy(), return_index=True
        )
        has_shingles, buckets = [], []
        for lines in map(
            code_points,
            iter_text_batches(
                batch["line"].take(first_indices), _SIGNATURE_BATCH_BYTES
            ),
        ):
            has_shingles.append(lines.lengths >= minhash.shingle_chars)
            buckets.append(
                minhash.buckets(lines.take(np.flatnonzero(has_shingles[-1])))
            )
        line_hashes = np.repeat(hashes[np.concatenate(has_shingles)], minhash.bands)
        buckets = np.concatenate(buckets).ravel().view(np.int64)
        order = np.argsort(buckets)
        buckets = buckets[order]
        line_hashes = line_hashes[order]

        is_run_start = run_start_mask(buckets)
        shard_ids = (np.where(is_run_start, buckets, line_hashes) >> 32) % shards
        order, sizes = np.argsort(shard_ids), np.bincount(shard_ids)
        columns = (
            buckets[order],
            line_hashes[order],
            _non_singleton_mask(is_run_start)[order],
        )
        packed = (
            RaggedArray.of_lengths(column, sizes[sizes > 0]).to_binary()
            for column in columns
        )
        yield np.flatnonzero(sizes), *packed


def _collisions(entries: pa.Table) -> Iterator[tuple]:
    buckets, line_hashes, has_collision = (
        RaggedArray.of_binary(entries[name].combine_chunks()).values.view(dtype)
        for name, dtype in (
            ("buckets", np.int64),
            ("lines", np.int64),
            ("shared", bool),
        )
    )
    order = np.argsort(buckets)
    order = order[
        has_collision[order] | _non_singleton_mask(run_start_mask(buckets[order]))
    ]
    order = order[
        np.lexsort((~has_collision[order], line_hashes[order], buckets[order]))
    ]
    order = order[run_start_mask(buckets[order]) | run_start_mask(line_hashes[order])]
    order = order[
        has_collision[order] | _non_singleton_mask(run_start_mask(buckets[order]))
    ]
    yield buckets[order], line_hashes[order]


def _non_singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of elements in runs of two or more, given a mask of run starts."""
    return ~(is_run_start & np.roll(is_run_start, -1))
