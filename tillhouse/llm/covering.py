"""Covering LSH for linking 64-bit fingerprints within a Hamming radius, with no false negatives.

For any ``radius`` bits, a covering family of masks (Pagh, SODA 2016) contains a mask that excludes
them all. Two fingerprints within the radius therefore match under some mask and share a bucket.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.llm.tasks import map_batches, map_groups
from tillhouse.llm.union_find import build_star_edges
from tillhouse.operators.fan_out import repartition_by_keys
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import MaterializedSteps

MAX_RADIUS = 8


@lru_cache(maxsize=4096)
def covering_masks(radius: int, fixed_bits: int = 0) -> np.ndarray:
    """Return the 2^(radius + 1) - 1 masks for fingerprints known to match on ``fixed_bits``.

    Each remaining bit is assigned a non-zero vector of radius + 1 bits and is set in the mask of
    every vector with which its inner product is odd. Any ``radius`` vectors have a non-zero vector
    orthogonal to them all. Unit vectors are assigned first so that every mask gains a bit.
    """
    vectors = np.random.default_rng(radius).permutation(np.arange(1, 2 << radius))
    assignments = vectors[np.argsort(np.bitwise_count(vectors) > 1, kind="stable")]
    free_bits = np.array(
        [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], np.uint64
    )
    parity = (
        np.bitwise_count(vectors[:, None] & np.resize(assignments, len(free_bits))) & 1
    )
    return (parity * free_bits).sum(axis=1, dtype=np.uint64).view(np.int64) | fixed_bits


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    steps: MaterializedSteps,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``radius``.

    Buckets larger than ``max_bucket`` are split recursively on the bits in which their members can
    still differ. Each split halves those bits without losing any pair, so comparisons per member
    stay bounded even for a very large cluster of near-duplicates.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    # A bucket larger than 2^radius varies in more than ``radius`` bits, so splitting makes progress.
    members = _split_into_small_buckets(
        fingerprints, radius, steps, max(max_bucket, 1 << radius)
    )
    members = reduce(DataFrame.unionByName, members).select("bucket", "fingerprint")
    find_edges = partial(_find_edges_in_buckets, radius=radius)
    return map_groups(members, "bucket", find_edges, "a long, b long", together=50_000)


def _split_into_small_buckets(
    fingerprints: DataFrame, radius: int, steps: MaterializedSteps, max_bucket: int
) -> Iterator[DataFrame]:
    pending = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ).distinct()
    refine_masks = partial(_refine_masks, radius=radius)
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    while True:
        pending = steps.store(repartition_by_keys(pending, "fingerprint"))
        members = map_batches(pending, refine_masks, "fingerprint long, mask long")
        members = members.withColumn("bucket", bucket)
        bucket_sizes = members.groupBy("mask", "bucket").count()
        oversized = steps.store(
            bucket_sizes.where(col("count") > max_bucket).drop("count")
        )
        if oversized.isEmpty():
            yield members
            return
        oversized = broadcast_if_small(oversized)
        yield members.join(oversized, oversized.columns, "left_anti")
        pending = members.join(oversized, oversized.columns, "left_semi")


def _refine_masks(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[tuple]:
    for batch in batches:
        parent_masks, inverse = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        masks = np.stack(
            [covering_masks(radius, mask) for mask in parent_masks.tolist()]
        )[inverse]
        yield np.repeat(batch["fingerprint"].to_numpy(), masks.shape[1]), masks.ravel()


def _find_edges_in_buckets(members: pa.Table, radius: int) -> Iterator[tuple]:
    """Compare all pairs within each bucket, using one vectorized pass per row offset."""
    buckets = members["bucket"].to_numpy()
    fingerprints = members["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    active, offset = np.arange(len(buckets)), 0
    edges = np.empty((2, 0), np.int64)
    while len(active):
        offset += 1
        active = active[active + offset < bucket_ends[active]]
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= radius
        ]
        edges = np.hstack(
            [edges, [fingerprints[matches], fingerprints[matches + offset]]]
        )
        if edges.shape[1] > 2 * len(buckets):
            edges = np.array(build_star_edges(*edges))
    yield build_star_edges(*edges)
