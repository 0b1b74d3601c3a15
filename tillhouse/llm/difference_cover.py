"""Distributed suffix sorting using the DC3 (difference cover modulo 3) algorithm.

See Kärkkäinen, Sanders and Burkhardt (JACM 2006), and Kulla and Sanders (2007) for the parallel
version. Suffixes at positions 1 and 2 modulo 3 form the *sample*. Their leading triples are sorted
and given lexicographic names, and the suffixes of this reduced string are sorted recursively. Any
two suffixes both fall in the sample after a shift of at most two symbols, so all suffixes can be
merged by comparing a few symbols and one rank. Every sort is a sample sort over all blocks.

Suffixes are ordered by their first ``depth`` symbols and tie if and only if those are equal. The
depth is divided by three at each level, so the number of levels is independent of the text size,
and comparisons never read across a block boundary.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import dense_ranks
from tillhouse.llm.blocks import (
    Arrays,
    Ranking,
    SortResult,
    SortSizes,
    map_blocks,
    pack,
    sample_sort,
    store_blocks,
)
from tillhouse.session import MaterializedSteps

# Prefixes up to this length are no wider than a merge record, so they are sorted directly.
_DIRECT_DEPTH = 6


@contextmanager
def sorted_suffixes(
    blocks: DataFrame, depth: int, sizes: SortSizes, of_bytes: bool = True
) -> Iterator[SortResult]:
    """Sort the selected suffixes of materialized blocks. The result is valid only inside the context.

    A block's first two arrays are its symbols and a mask of the selected start positions. Each
    selected suffix must have at least ``depth`` symbols within the block.
    """
    with MaterializedSteps() as steps:
        sort = partial(sample_sort, sizes=sizes, steps=steps)
        if depth <= _DIRECT_DEPTH:
            yield sort(blocks, partial(_extract_prefixes, depth=depth), dense_ranks)
            return

        # Number of triples that fit within the depth even after a shift of two symbols.
        num_triples = (depth - 2) // 3
        if of_bytes:
            reduced = map_blocks(blocks, _name_triples_by_value)
        else:
            reduced = sort(blocks, _sample_triples, dense_ranks).to_blocks(
                blocks, _name_triples_by_rank
            )
        reduced = store_blocks(reduced, steps)
        with sorted_suffixes(
            reduced, num_triples, sizes, of_bytes=False
        ) as sorted_sample:
            ranked = store_blocks(
                sorted_sample.to_blocks(blocks, _with_sample_ranks), steps
            )
        steps.release(reduced)
        yield sort(
            ranked,
            partial(_build_merge_records, depth=depth, covered=3 * num_triples),
            _compute_merged_ranks,
        )


def _extract_prefixes(block: Arrays, depth: int) -> Arrays:
    symbols = block[0]
    starts = np.flatnonzero(block[1])
    return [symbols[shift:][starts] for shift in range(depth)]


def _values_at_sample_positions(values: np.ndarray, shift: int = 0) -> np.ndarray:
    """Return values at offset ``shift`` from each sample position with a full triple, residue 1 first."""
    shifted = values[shift : len(values) - 2 + shift]
    return np.concatenate([shifted[1::3], shifted[2::3]])


def _required_sample_mask(selected: np.ndarray) -> np.ndarray:
    """Return a mask of the sample suffixes that start at most two symbols into a selected suffix."""
    return _values_at_sample_positions(
        selected | np.roll(selected, 1) | np.roll(selected, 2)
    ).astype(bool)


def _sample_triples(block: Arrays) -> Arrays:
    return [_values_at_sample_positions(block[0], shift) for shift in range(3)]


def _name_triples_by_rank(block: Arrays, triple_ranking: Ranking) -> Arrays:
    return triple_ranking.ranks(), _required_sample_mask(block[1])


def _name_triples_by_value(block_id: int, block: Arrays) -> Iterator[tuple]:
    """Encode each byte triple as an order-preserving integer, which avoids a shuffle."""
    first, second, third = (
        column.astype(np.uint32) for column in _sample_triples(block)
    )
    yield [block_id], [
        pack([first << 16 | second << 8 | third, _required_sample_mask(block[1])])
    ]


def _with_sample_ranks(block: Arrays, sample_ranking: Ranking) -> Arrays:
    return block[0], block[1], sample_ranking.ranks()


def _build_merge_records(block: Arrays, depth: int, covered: int) -> Arrays:
    """Build a record per selected suffix: its residue, the ranks of its first two sample suffixes,
    its first two symbols, and the symbols beyond the ``covered`` length that a rank represents.
    """
    symbols, selected, ranks = block
    rank_by_position = np.zeros(len(symbols), ranks.dtype)
    rank_by_position[
        _values_at_sample_positions(np.arange(len(symbols)))[
            _required_sample_mask(selected)
        ]
    ] = ranks
    starts = np.flatnonzero(selected)
    residues = (starts % 3).astype(np.uint8)
    return [
        residues,
        rank_by_position[starts + (residues == 0)],
        rank_by_position[starts + 2 - (residues == 1)],
        *(symbols[shift:][starts] for shift in (0, 1, *range(covered, depth))),
    ]


def _compute_merged_ranks(records: Arrays) -> np.ndarray:
    """Rank each suffix by the number of strictly smaller suffixes in ``records``.

    Each shift moves two of the three residue classes into the sample, so those two can be merged.
    A suffix takes part in two merges, which count its own class twice and each other class once.
    """
    residues, first_ranks, second_ranks, *symbols = records
    heads, tails = symbols[:2], symbols[2:]
    doubled_ranks = np.zeros(len(residues), np.int64)
    for shift, sample_ranks in enumerate(
        [first_ranks, np.where(residues == 0, first_ranks, second_ranks), second_ranks]
    ):
        indices = np.flatnonzero(residues != -shift % 3)
        sort_key = [*heads[:shift], sample_ranks, *tails[shift:]]
        ranks = dense_ranks(column[indices] for column in sort_key)
        bins = 2 * ranks + (residues[indices] == (1 - shift) % 3)
        counts = np.bincount(bins, minlength=2 * len(indices)).reshape(-1, 2)
        num_smaller = (counts.cumsum(axis=0) - counts).ravel()
        doubled_ranks[indices] += num_smaller[bins] + 2 * num_smaller[bins ^ 1]
    return doubled_ranks // 2
