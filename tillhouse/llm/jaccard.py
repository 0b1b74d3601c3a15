"""Exact Jaccard verification of candidate lines that share a MinHash bucket.

Each bucket's most frequent line is its pivot. Buckets with the same pivot are verified as one
neighbourhood, which avoids shuffling and shingling a line again for every band.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    RaggedArray,
    run_start_mask,
    dense_ranks,
    sliding_window_columns,
)
from tillhouse.llm.characters import code_points
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.rare_shingles import rare_shingle_buckets
from tillhouse.llm.tasks import map_groups
from tillhouse.llm.union_find import build_star_edges
from tillhouse.operators.joins import lookup_join
from tillhouse.session import MaterializedSteps

_BLOCK_BYTES = 512 * 1024
_SHINGLING_BATCH_BYTES = 64 * 1024
_SHINGLE_BATCH_SIZE = 4096

# Regrouping a line by its shingles costs about as much as comparing it with this many probe blocks.
_REGROUPING_COST = 12


def find_jaccard_edges(
    lines: DataFrame,
    members: DataFrame,
    minhash: MinHash,
    threshold: float,
    steps: MaterializedSteps,
    block_lines: int = 512,
) -> DataFrame:
    """Return edges connecting lines in the same bucket with Jaccard similarity >= ``threshold``.

    ``lines`` has ``node`` and ``line``. ``members`` has ``bucket``, ``node``, ``bytes`` and the
    ``precedence`` used to choose pivots. Only enough edges to connect each component are
    returned.

    Oversized neighbourhoods are split into blocks, and each block is verified with the pivot.
    Lines connected to the pivot need no further comparison with each other, so large clusters of
    near-duplicates take linear time. The remaining lines probe every block, or the lines are first
    regrouped by their rare shingles if that is cheaper. Neither strategy loses connectivity.
    """
    lines = lines.select("node", "line")

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tile_id = xxhash64("pivot", "block", "visiting_block").alias("tile")
        rows = lookup_join(tiles.select(tile_id, "pivot", "node"), lines, ["node"])
        connect_tiles = partial(_connect_tiles, minhash=minhash, threshold=threshold)
        schema = "pivot long, node long, root long, adrift boolean"
        return steps.store(
            map_groups(rows, "tile", connect_tiles, schema, ["node"], together=1000)
        )

    def generate_edges(members: DataFrame, is_regrouped: bool) -> Iterator[DataFrame]:
        neighbours = steps.store(
            _assign_blocks(_build_neighbourhoods(members), "block", block_lines)
        )
        yield (edges := verify_tiles(_build_pivot_tiles(neighbours)))

        oversized = neighbours.where(col("blocks") > 1)
        if oversized.isEmpty():
            return
        unmatched = oversized.join(
            edges.where("adrift"), ["pivot", "node"], "left_semi"
        )
        probe_df = steps.store(_assign_blocks(unmatched, "visiting_block", block_lines))
        target_df = lookup_join(
            oversized, probe_df.select("pivot", "visiting_blocks").distinct(), ["pivot"]
        )
        has_multiple_probes = col("visiting_blocks") > 1
        if (
            not is_regrouped
            and _probes_per_line(target_df.where(has_multiple_probes))
            > _REGROUPING_COST
        ):
            candidates = steps.store(
                lines.join(target_df.where(has_multiple_probes), "node", "left_semi")
            )
            yield from generate_edges(
                rare_shingle_buckets(candidates, minhash, threshold, steps), True
            )
            target_df = target_df.where(~has_multiple_probes)
            probe_df = probe_df.where(~has_multiple_probes)
        yield verify_tiles(_build_block_pair_tiles(target_df, probe_df))

    edges = reduce(DataFrame.unionByName, generate_edges(members, False))
    return edges.where(col("node") != col("root")).select("node", "root")


def _build_neighbourhoods(members: DataFrame) -> DataFrame:
    pivot = max_by("node", struct("precedence", "node")).alias("pivot")
    neighbours = lookup_join(members, members.groupBy("bucket").agg(pivot), ["bucket"])
    return neighbours.select("pivot", "node", "bytes").distinct()


def _build_pivot_tiles(neighbours: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot into each."""
    blocks = when(col("node") == col("pivot"), _block_indices("block")).otherwise(
        array("block")
    )
    return neighbours.withColumn("block", explode(blocks)).withColumn(
        "visiting_block", lit(0)
    )


def _probes_per_line(target_df: DataFrame) -> float:
    avg_probes = try_divide(F.sum("visiting_blocks"), approx_count_distinct("node"))
    return target_df.agg(zeroifnull(avg_probes)).first()[0]


def _build_block_pair_tiles(target_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Build one tile for each pair of target and probe blocks that share a pivot."""
    target_df = target_df.withColumn(
        "visiting_block", explode(_block_indices("visiting_block"))
    )
    return target_df.unionByName(
        probe_df.withColumn("block", explode(_block_indices("block")))
    )


def _assign_blocks(
    neighbours: DataFrame, block_col: str, block_lines: int
) -> DataFrame:
    """Hash-partition each pivot's lines into blocks, adding block count and block index columns."""
    required_blocks = greatest(count("*") / block_lines, F.sum("bytes") / _BLOCK_BYTES)
    block_counts = neighbours.groupBy("pivot").agg(
        least(ceil(required_blocks), count("*")).alias(f"{block_col}s")
    )
    block_index = pmod(xxhash64("node"), col(f"{block_col}s"))
    return lookup_join(neighbours, block_counts, ["pivot"]).withColumn(
        block_col, block_index
    )


def _block_indices(block_col: str) -> Column:
    return sequence(lit(0), col(f"{block_col}s") - 1)


def _connect_tiles(
    rows: pa.Table, minhash: MinHash, threshold: float
) -> Iterator[tuple]:
    """Find each line's component root within its tile and flag lines not connected to the pivot."""
    rows = rows.filter(
        run_start_mask(rows["tile"].to_numpy())
        | run_start_mask(rows["node"].to_numpy())
    )
    pivots = rows["pivot"].to_numpy()
    nodes = rows["node"].to_numpy()
    lines = RaggedArray.of_binary(rows["line"].combine_chunks())
    tiles = RaggedArray(
        nodes,
        np.append(np.flatnonzero(run_start_mask(rows["tile"].to_numpy())), len(rows)),
    )

    roots, next_tile = np.arange(len(rows)), 0
    for batch in RaggedArray(lines.values, lines.offsets[tiles.offsets]).batches(
        _SHINGLING_BATCH_BYTES, 256
    ):
        tile_offsets = tiles.offsets[next_tile : next_tile + len(batch) + 1]
        row_start = tile_offsets[0]
        next_tile = next_tile + len(batch)
        decoded_lines = code_points(lines.part(row_start, tile_offsets[-1]))
        pairs = _find_similar_pairs(
            decoded_lines, tile_offsets - row_start, minhash, threshold
        )
        children, batch_roots = build_star_edges(*np.hstack(list(pairs)))
        roots[row_start + children] = row_start + batch_roots

    connected_to_pivot = np.isin(roots, roots[nodes == pivots])
    yield pivots, nodes, nodes[roots], ~connected_to_pivot


def _find_similar_pairs(
    lines: RaggedArray, tile_offsets: np.ndarray, minhash: MinHash, threshold: float
) -> Iterator[np.ndarray]:
    """Yield the similar line pairs in each tile, comparing shingles exactly rather than by hash."""
    starts = minhash.shingle_starts(lines)
    char_ids = np.cumsum(np.bincount(lines.values) > 0, dtype=np.uint32)
    characters = sliding_window_columns(char_ids[lines.values], minhash.shingle_chars)
    tile_ids = RaggedArray(lines.values, lines.offsets[tile_offsets]).owners()[
        : len(characters[0])
    ]
    shingle_ids = dense_ranks([tile_ids, *characters])[starts.values]

    entries = np.sort(shingle_ids << 32 | starts.owners())
    entries = entries[run_start_mask(entries)]
    shingle_ids = entries >> 32
    line_ids = entries & 0xFFFFFFFF
    set_sizes = np.bincount(line_ids)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    columns = np.cumsum(run_start_mask(shingle_ids[is_shared]))
    line_ids = line_ids[is_shared]
    bounds = RaggedArray.of_lengths(
        line_ids, np.bincount(line_ids, minlength=len(lines))
    ).offsets[tile_offsets]

    for (row_start, row_end), (start, end) in zip(
        pairwise(tile_offsets), pairwise(bounds)
    ):
        intersection = _count_intersections(
            line_ids[start:end] - row_start, columns[start:end], row_end - row_start
        )
        union = (
            set_sizes[row_start:row_end, None]
            + set_sizes[row_start:row_end]
            - intersection
        )
        yield row_start + np.array(np.nonzero(intersection / union >= threshold))


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count shared columns per row pair of a binary matrix, given its COO indices sorted by column."""
    counts, start = np.zeros((num_rows, num_rows)), 0
    while start < len(rows):
        end = np.searchsorted(columns, columns[start] + _SHINGLE_BATCH_SIZE)
        dense_chunk = np.zeros(
            (num_rows, columns[end - 1] - columns[start] + 1), np.float32
        )
        dense_chunk[rows[start:end], columns[start:end] - columns[start]] = 1
        counts = counts + dense_chunk @ dense_chunk.T
        start = end
    return counts
