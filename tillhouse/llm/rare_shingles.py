"""Prefix filtering for lines that are similar but do not match, such as instances of a template.

MinHash puts many such lines in the same buckets, and pivot comparisons cannot resolve them. Prefix
filtering (Xiao, Wang, Lin and Yu, WWW 2008) re-buckets them by their rarest shingles without missing
any similar pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tillhouse.llm.arrays import run_start_mask, combined_hash, sliding_window_columns
from tillhouse.llm.characters import code_points
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.tasks import map_batches, iter_text_batches
from tillhouse.operators.fan_out import repartition_by_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.session import MaterializedSteps

_SHINGLING_BATCH_BYTES = 128 * 1024


def rare_shingle_buckets(
    lines: DataFrame, minhash: MinHash, threshold: float, steps: MaterializedSteps
) -> DataFrame:
    """Assign each ``node`` to buckets so that every pair of similar lines shares a ``bucket``.

    With shingles ordered by ascending frequency, the position of the first shingle that two lines
    share gives an upper bound on their similarity. A line is added to a shingle's bucket only if
    that bound reaches the threshold against the line with the fewest rarer shingles. That line is
    closest to the unfilled template and gets the highest ``precedence``. ``bytes`` is the line size.
    """
    partitioned_lines = repartition_by_keys(
        lines.select("node", col("line").cast("binary")), "node"
    )
    extract_shingles = partial(_extract_distinct_shingles, minhash=minhash)
    shingles = map_batches(
        partitioned_lines,
        extract_shingles,
        "node long, bytes int, size int, bucket long",
    )
    shingle_counts = shingles.groupBy("bucket").count().where(col("count") > 1)

    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    remaining = col("remaining")
    size = col("size")
    ranked = lookup_join(shingles, shingle_counts, ["bucket"])
    ranked = ranked.withColumn("remaining", row_number().over(frequency_window))
    prefixes = steps.store(ranked.where(remaining / size >= threshold).drop("count"))

    min_rarer_counts = prefixes.groupBy("bucket").agg(
        F.min(size - remaining).alias("fewest_rarer")
    )
    members = lookup_join(prefixes, min_rarer_counts, ["bucket"])
    members = members.where(remaining / (size + col("fewest_rarer")) >= threshold)
    return members.select(
        "bucket", "node", "bytes", (remaining - size).alias("precedence")
    )


def _extract_distinct_shingles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[tuple]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for texts in iter_text_batches(batch["line"], _SHINGLING_BATCH_BYTES):
            lines = code_points(texts)
            starts = minhash.shingle_starts(lines)
            hashes = combined_hash(
                sliding_window_columns(
                    lines.values.astype(np.uint64), minhash.shingle_chars
                )
            )
            hashes = hashes[starts.values].view(np.int64)
            line_indices = starts.owners()
            hashes = hashes[np.lexsort((hashes, line_indices))]
            distinct_mask = run_start_mask(hashes) | run_start_mask(line_indices)
            hashes = hashes[distinct_mask]
            line_indices = line_indices[distinct_mask]
            yield nodes[line_indices], texts.lengths[line_indices], np.bincount(
                line_indices
            )[line_indices], hashes
            nodes = nodes[len(texts) :]
