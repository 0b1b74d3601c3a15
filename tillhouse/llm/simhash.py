"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and covering hash tables."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.llm.arrays import RaggedArray, concat_ranges, hash_slices
from tillhouse.llm.characters import WHITESPACE
from tillhouse.llm.covering import find_hamming_edges
from tillhouse.llm.documents import (
    corpus_order,
    document_key,
    unwrap_documents,
    join_annotations,
)
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.union_find import find_roots
from tillhouse.operators.joins import lookup_join
from tillhouse.session import MaterializedSteps, materialize

# Byte lookup table that lowercases A-Z and maps ASCII whitespace to a space.
_CASE_FOLD_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_CASE_FOLD_TABLE[list(WHITESPACE.encode())] = ord(" ")

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(docs: DataFrame, shingle_words: int = 4) -> Column:
    """Return each text's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes.

    Shingles are n-grams of ``shingle_words`` words, joined by spaces, with A-Z lowercased. A
    shorter text is a single shingle. Null texts and texts without words have fingerprint zero.
    """
    return apply_text_udf(
        docs, partial(_compute_fingerprints, width=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``is_first`` and ``key`` for each row.

    Every pair of fingerprints within Hamming distance ``radius`` is connected by an edge.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``is_first`` flags
    that document. Each distinct fingerprint is searched only once.

    Null and empty texts have fingerprint zero and are matched like any other. Null IDs sort last,
    so ``component_id`` is null only if all IDs in the group are null. Duplicate rows are preserved,
    long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = fingerprint(docs, shingle_words).alias("fingerprint")
    fingerprints = docs.select("doc_id", fingerprints, document_key())
    with MaterializedSteps() as steps:
        fingerprints = steps.store(fingerprints)
        roots = find_roots(find_hamming_edges(fingerprints, radius, steps), steps).toDF(
            "fingerprint", "root"
        )
        with_roots = lookup_join(fingerprints, roots, ["fingerprint"], "left")
        with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
        first_docs = with_roots.groupBy("root").agg(
            F.min(corpus_order()).alias("first")
        )
        groups = lookup_join(with_roots, first_docs, ["root"]).select(
            "doc_id",
            "fingerprint",
            col("first.doc_id").alias("component_id"),
            (col("first.key") == col("key")).alias("is_first"),
            "key",
        )
        return materialize(groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: its first document, with all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    key_counts = groups.groupBy("key", "is_first").count()
    duplicates = materialize(key_counts.where(~col("is_first") | (col("count") > 1)))
    deduplicated = join_annotations(docs, duplicates.select("key"), "left_anti")
    repeated_first_keys = duplicates.where("is_first").select("key")
    if not repeated_first_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_annotations(docs, repeated_first_keys, "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return unwrap_documents(deduplicated)


def _compute_fingerprints(texts: RaggedArray, width: int) -> pa.Array:
    case_folded = _CASE_FOLD_TABLE.take(texts.values)
    keep_mask = case_folded != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    normalized = RaggedArray(case_folded, texts.offsets).where(keep_mask)
    starts, ends = normalized.runs(normalized.values != ord(" "))

    word_counts = starts.lengths
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    first_word = concat_ranges(starts.offsets[:-1], shingle_counts)
    last_word = first_word + np.repeat(
        np.minimum(word_counts, width) - 1, shingle_counts
    )
    hashes = hash_slices(normalized.values, starts.values[first_word], ends[last_word])

    # A histogram of each text's byte values takes an eighth of the operations of counting bits.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
