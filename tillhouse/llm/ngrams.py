"""TF-IDF vectors of hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    run_start_mask,
    concat_ranges,
)
from tillhouse.llm.characters import CharClass, code_points, in_char_class
from tillhouse.llm.tasks import map_batches, iter_text_batches

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3


def count_ngrams(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct features and their counts. Texts without letters have none.

    Features are hashed lowercase character 1- to 3-grams, with all non-letters mapped to zero.
    """
    chars = code_points(texts, lower=True)
    letters = chars.values * in_char_class(chars.values, CharClass.LETTER)
    effective_lengths = chars.lengths * chars.totals(letters, bool)
    key_type = np.min_scalar_type(len(texts) << FEATURE_BITS)
    key_bounds = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    text_keys = np.repeat(key_bounds[:-1], chars.lengths)

    keys = np.empty((MAX_NGRAM_LENGTH, len(letters)), key_type)
    hashes = np.ones(len(letters), np.uint32)
    for shift, row in enumerate(keys):
        hashes = ((hashes ^ hashes >> 15) + np.roll(letters, -shift)) * np.uint32(
            HASH_MULTIPLIER >> 32
        )
        row[:] = text_keys | hashes >> 32 - FEATURE_BITS
        n_invalid = chars.lengths - np.maximum(effective_lengths - shift, 0)
        row[concat_ranges(chars.offsets[1:] - n_invalid, n_invalid)] = key_bounds[-1]

    keys = np.sort(keys, axis=None)
    keys = keys[: np.searchsorted(keys, key_bounds[-1])]
    run_starts = np.flatnonzero(run_start_mask(keys))
    features = RaggedArray(
        keys[run_starts] & NUM_FEATURES - 1,
        np.searchsorted(keys[run_starts], key_bounds),
    )
    return features, np.diff(run_starts, append=len(keys))


@dataclass(frozen=True)
class TfIdf:
    """A TF-IDF vectoriser with sublinear term frequency and L2 normalisation."""

    idf: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Fit IDF weights on the ``text`` column. Each task emits one table of partial counts."""
        texts_df = docs.select(col("text").cast("binary"))
        counts = map_batches(
            texts_df, _count_document_frequencies, "feature long, docs long"
        )
        features, counts = counts.groupBy("feature").sum("docs").toArrow().columns
        doc_freqs = np.zeros(NUM_FEATURES + 1)
        doc_freqs[features.to_numpy()] = counts.to_numpy()
        return cls(
            np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])).astype(np.float32) + 1
        )

    def vectors(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's sparse TF-IDF vector as feature indices and values."""
        features, counts = count_ngrams(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features.values]
        norms = np.sqrt(features.totals(values**2, np.float32))
        return features, values / np.repeat(norms, features.lengths)


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Count the texts containing each feature. Index ``NUM_FEATURES`` counts all texts."""
    counts = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for texts in iter_text_batches(batch["text"]):
            np.add.at(counts, count_ngrams(texts)[0].values, 1)
    yield np.flatnonzero(counts), counts[counts > 0]
