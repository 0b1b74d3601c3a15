"""Locality-sensitive hashing for edit distance using the CGK embedding.

A random walk emits the current symbol, then stays or advances based on a random bit determined only
by the step and that symbol (Chakraborty, Goldenberg and Koucký, STOC 2016). Two walks misaligned by
an edit drift randomly until they realign, so a small edit distance maps to a small Hamming
distance. Bit-sampling LSH, applied to words instead of bits, then makes similar sequences likely
to collide (Zhang and Zhang, KDD 2017).
"""

from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np

from tillhouse.llm.arrays import combined_hash

_TABLES_PER_WALK = 6
_SAMPLED_POSITIONS = 4
_TRIALS = 600
_MAX_WALKS = 1024


@dataclass(frozen=True)
class WalkHash:
    """LSH for fixed-length sequences, using multiple random walks with several hash tables each."""

    coins: np.ndarray
    places: np.ndarray

    @classmethod
    def draw(cls, length: int, num_walks: int) -> Self:
        """Generate the first ``num_walks`` walks from a fixed seed, allowing two steps per symbol."""
        num_steps = 2 * length - 1
        coins = (
            np.random.default_rng([length, 1]).integers(
                2**32, size=(num_walks, num_steps)
            )
            | 1
        )
        shape = (num_walks, _TABLES_PER_WALK, _SAMPLED_POSITIONS)
        positions = np.random.default_rng([length, 2]).integers(num_steps, size=shape)
        return cls(coins.astype(np.uint32), positions)

    @property
    def tables(self) -> int:
        return len(self.coins) * _TABLES_PER_WALK

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return embeddings indexed by (step, walk, row), zero-padded past the end of each sequence."""
        (num_rows, length), (num_walks, num_steps) = sequences.shape, self.coins.shape
        padded = np.zeros((num_rows, length + 1), np.uint32)
        padded[:, :length] = combined_hash([sequences, sequences]) >> np.uint64(
            32
        ) | np.uint64(1)
        positions = np.tile(np.arange(num_rows) * (length + 1), (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, num_rows), np.uint32)
        for step in range(num_steps):
            padded.take(positions, out=embeddings[step], mode="clip")
            positions += embeddings[step] * self.coins[:, step, None] >> 31
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return each sequence's key in every hash table."""
        embeddings = self.embed(sequences)
        walk_ids = np.arange(len(self.coins))[:, None]
        sampled = [
            embeddings[positions, walk_ids]
            for positions in np.moveaxis(self.places, 2, 0)
        ]
        table_ids = np.broadcast_to(
            np.arange(self.tables).reshape(len(walk_ids), -1, 1), sampled[0].shape
        )
        return combined_hash([table_ids, *sampled]).reshape(self.tables, -1).T


@cache
def hash_with_recall(length: int, edits: int, recall: float) -> WalkHash:
    """Return the hash with the fewest walks that achieves ``recall`` at the given number of edits.

    The embedding's theoretical bounds are too loose for tuning, so recall is measured on random
    sequences with exactly ``edits`` random insertions, deletions and substitutions applied.
    """
    originals, edited = _generate_trial_pairs(length, edits)
    num_walks = 8
    while num_walks <= _MAX_WALKS:
        candidate = WalkHash.draw(length, num_walks)
        collided = np.logical_or.accumulate(
            candidate.keys(originals) == candidate.keys(edited), axis=1
        )
        if passing_indices := np.flatnonzero(collided.mean(axis=0) >= recall).tolist():
            return WalkHash.draw(length, passing_indices[0] // _TABLES_PER_WALK + 1)
        num_walks *= 2
    raise ValueError(
        f"a recall of {recall} is out of reach for {edits} edits in {length} words"
    )


def _generate_trial_pairs(length: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate random sequences and the first ``length`` symbols of a randomly edited copy of each."""
    rng = np.random.default_rng([length, edits])
    texts = rng.integers(2**30, size=(_TRIALS, length + edits))
    originals = texts[:, :length]
    columns = np.arange(length + edits)
    lengths = np.full((_TRIALS, 1), length)
    for _ in range(edits):
        position = rng.integers(lengths)
        length_delta = rng.integers(-1, 2, size=(_TRIALS, 1))
        source_indices = np.clip(
            columns - length_delta * (columns >= position), 0, columns[-1]
        )
        is_new_symbol = (columns == position) & (length_delta >= 0)
        shifted = np.take_along_axis(texts, source_indices, axis=1)
        texts = np.where(
            is_new_symbol, rng.integers(2**30, size=position.shape), shifted
        )
        lengths += length_delta
    return originals, texts[:, :length]
