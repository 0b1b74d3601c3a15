"""Approximate matching of known passages in batches of texts, using word-level edit distance."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    RaggedArray,
    run_start_mask,
    combined_hash,
    concat_ranges,
    sliding_window_columns,
)
from tillhouse.llm.cgk import hash_with_recall
from tillhouse.llm.characters import CharClass, code_points, in_char_class

# Longer passages are split into chunks. Each length maps to one bit of a 64-bit mask.
MAX_PASSAGE_WORDS = 64

_PREFILTER_BITS = 22
_KEY_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class MatchTolerance:
    """The edit distance threshold and target recall for matching an item.

    A passage matches if at most ``edit_share`` of its words must be inserted, deleted or replaced.
    The full item and each of its lines with at least ``line_words`` words are indexed as passages.
    ``recall`` applies at the maximum allowed edit distance; exact matches are always found.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    line_words: int = 13

    def edits(self, n_words: int) -> int:
        return min(math.floor(n_words * self.edit_share + 1e-9), n_words - 1)


def extract_normalised_words(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercase alphanumeric words and each text's offset into it."""
    chars = code_points(texts, lower=True)
    is_alnum = in_char_class(chars.values, CharClass.LETTER | CharClass.DIGIT)
    starts, ends = chars.runs(is_alnum)
    words = RaggedArray.of_lengths(chars.values[is_alnum], ends - starts.values)
    return words.to_binary(), starts.offsets


def least_edits(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from a pattern to any text substring (Myers, JACM 1999)."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | mask & ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        v_pos = mask & (h_neg << 1 | ~(diag_zero | h_pos << 1))
        v_neg = mask & h_pos << 1 & diag_zero
    return min_distance


class PassageIndex:
    """An index of the items' passages, with a set of CGK hash tables per passage length."""

    def __init__(self, items: pa.Array, tolerance: MatchTolerance):
        lines = pc.split_pattern(items.fill_null(b""), b"\n")
        texts = pa.concat_arrays([items, lines.flatten()])
        item_ids = [*range(len(items)), *lines.value_parent_indices().to_pylist()]
        words, offsets = extract_normalised_words(RaggedArray.of_binary(texts))
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary

        by_length = defaultdict(set)
        for i, passage in enumerate(
            RaggedArray(encoded.indices.to_numpy() + 1, offsets)
        ):
            if len(passage) >= (1 if i < len(items) else tolerance.line_words):
                for chunk in np.array_split(
                    passage, math.ceil(len(passage) / MAX_PASSAGE_WORDS)
                ):
                    by_length[len(chunk)].add((item_ids[i], *chunk.tolist()))
        self._tables = [
            _PassageHashTables(np.array(sorted(rows)), tolerance)
            for rows in by_length.values()
        ]

        self._sieve_bits = min(len(words).bit_length() + 5, _PREFILTER_BITS)
        self._sieve = np.zeros(1 << self._sieve_bits, np.uint64)
        for tables in self._tables:
            self._sieve[self._slots(tables.passages.T, tables.gram)] |= tables.bit

    def search(self, texts: RaggedArray) -> list[dict[int, int]]:
        """Return a mapping from matched item index to minimum edit distance for each text."""
        words, offsets = extract_normalised_words(texts)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        words = RaggedArray(word_ids, offsets)

        prefilter_hits = {}
        for ngram_size in {tables.gram for tables in self._tables}:
            length_masks = self._sieve.take(self._slots(word_ids, ngram_size))
            prefilter_hits[ngram_size] = (
                np.flatnonzero(length_masks),
                length_masks[length_masks > 0],
            )

        matches: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for tables in self._tables:
            positions, length_masks = prefilter_hits[tables.gram]
            starts = tables.possible_starts(positions[length_masks & tables.bit > 0])
            for text_id, item_id, edits in tables.matches(words, starts):
                matches[text_id][item_id] = min(
                    edits, matches[text_id].get(item_id, edits)
                )
        return matches

    def _slots(self, word_ids: np.ndarray, ngram_size: int) -> np.ndarray:
        hashes = combined_hash(sliding_window_columns(word_ids, ngram_size))
        return (hashes >> np.uint64(64 - self._sieve_bits)).view(np.int64)


class _PassageHashTables:
    """Hash tables for passages of one length. Each input row is an item index, then word ids."""

    def __init__(self, rows: np.ndarray, tolerance: MatchTolerance):
        self._items = rows[:, 0]
        self.passages = rows[:, 1:].astype(np.int32)
        self._length = self.passages.shape[1]
        self._edits = tolerance.edits(self._length)
        self.bit = np.uint64(1 << self._length - 1)
        self.gram = min(3, self._length // (self._edits + 1))

        self._hash = hash_with_recall(self._length, self._edits, tolerance.recall)
        keys = np.concatenate(
            list(map(self._hash.keys, self._chunks(self.passages)))
        ).ravel()
        order = np.argsort(keys)
        self._keys, self._holders = keys[order], (order // self._hash.tables).astype(
            np.int32
        )

    def possible_starts(self, hits: np.ndarray) -> np.ndarray:
        """Return the starts of candidate windows to embed, given the positions of n-gram hits.

        Each edit changes at most n of a passage's word n-grams, so a window with too few hits
        cannot contain a match (Ukkonen, 1992) and can be pruned without losing recall.
        """
        min_hits = self._length - self.gram + 1 - self.gram * self._edits
        first_hit = hits[: max(len(hits) - min_hits + 1, 0)]
        last_hit = hits[min_hits - 1 :]
        min_start = np.maximum(last_hit + self.gram - self._length - self._edits, 0)
        min_start, max_start = (
            min_start[min_start <= first_hit],
            first_hit[min_start <= first_hit],
        )
        min_start[1:] = np.maximum(min_start[1:], max_start[:-1] + 1)
        return concat_ranges(min_start, max_start - min_start + 1)

    def matches(
        self, words: RaggedArray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edits) for hash collisions verified by edit distance."""
        for batch_starts in self._chunks(starts):
            passage_ids, positions = self._collisions(words, batch_starts)
            text_ids = words.owner_of(positions)
            is_run_start = (
                run_start_mask(passage_ids)
                | run_start_mask(text_ids)
                | (np.diff(positions, prepend=0) > self._length)
            )
            for first, last in zip(
                np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))
            ):
                text_id = text_ids[first]
                passage_id = passage_ids[first]
                start = max(positions[first] - self._length, words.offsets[text_id])
                end = min(
                    positions[last] + 2 * self._length, words.offsets[text_id + 1]
                )
                span = words.values[start:end].tolist()
                if (
                    edits := least_edits(self.passages[passage_id].tolist(), span)
                ) <= self._edits:
                    yield text_id, int(self._items[passage_id]), edits

    def _collisions(
        self, words: RaggedArray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (passage index, window start) pairs that share a hash key."""
        positions = starts[:, None] + np.arange(self._length)
        in_bounds = positions < words.offsets[words.owner_of(starts) + 1, None]
        keys = self._hash.keys(
            words.values.take(positions, mode="clip") * in_bounds
        ).ravel()
        order = np.argsort(keys)
        low, high = (
            np.searchsorted(self._keys, keys[order], side) for side in ("left", "right")
        )
        passage_ids = self._holders[concat_ranges(low, high - low)].astype(np.int64)
        pairs = np.sort(
            passage_ids << 32
            | starts[np.repeat(order, high - low) // self._hash.tables]
        )
        return np.divmod(pairs[run_start_mask(pairs)], 2**32)

    def _chunks(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        chunk_size = _KEY_BATCH_SIZE // self._hash.tables
        return (
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        )
