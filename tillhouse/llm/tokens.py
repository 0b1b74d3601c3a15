"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

Most tokenization time is spent on repeated words. If a tokenizer never merges across word
boundaries, texts are split into words and only uncached words are tokenized. The resulting ids
are identical to those from encoding the whole text.
"""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import RaggedArray

# Larger than other batch sizes because the fraction of distinct words falls as batches grow.
ENCODING_BATCH_BYTES = 4_500_000

_TOKENIZER_CALL_BYTES = 16 * 1024
_MEMORY_BYTES = 6 * 1024 * 1024
# Per-batch decay factor for the usage counts of cached words.
_USAGE_DECAY = 0.97

# Pre-tokenizer pattern that keeps words, digits and punctuation and drops all whitespace.
_SPACE_DROPPING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Lookup table of bytes that can start a Unicode whitespace character in UTF-8.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Lookup table of byte pairs that end in an ASCII or Latin-1 letter.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, :0x80] = [chr(code_point).isalpha() for code_point in range(0x80)]
_ENDS_LETTER[0xC3, 0x80:0xC0] = [
    chr(code_point).isalpha() for code_point in range(0xC0, 0x100)
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Vocabulary:
    """A tokenizer for Spark tasks. Its file is read once on the driver and broadcast."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(Path(path).read_text("utf-8"))

    def encode(self, texts: RaggedArray, end_id: int | None = None) -> RaggedArray:
        """Encode UTF-8 texts as 32-bit token ids, appending ``end_id`` to each if given.

        No other special tokens are added. Special tokens in the input are treated as plain text.
        """
        ids = _get_encoder(self._definition.value).encode(texts)
        if end_id is None:
            return ids
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _can_split_on_words(json.loads(definition))
        self._words = pa.array([], pa.large_binary())
        self._ids = RaggedArray.of_lengths(np.empty(0, "<u4"), [])
        self._uses = np.empty(0)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        boundaries = (
            _find_word_boundaries(texts) if self._by_word else np.unique(texts.offsets)
        )
        cache_indices = self._remember(
            RaggedArray(texts.values, boundaries).to_binary()
        )
        ids = self._ids.take(cache_indices)
        self._forget_rare_words()
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Tokenize and cache new words, and return the cache index of every input word."""
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, indices = (
            dict_array.dictionary,
            dict_array.indices.to_numpy()[num_cached:],
        )
        values = [self._ids.values]
        lengths = [self._ids.lengths]
        for batch in RaggedArray.of_binary(self._words[num_cached:]).batches(
            _TOKENIZER_CALL_BYTES, _TOKENIZER_CALL_BYTES
        ):
            uncached = [
                word.decode(errors="replace") for word in batch.to_binary().to_pylist()
            ]
            tokens = self._tokenizer.encode(
                uncached, is_pretokenized=True, add_special_tokens=False
            )
            values.append(np.array(tokens.ids, "<u4"))
            lengths.append(
                np.bincount(
                    np.array(tokens.word_ids, np.int64), minlength=len(uncached)
                )
            )
        self._ids = RaggedArray.of_lengths(
            np.concatenate(values), np.concatenate(lengths)
        )
        usage_counts = np.bincount(indices, minlength=len(self._words)).astype(float)
        usage_counts[:num_cached] += _USAGE_DECAY * self._uses
        self._uses = usage_counts
        return indices

    def _forget_rare_words(self) -> None:
        if self._words.nbytes > _MEMORY_BYTES:
            usage_order = np.argsort(-self._uses)
            running_bytes = np.cumsum(
                8 + RaggedArray.of_binary(self._words).lengths[usage_order]
            )
            keep_indices = np.sort(usage_order[running_bytes <= 0.7 * _MEMORY_BYTES])
            self._words, self._ids = self._words.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = self._uses[keep_indices]


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets to split at: text boundaries, around the last space or newline
    before a word, and between a letter and punctuation."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[~_MAY_START_WHITESPACE[data[separators + 1]]]
    is_boundary[separators] = is_boundary[
        separators[data[separators] == ord("\n")] + 1
    ] = True
    punctuation = 2 + np.flatnonzero((data[2:] > ord(" ")) & (data[2:] < ord("0")))
    is_boundary[
        punctuation[_ENDS_LETTER[data[punctuation - 2], data[punctuation - 1]]]
    ] = True
    return np.flatnonzero(is_boundary)


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _can_split_on_words(definition: dict) -> bool:
    """Return whether splitting at word boundaries is known to be safe for this tokenizer."""
    if not all(token["special"] for token in definition["added_tokens"]):
        return False
    normalizers = _get_subcomponents(definition["normalizer"], "normalizers")
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    match _get_subcomponents(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel"},
        ]:
            supported = ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            return pattern == _SPACE_DROPPING_PATTERN and all(
                n in supported for n in normalizers
            )
    return False


def _get_subcomponents(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []
