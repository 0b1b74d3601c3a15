"""Document-level text metrics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm.arrays import RaggedArray, run_start_mask, dense_ranks, concat_ranges
from tillhouse.llm.characters import CharClass, code_points, in_char_class
from tillhouse.llm.tasks import apply_text_udf

TEXT_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the one before",
    "n_letters": "letters",
    "n_alphanumerics": "letters and digits",
    "n_capitals": "capital letters",
    "n_exclamations": "exclamation marks",
    "n_lettered_words": "words with a letter",
    "n_plain_words": "words of letters, with at most one capital and one other character",
    "n_function_words": "very common words of English, German, French and Spanish",
    "n_sentence_ends": "words that end in a full stop, question mark or exclamation mark",
}

# The most common articles, prepositions and conjunctions in each language.
STOP_WORDS = {
    "en": "the of and to a in is that for it with as was on be by this are",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht ein eine",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au",
    "es": "de la que el en y a los del se las por un para con no una su",
}

_REPEAT_WINDOW = 5


def compute_text_metrics(docs: DataFrame) -> Column:
    """Return a struct of all ``TEXT_METRICS`` for each document. All are zero for null text."""
    fields = ", ".join(f"{name}: long" for name in TEXT_METRICS)
    return apply_text_udf(docs, _compute_batch_metrics, f"struct<{fields}>")


def _compute_batch_metrics(batch: RaggedArray) -> pa.Array:
    texts = code_points(batch)
    in_word = ~in_char_class(texts.values, CharClass.SPACE)
    words, vocabulary = _dictionary_encode_runs(texts, in_word)
    doc_indices = words.owners()
    metrics = {
        "n_words": words.lengths,
        "n_repeat_words": _count_repeated_words(words, doc_indices),
        "n_distinct_words": _count_distinct(words),
        "n_stutters": words.totals(
            ~(run_start_mask(words.values) | run_start_mask(doc_indices))
        ),
    }
    for name, word_metric in _compute_word_metrics(vocabulary).items():
        metrics[name] = words.totals(word_metric.take(words.values))

    lines, distinct_lines = _dictionary_encode_runs(texts, texts.values != ord("\n"))
    has_word = distinct_lines.totals(
        ~in_char_class(distinct_lines.values, CharClass.SPACE), bool
    )
    lines = lines.where(has_word[lines.values])
    metrics |= {
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - _count_distinct(lines),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in TEXT_METRICS], list(TEXT_METRICS)
    )


def _dictionary_encode_runs(
    texts: RaggedArray, mask: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Encode the character runs selected by ``mask`` as per-text indices and their dictionary."""
    starts, ends = texts.runs(mask)
    runs = RaggedArray.of_lengths(texts.values[mask], ends - starts.values)
    encoded = runs.to_binary().dictionary_encode()
    dictionary = RaggedArray.of_binary(encoded.dictionary).view(texts.values.dtype)
    return RaggedArray(encoded.indices.to_numpy(), starts.offsets), dictionary


def _compute_word_metrics(words: RaggedArray) -> dict[str, np.ndarray]:
    n_letters = words.totals(in_char_class(words.values, CharClass.LETTER))
    n_capitals = words.totals(in_char_class(words.values, CharClass.CAPITAL))
    stop_words = [
        word.encode("utf-32-le") for word in " ".join(STOP_WORDS.values()).split()
    ]
    is_stop_word = pc.is_in(words.to_binary(), pa.array(stop_words, pa.large_binary()))
    return {
        "word_chars": words.lengths,
        "n_symbols": words.totals(in_char_class(words.values, CharClass.SYMBOL)),
        "n_letters": n_letters,
        "n_alphanumerics": n_letters
        + words.totals(in_char_class(words.values, CharClass.DIGIT)),
        "n_capitals": n_capitals,
        "n_exclamations": words.totals(words.values == ord("!")),
        "n_lettered_words": n_letters > 0,
        "n_plain_words": (n_letters > 0)
        & (n_letters >= words.lengths - 1)
        & (n_capitals <= 1),
        "n_function_words": is_stop_word.to_numpy(zero_copy_only=False),
        "n_sentence_ends": np.isin(
            words.values[words.offsets[1:] - 1], list(map(ord, ".?!"))
        ),
    }


def _count_distinct(ids: RaggedArray) -> np.ndarray:
    return ids.totals(run_start_mask(np.sort(ids.owners() << 32 | ids.values)))


def _count_repeated_words(words: RaggedArray, doc_indices: np.ndarray) -> np.ndarray:
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - _REPEAT_WINDOW + 1, 0)
    )
    offsets = range(_REPEAT_WINDOW)
    window_ranks = dense_ranks(
        [doc_indices[starts], *(words.values[starts + offset] for offset in offsets)]
    )
    repeated_starts = starts[np.bincount(window_ranks)[window_ranks] > 1]
    is_covered = np.zeros(len(words.values), bool)
    is_covered[repeated_starts[:, None] + offsets] = True
    return words.totals(is_covered)
