from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import get_extract_path
from tillhouse.llm.label_model import LabelModel
from tillhouse.llm.quality import drop_low_quality, evaluate_quality
from tillhouse.llm.queries import quality_verdicts, read_table

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_reference_implementation(spark):
    texts = [
        "a b c d e x a b c d e",
        "a b c d e",
        "a a a a a a",
        "<é>\n\n \n \n<é>\n<é>\r\n#",
    ]
    texts += [
        f"a b c d e {generate_text(1, n_words)} a b c d e" for n_words in (39, 40)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = evaluate_quality(make_documents(spark, rows)).collect()
    expected = [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, *(row[c] for c in BASE_METRIC_COLUMNS)) for row in result
    ) == Counter(expected)
    assert not any(row.kept and row.base_failed for row in result)


def test_tolerates_one_negative_vote_but_drops_corrupted_text(spark):
    clean = [(seed, generate_text(seed)) for seed in range(60)]
    repetitive = (100, generate_text(100) + "\nla la" * 4)
    # Deliberately corrupted text.
    corrupted = [
        (200, generate_text(200).replace(" ", " | ")),
        (201, generate_text(201).upper().replace(" ", "!! ")),
    ]
    docs = make_documents(
        spark, [*clean, repetitive, *corrupted, (300, None), clean[0]]
    )

    quality_by_id = {row.doc_id: row for row in evaluate_quality(docs).collect()}
    assert quality_by_id[100].objections == ["repeated_lines"]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.schema == docs.schema
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, *range(60), 100]
    assert_extra_columns_preserved(filtered_df.collect())


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.98, 0.9, 0.7, 0.95, 0.8])
    specificity = np.array([0.6, 0.9, 0.8, 0.7, 0.95])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(sensitivity, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(specificity, abs=0.02)


def test_verdicts_agree_with_held_out_labels(spark):
    extract_path = get_extract_path("sf0.01")
    verdicts = (
        quality_verdicts(spark, extract_path)
        .where("not base_failed")
        .select("doc_id", "kept")
    )
    rows = verdicts.join(read_table(spark, extract_path, "labels"), "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1


def test_empty_input(spark):
    assert drop_low_quality(make_documents(spark, [])).collect() == []
