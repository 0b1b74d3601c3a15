import random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_text_batch,
    make_documents,
)
from tests.support import get_extract_path, make_df, values
from tillhouse.llm.ftrl import Ftrl
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.ngrams import count_ngrams
from tillhouse.llm.queries import language_predictions, read_table

# Synthetic languages that share enough syllables to make short texts ambiguous.
SYLLABLES = {"aa": "ka ki to na mu", "bb": "ka ki to ré zo", "cc": "ka ki na ré шу"}


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    for lang in rng.choices(list(SYLLABLES), k=count):
        syllables = rng.choices(SYLLABLES[lang].split(), k=rng.randint(3, 8))
        yield " ".join([*syllables, str(rng.random())]), lang


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_labelled_texts(1, 3000), (None, "aa"), ("ka", None), ("", "bb")]
    return train_language_model(make_df(spark, "text string, lang string", rows), 800)


def test_ngrams_do_not_cross_text_boundaries():
    features, counts = count_ngrams(make_text_batch(["aA", "12", "aaa", "", "b"]))
    assert features.lengths.tolist() == [2, 0, 3, 0, 1]
    assert features.totals(counts).tolist() == [3, 0, 6, 0, 1]


def test_l1_penalty_keeps_uninformative_feature_weights_at_zero():
    ftrl = Ftrl(l1=0.5)
    state = Ftrl.initial_state(3, 2)
    for _ in range(20):
        state = ftrl.stepped(
            state, np.array([[1, 0, 0.11], [0, 1, 0.1]]), np.array([0, 1])
        )
    assert np.sign(ftrl.weights(state)).tolist() == [[1, -1], [-1, 1], [0, 0]]


def test_scores_are_calibrated_on_unseen_texts(model):
    texts, langs = zip(*generate_labelled_texts(2, 3000))
    predicted, scores = (
        field.to_pylist() for field in model.predict(make_text_batch(texts)).flatten()
    )
    accuracy = np.mean(np.equal(predicted, langs))
    assert 0.8 < accuracy < 0.99 and model.temperature != 1
    assert np.mean(scores) == pytest.approx(accuracy, abs=0.03)


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 🙂"), (2, "ШУ шу")]
    docs = make_documents(spark, rows).withColumn("score", lit("clashing"))
    result = identify_languages(docs, model).collect()
    assert len(result) == len(rows)
    assert_extra_columns_preserved(result)
    for row in result:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letters else row.score == 0


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(make_df(spark, "text string, lang string", []))
    result_df = identify_languages(make_documents(spark, [(1, "ka")]), model)
    assert values(result_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_held_out_documents_are_classified_without_label_leakage(spark, tmp_path):
    docs = read_table(spark, get_extract_path("sf0.01"), "documents")
    sentinel_label = when(crc32(col("doc_id").cast("string")) % 3 == 1, "leaked")
    masked_df = docs.withColumn("lang", coalesce(sentinel_label, "lang"))
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = language_predictions(spark, str(tmp_path)).join(docs, "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
    assert "leaked" not in {row.lang_pred for row in rows}
