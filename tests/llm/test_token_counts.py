import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    requires_tokenizers,
    token_ids,
)
from tests.support import make_failing_df, make_df, values
from tillhouse.llm.token_counts import TokenRollup, count_tokens
from tillhouse.llm.tokens import get_tokenizer_path

pytestmark = requires_tokenizers

TOKENIZER_FILES = {"bytes": "byte_bpe_50k.json", "words": "word_bpe_49k.json"}


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


def counts(spark, *rows):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    return make_df(spark, schema, rows).withColumn("n_docs", lit("clashing"))


def ids(spark, *doc_ids):
    return make_df(spark, "doc_id long", zip(doc_ids))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_counts_match_reference_tokenizers(spark, rows):
    docs = make_documents(spark, rows).withColumns(
        {"source": lit("web"), "lang": lit(None)}
    )
    result_df = count_tokens(
        docs,
        {
            version: get_tokenizer_path(name)
            for version, name in TOKENIZER_FILES.items()
        },
    )
    expected = [
        (doc_id, "web", None, version, len(token_ids(name, text)))
        for doc_id, text in rows
        for version, name in TOKENIZER_FILES.items()
    ]
    assert Counter(values(result_df)) == Counter(expected)


def test_revisions_and_deletes_update_totals(spark, rollup):
    initial_rows = [
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 8),
        (2, "web", "en", "v1", 5),
    ]
    rollup.commit(1, inserted=counts(spark, *initial_rows, (3, "news", "de", "v1", 7)))
    rollup.commit(
        2,
        revised=counts(spark, (1, "web", "fr", "v1", 12)),
        deleted=ids(spark, 3, 3, 9),
    )
    assert values(rollup.totals()) == [
        ("web", "en", "v1", 1, 5),
        ("web", "en", "v2", 1, 8),
        ("web", "fr", "v1", 1, 12),
    ]
    rollup.commit(
        3, revised=counts(spark, (2, "web", "en", "v1", 6)), deleted=ids(spark, 1, 2, 3)
    )
    assert values(rollup.totals()) == [("web", "en", "v1", 1, 6)]


def test_totals_include_nulls_and_duplicate_rows(spark, rollup):
    duplicate = (1, None, None, "v1", 4)
    rollup.commit(
        1, inserted=counts(spark, duplicate, duplicate, (None, None, None, "v1", None))
    )
    assert values(rollup.totals()) == [(None, None, "v1", 3, 8)]
    rollup.commit(2, deleted=ids(spark, None, 1))
    assert values(rollup.totals()) == []


def test_batch_is_committed_exactly_once_despite_failures_and_replays(spark, rollup):
    batch = counts(spark, (1, "web", "en", "v1", 10))
    assert rollup.commit(1) and values(rollup.totals()) == []
    with pytest.raises(Exception, match="is not true"):
        rollup.commit(5, inserted=make_failing_df(batch))
    assert [rollup.commit(5, inserted=batch) for _ in range(2)] == [True, False]
    assert values(rollup.totals()) == [("web", "en", "v1", 1, 10)]
    with pytest.raises(ValueError, match="comes after"):
        rollup.commit(4, inserted=batch)


def test_totals_after_compaction_match_full_recompute(spark, tmp_path):
    rollup, rng, snapshot = (
        TokenRollup(spark, str(tmp_path), open_batches=1),
        random.Random(1),
        {},
    )
    for batch_id in range(6):
        deleted_ids, upserted_ids = (
            rng.sample([None, *range(9)], size) for size in (batch_id % 3, 4)
        )
        upserts = {
            doc_id: (rng.choice("ab"), "en", "v1", rng.randrange(50))
            for doc_id in upserted_ids
        }
        revised_df = counts(spark, *((doc_id, *row) for doc_id, row in upserts.items()))
        rollup.commit(batch_id, revised=revised_df, deleted=ids(spark, *deleted_ids))
        snapshot = {
            doc_id: row for doc_id, row in snapshot.items() if doc_id not in deleted_ids
        } | upserts

        token_counts = {
            source: [row[3] for row in snapshot.values() if row[0] == source]
            for source in "ab"
        }
        expected = [
            (source, "en", "v1", len(n), sum(n))
            for source, n in token_counts.items()
            if n
        ]
        assert values(rollup.totals()) == expected
    assert sorted(path.name for path in tmp_path.glob("balances-*")) == [
        "balances-1",
        "balances-3",
    ]
    assert rollup.batch_ids() == list(range(6)) and not rollup.commit(
        1, deleted=ids(spark, 1)
    )
