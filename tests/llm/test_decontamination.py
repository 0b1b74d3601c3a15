import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_text_batch,
    make_documents,
    generate_text,
    replace_word,
)
from tests.support import get_extract_path, make_df
from tillhouse.llm.cgk import WalkHash
from tillhouse.llm.decontamination import drop_contaminated, flag_contamination
from tillhouse.llm.passage_index import PassageIndex, MatchTolerance, least_edits
from tillhouse.llm.queries import benchmark_leaks, read_table


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + num_deleted] = ["stray"] * num_inserted
    return words


def make_benchmark_items(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_least_edits_matches_reference_implementation(pattern, text):
    assert least_edits(pattern, text) == reference_edit_distance(pattern, text)


def test_cgk_embeddings_realign_after_insertion():
    original = np.arange(1, 61)
    embeddings = WalkHash.draw(60, 200).embed(
        np.array([original, np.insert(original, 0, 99)[:60]])
    )
    assert (embeddings[..., 0] == embeddings[..., 1]).mean() > 0.7


@pytest.mark.parametrize("words", [5, 15, 40, 60])
def test_recall_at_max_edit_distance(words):
    rng = random.Random(words)
    items = [generate_text(seed, words) for seed in range(200)]
    copies = [apply_random_edits(item.split(), words // 5, rng) for item in items]
    texts = [
        " ".join([generate_text(1000 + n, 20), *c, "end"]) for n, c in enumerate(copies)
    ]
    result = PassageIndex(pa.array(items, pa.binary()), MatchTolerance()).search(
        make_text_batch(texts)
    )
    assert np.mean([index in matches for index, matches in enumerate(result)]) >= 0.97
    for text, matches in zip(texts, result):
        for item, edits in matches.items():
            tokenized = (
                raw_text.replace(".", "").split() for raw_text in (items[item], text)
            )
            assert edits == reference_edit_distance(*tokenized) <= words // 5


@pytest.mark.parametrize(
    "block_bytes", [10**6, 1000], ids=["one_block", "several_blocks"]
)
def test_flags_only_contaminated_documents(spark, block_bytes):
    item = generate_text(1, 20)
    multiline_item = generate_text(2, 45, line_words=15)
    long_item = generate_text(3, 200)
    items = [(1, item), (11, item), (2, multiline_item), (3, long_item)]
    items += [(None, generate_text(4, 20)), (5, None), (6, "?")]
    contaminated = {
        100: (f"{generate_text(20, 20_000)} {item}", [1, 11], 0),
        101: (item.upper().replace(" ", ",\n"), [1, 11], 0),
        102: (replace_word(replace_word(item, 3, "odd"), 12, "two more"), [1, 11], 3),
        103: (
            f"{generate_text(21)} {multiline_item.splitlines()[1]} {generate_text(22)}",
            [2],
            0,
        ),
        104: (" ".join(long_item.split()[40:160]), [3], 0),
        105: (generate_text(4, 20), [], 0),
    }
    partial_copies = [
        (106, " ".join(item.split()[:10])),
        (107, " ".join(item.split()[10:])),
    ]
    rows = [
        *((doc_id, text) for doc_id, (text, *_) in contaminated.items()),
        *partial_copies,
        *EDGE_CASE_ROWS,
    ]

    docs = make_documents(spark, rows)
    result = flag_contamination(
        docs, make_benchmark_items(spark, items), block_bytes=block_bytes
    ).collect()
    assert len(result) == len(rows)
    assert_extra_columns_preserved(result)
    flagged = [row for row in result if row.contaminated]
    assert {
        row.doc_id: (row.text, row.item_ids, row.least_edits) for row in flagged
    } == contaminated


def test_finds_all_verbatim_matches_in_extract(spark):
    folder = get_extract_path("sf0.01")
    docs, items = (
        read_table(spark, folder, name).collect() for name in ("documents", "benchmark")
    )
    verbatim = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    detected = {
        (r.doc_id, i)
        for r in benchmark_leaks(spark, folder).collect()
        for i in r.item_ids
    }
    assert verbatim <= detected and len(detected) <= 1.1 * len(verbatim)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_documents(spark, []), make_benchmark_items(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a b")] * 2), make_benchmark_items(spark, [])
        ).count()
        == 2
    )
