import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    replace_word,
)
from tests.support import make_df
from tillhouse.llm.blocks import SortSizes, pack, unpack
from tillhouse.llm.difference_cover import sorted_suffixes
from tillhouse.llm.substring_dedup import remove_duplicate_substrings


def brute_force_dedup_substrings(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(actual, rows, length):
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed_spans)), r.kept_bytes)
        for r in actual
    ]
    assert Counter(actual) == Counter(brute_force_dedup_substrings(rows, length))


@pytest.mark.parametrize("fan_out", [4, 2], ids=["directly", "by_coarse_ranges"])
def test_suffixes_are_ranked_by_prefix_across_blocks(spark, fan_out):
    rng, depth = random.Random(5), 70
    texts = [
        bytes(rng.choices(b"ab\xff", [60, 2, 1], k=size))
        for size in (400, 401, 402, 70)
    ]
    suffix_masks = [np.arange(len(text)) <= len(text) - depth for text in texts]
    payloads = [
        pack([np.frombuffer(text, np.uint8), mask])
        for text, mask in zip(texts, suffix_masks)
    ]
    blocks = make_df(spark, "block long, payload binary", enumerate(payloads))
    with sorted_suffixes(blocks, depth, SortSizes(100, fan_out)) as suffixes:
        ranked_df = suffixes.to_blocks(
            blocks, lambda _, order: [order.ranks(), order.tied()]
        )
        ranks, tied = map(
            np.concatenate, zip(*(unpack(p) for _, p in sorted(ranked_df.collect())))
        )

    prefixes = [
        text[i : i + depth] for text in texts for i in range(len(text) - depth + 1)
    ]
    expected = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        expected[p] for p in prefixes
    ]
    assert tied.tolist() == [prefixes.count(prefix) > 1 for prefix in prefixes]


def test_substring_dedup_matches_brute_force(spark):
    ascii_text = generate_text(1, 200).replace("é", "e")
    at_threshold = ascii_text[:200]
    too_short = ascii_text[300:499]
    split = ascii_text[600:800]
    texts = [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{too_short}>",
        f"({too_short})",
    ]
    texts += [split[:100], split[100:], split, "ab" * 100, "cd" * 101]
    texts += [
        f"{generate_text(2)} then {generate_text(2)}",
        f"{generate_text(3)}é",
        f"{generate_text(3)}è",
    ]
    texts += [
        replace_word(generate_text(4, 300), position, "odd")
        for position in range(20, 300, 35)
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (1, "! " + generate_text(9008, 20_000, line_words=5000)),
    ]

    result = remove_duplicate_substrings(
        make_documents(spark, rows), sizes=SortSizes(2000)
    ).collect()
    assert_matches_brute_force(result, rows, 200)
    assert_extra_columns_preserved(result)
    texts = {row.doc_id: row.text for row in result}
    assert [texts[doc_id] for doc_id in (0, 10, 9000, 9004)] == [
        "<>",
        "\ufffd",
        None,
        "",
    ]


@pytest.mark.parametrize("length", [1, 12])
def test_short_repeats_in_a_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(80))) + chr(n)) for n in range(40)
    ]
    result = remove_duplicate_substrings(
        make_documents(spark, rows), length, SortSizes(200, fan_out=2)
    ).collect()
    assert_matches_brute_force(result, rows, length)


def test_empty_input(spark):
    assert (
        remove_duplicate_substrings(make_documents(spark, []), length=30).collect()
        == []
    )
