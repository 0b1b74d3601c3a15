import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from string import ascii_lowercase
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_text_batch,
    corpus_position,
    make_documents,
    brute_force_components,
    generate_text,
    replace_word,
    split_words,
)
from tests.support import make_df
from tillhouse.llm.characters import code_points
from tillhouse.llm.line_dedup import dedup_lines, drop_repeated_lines
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.rare_shingles import rare_shingle_buckets
from tillhouse.session import MaterializedSteps


@cache
def shingles(line):
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def jaccard(a, b):
    overlap = len(shingles(a) & shingles(b))
    return overlap / (len(shingles(a)) + len(shingles(b)) - overlap)


def brute_force_dedup_lines(rows):
    """Return a Counter of (doc_id, deduplicated text), computed by comparing all pairs of lines."""
    docs = sorted(
        {row for row in rows if row[1]}, key=lambda row: corpus_position(row[0])
    )
    lines = [line for _, text in docs for line in text.split("\n")]
    components = brute_force_components(lines, lambda a, b: jaccard(a, b) >= 0.8)
    seen = set()
    texts = {}
    for doc in docs:
        retained_lines = []
        for line in doc[1].split("\n"):
            if components[line] not in seen or not split_words(line):
                retained_lines.append(line)
            seen.add(components[line])
        texts[doc] = "\n".join(retained_lines)
    return Counter((row[0], texts.get(row, row[1])) for row in rows)


def test_line_dedup_matches_brute_force(spark):
    chain = [generate_text(1, 40)]
    for position in range(0, 40, 8):
        chain.append(replace_word(chain[-1], position, "changed"))
    assert jaccard(chain[0], chain[-1]) < 0.8
    texts = [
        f"{generate_text(10 + n, 20)}\n\n{line}\nMenu\n"
        for n, line in enumerate(reversed(chain))
    ]
    rows = [
        *enumerate([*texts, "Menu\nMenü\nMenü", generate_text(9003)]),
        *EDGE_CASE_ROWS,
    ]

    result = dedup_lines(make_documents(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in result) == brute_force_dedup_lines(
        rows
    )
    counts = {row.doc_id: (row.n_lines, row.n_removed_lines) for row in result}
    assert [counts[doc_id] for doc_id in (0, 1, 9000, 9002)] == [
        (3, 0),
        (3, 2),
        (0, 0),
        (0, 0),
    ]
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("cost", [0, np.inf], ids=["regrouped", "visited"])
def test_oversized_candidate_group_preserves_edges_across_blocks(
    spark, monkeypatch, cost
):
    monkeypatch.setattr("tillhouse.llm.jaccard._REGROUPING_COST", cost)
    rng = random.Random(4)
    lines = [generate_text(2, 24)] * 3
    while len(lines) < 150:
        line = rng.choice(lines)
        for _ in range(rng.randint(1, 3)):
            line = replace_word(line, rng.randrange(24), f"v{len(lines)}")
        lines.append(line)
    rows = list(enumerate(lines))
    high_recall_minhash = MinHash(bands=12, rows=1)
    result = dedup_lines(
        make_documents(spark, rows), minhash=high_recall_minhash, block_lines=16
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == brute_force_dedup_lines(
        rows
    )
    assert 20 < sum(row.n_removed_lines for row in result) < 130


def generate_templated_lines(count, min_length, max_length):
    rng = random.Random(count)
    template = generate_text(3, 24)
    names = (
        rng.choices(ascii_lowercase, k=rng.randint(min_length, max_length))
        for _ in range(count)
    )
    return [replace_word(template, 12, "".join(name)) for name in names]


def buckets_by_line(spark, lines):
    buckets = defaultdict(set)
    with MaterializedSteps() as steps:
        nodes = make_df(spark, "node long, line string", enumerate(lines))
        for row in rare_shingle_buckets(nodes, MinHash(), 0.8, steps).collect():
            buckets[lines[row.node]].add(row.bucket)
    return buckets


def test_every_similar_pair_shares_a_rare_shingle_bucket(spark):
    threshold_lines = [ascii_lowercase, ascii_lowercase[:-4], ascii_lowercase[4:]]
    assert jaccard(*threshold_lines[:2]) == 0.8
    lines = [
        *generate_templated_lines(200, 2, 40),
        *threshold_lines,
        "é" * 7,
        "é" * 900,
    ]
    buckets = buckets_by_line(spark, lines)
    similar_pairs = [(a, b) for a, b in combinations(lines, 2) if jaccard(a, b) >= 0.8]
    assert len(similar_pairs) > 1000 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_rare_shingle_buckets_stay_small_for_templated_lines(spark):
    lines = generate_templated_lines(3000, 18, 22)
    assert 0.7 < jaccard(*lines[:2]) < 0.8
    sizes = Counter(
        bucket
        for buckets in buckets_by_line(spark, lines).values()
        for bucket in buckets
    )
    assert max(sizes.values(), default=0) < 10


def test_many_templated_lines_are_regrouped_without_losing_edges(spark, monkeypatch):
    regroup_spy = Mock(wraps=rare_shingle_buckets)
    monkeypatch.setattr("tillhouse.llm.jaccard.rare_shingle_buckets", regroup_spy)
    rows = list(enumerate(generate_templated_lines(160, 6, 30)))
    high_recall_minhash = MinHash(bands=12, rows=1)
    result = dedup_lines(
        make_documents(spark, rows), minhash=high_recall_minhash, block_lines=8
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == brute_force_dedup_lines(
        rows
    )
    assert 20 < sum(row.n_removed_lines for row in result) < 140
    regroup_spy.assert_called_once()


def test_lsh_banding_achieves_expected_recall_at_the_threshold():
    pairs = [
        (line := generate_text(seed, 40), line[: len(line) * 81 // 100])
        for seed in range(1500)
    ]
    assert np.mean([jaccard(*pair) for pair in pairs]) == pytest.approx(0.8, abs=0.01)
    left, right = (
        MinHash().buckets(code_points(make_text_batch(side))) for side in zip(*pairs)
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        MinHash().recall(0.8), abs=0.006
    )


def test_drops_documents_with_only_duplicate_lines(spark):
    docs = make_documents(
        spark, [(1, "a\nb"), (2, "b\n\na"), (3, "b\nc"), (4, None), (5, "")]
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "a\nb"),
        (3, "c"),
        (4, None),
        (5, ""),
    ]


def test_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
