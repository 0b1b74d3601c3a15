import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus_position,
    make_documents,
    brute_force_components,
    generate_text,
    replace_word,
    split_words,
)
from tests.support import make_df
from tillhouse.llm.covering import covering_masks, find_hamming_edges
from tillhouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillhouse.llm.union_find import find_roots
from tillhouse.session import MaterializedSteps


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_four_bits(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 4


@pytest.mark.parametrize(
    "radius, agreed", [(0, 0), (2, 0), (4, 0), (4, -(2**12)), (4, -(2**5))]
)
def test_masks_cover_every_difference_within_hamming_radius(radius, agreed):
    masks = covering_masks(radius, agreed)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    differences = np.array(list(map(sum, combinations(free_bits, radius))), np.uint64)
    assert np.logical_or.reduce(
        [differences & mask == 0 for mask in masks.view(np.uint64)]
    ).all()
    assert (masks != agreed).all()


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(3)
    bit_flips = [rng.sample(range(63), rng.randint(1, 6)) for _ in range(500)]
    fingerprints = [-12345 ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    with MaterializedSteps() as steps:
        df = make_df(spark, "fingerprint long", zip(fingerprints))
        roots = dict(
            find_roots(find_hamming_edges(df, 4, steps, max_bucket=32), steps).collect()
        )
    expected = {
        node: min(component)
        for node, component in brute_force_components(
            fingerprints, within_four_bits
        ).items()
    }
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [generate_text(seed, 400) for seed in range(8)]
    texts += [
        replace_word(text, position, "odd")
        for text in texts
        for position in (5, 50, 300)
    ]
    texts += ["One TWO\tthree", " one  two three\n", "É", "é"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components(
        (value for _, value in fingerprints), within_four_bits
    )
    expected = [
        (
            doc_id,
            value,
            min(
                (i for i, v in fingerprints if v in components[value]),
                key=corpus_position,
            ),
        )
        for doc_id, value in fingerprints
    ]
    groups = find_near_duplicate_groups(make_documents(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert Counter(actual) == Counter(expected)
    assert max(map(len, components.values())) > 1


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    a = generate_text(1)
    b = generate_text(2)
    c = generate_text(3)
    rows = [
        (2, a),
        (1, a.title()),
        (None, a),
        (3, b),
        (3, b),
        (None, c),
        (None, c + " "),
    ]
    rows = [(doc_id, text.replace("É", "é")) for doc_id, text in rows] + [
        (5, None),
        (4, ""),
    ]
    result = drop_near_duplicates(make_documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in result) == Counter([1, 3, None, 4])
    assert_extra_columns_preserved(result)


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
