import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same_rows, make_df, values
from tillhouse.operators.merge import (
    find_ambiguous_keys,
    find_merge_conflicts,
    merge_rows,
)

KEYED_VALUES = st.dictionaries(st.sampled_from("abcdeA"), st.none() | st.integers(0, 3))
SCHEMA = "key string, amount int, note string"


@given(KEYED_VALUES, KEYED_VALUES)
def test_merge_matches_dict_update_and_is_idempotent(spark, existing, incoming):
    target_df, source_df = (
        make_df(spark, "key string, amount int", d.items())
        for d in (existing, incoming)
    )

    merged_df = merge_rows(target_df, source_df, ["key"])

    assert_same_rows(values(merged_df), list((existing | incoming).items()))
    assert values(merge_rows(merged_df, source_df, ["key"])) == values(merged_df)


def test_updates_only_specified_columns(spark):
    target_df = make_df(spark, SCHEMA, [("a", 1, None), ("b", 2, "old")])
    source_df = make_df(spark, SCHEMA, [("a", None, "new"), ("c", 3, "new")])

    assert values(merge_rows(target_df, source_df, ["key"], ["amount"], "action")) == [
        ("a", None, None, "updated"),
        ("b", 2, "old", None),
        ("c", 3, "new", "inserted"),
    ]


def test_composite_key_containing_null_never_matches(spark):
    target_df = make_df(spark, SCHEMA, [("a", None, "old"), ("a", 1, "old")])
    source_df = make_df(spark, SCHEMA, [("a", None, "new"), ("a", 1, "new")])

    assert values(merge_rows(target_df, source_df, ["key", "amount"])) == [
        ("a", None, "new"),
        ("a", None, "old"),
        ("a", 1, "new"),
    ]


def test_rejects_update_column_missing_from_source(spark):
    df = make_df(spark, SCHEMA, [])

    with pytest.raises(ValueError, match="price"):
        merge_rows(df, df, ["key"], ["price"])


def test_reports_duplicate_source_keys_with_conflict_type(spark):
    target_df = make_df(spark, "key string", [("a",), ("c",), (None,)])
    source_df = make_df(
        spark,
        "seq int, key string, amount int",
        [
            (1, "a", 1),
            (2, "a", 2),
            (3, "b", 1),
            (4, "b", 1),
            (5, "c", 1),
            (6, None, 1),
            (7, None, 1),
        ],
    )

    assert values(find_ambiguous_keys(target_df, source_df, ["key"])) == [("a",)]
    assert values(find_merge_conflicts(target_df, source_df, ["key"], "seq")) == [
        ("a", 2, 2, 2, "ambiguous_match"),
        ("b", 2, 1, 4, "duplicate_insert"),
    ]
