import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import make_text_batch
from tests.support import configured
from tillhouse.llm.arrays import RaggedArray, dense_ranks
from tillhouse.llm.blocks import pack, unpack
from tillhouse.llm.characters import code_points
from tillhouse.llm.tasks import map_groups

NUMBERS = st.sampled_from([0, 1, 255, 256, 2**24, 2**40, 2**63, 2**64 - 1])


@settings(max_examples=100)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
def test_rows_rank_lexicographically_and_round_trip_through_packing(rows):
    columns = list(np.array(rows, np.uint64).reshape(-1, 3).T)
    assert dense_ranks(columns).tolist() == [
        sorted(set(rows)).index(row) for row in rows
    ]
    assert list(zip(*(column.tolist() for column in unpack(pack(columns))))) == rows


def test_batches_respect_size_and_row_limits_without_splitting_texts():
    texts = make_text_batch(["ab", None, "cd", "much too long", "", "", "", "", "e"])
    batches = [list(map(bytes, batch)) for batch in texts.batches(4, 3)]
    assert batches == [[b"ab", b"", b"cd"], [b"much too long"], [b""] * 3, [b"", b"e"]]


def test_runs_do_not_cross_text_boundaries():
    texts = make_text_batch(["a b", "", "cd ", " e"])
    starts, ends = texts.runs(texts.values != ord(" "))
    assert [list(text_starts) for text_starts in starts] == [[0, 2], [], [3], [7]]
    assert list(ends) == [1, 3, 5, 8]


def test_invalid_utf8_is_decoded_with_replacement_characters():
    invalid_utf8 = RaggedArray.of_binary(pa.array([b"a\xff", b"\xc3"]))
    assert code_points(invalid_utf8).values.tolist() == [ord("a"), 0xFFFD, 0xFFFD]


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_group_sizes(batch):
        keys, counts = np.unique(batch["group"].to_numpy(), return_counts=True)
        yield keys, counts, [len(batch)] * len(keys)

    df = spark.range(210).select((col("id") % 30).alias("group"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result = map_groups(
            df, "group", count_group_sizes, "key long, size long, of long", together=10
        )
        result = result.collect()
    assert sorted((row.key, row.size) for row in result) == [
        (key, 7) for key in range(30)
    ]
    assert max(row.of for row in result) == 14
