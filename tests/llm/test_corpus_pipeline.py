from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    requires_tokenizers,
    generate_text,
    token_ids,
)
from tests.support import make_df
from tillhouse.session import materialize

pytestmark = requires_tokenizers

BENCHMARK_TEXT = generate_text(99, 30)


def write_tables(spark, folder, rows):
    docs = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = make_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)])
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    ascii_text = generate_text(2, 300).replace("é", "e")
    rows = [
        (1, f"Home\n{generate_text(1)}"),
        (2, f"Home\n{ascii_text}"),
        (3, generate_text(3).replace(" ", "$$$ ")),
        (4, generate_text(1)),
        (5, ascii_text.title()),
        (6, f"{generate_text(6)} {BENCHMARK_TEXT}"),
    ]
    docs = original = write_tables(spark, tmp_path, [*rows, *EDGE_CASE_ROWS])
    doc_ids_by_stage = []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == original.dtypes
        doc_ids_by_stage.append(
            sorted(row.doc_id for row in docs.collect() if row.doc_id in range(7))
        )
    assert doc_ids_by_stage == [[1, 2, 4, 5, 6], [1, 2, 5, 6], [1, 2, 6], [1, 2]]
    assert docs.where("doc_id = 2").select("text", "n_chars").first() == (
        ascii_text,
        len(ascii_text),
    )

    remaining_tokens = Counter()
    for row in docs.collect():
        remaining_tokens[row.doc_id] += (
            len(token_ids("byte_bpe_50k.json", row.text)) + 1
        )
    for chunk in STAGES[-1][1](spark, docs, str(tmp_path)).collect():
        remaining_tokens[chunk.doc_id] -= chunk.length
    assert not any(remaining_tokens.values())


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", [9000, 9001, 9002, None, -9007, 9009]),
        ("line_dedup", []),
        ("simhash_near_dedup", [9001, 9002, None, 9004]),
        ("benchmark_decontamination", []),
    ],
)
def test_each_filter_handles_edge_cases_in_isolation(spark, tmp_path, stage, dropped):
    docs = write_tables(spark, tmp_path, EDGE_CASE_ROWS).withColumn(
        "lang", lit(None).cast("string")
    )
    result = dict(STAGES)[stage](spark, docs, str(tmp_path)).collect()
    assert Counter([*(row.doc_id for row in result), *dropped]) == Counter(
        i for i, _ in EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(result)


def test_packing_handles_edge_cases_in_isolation(spark, tmp_path):
    chunks = STAGES[-1][1](
        spark, make_documents(spark, EDGE_CASE_ROWS), str(tmp_path)
    ).collect()
    assert Counter(row.doc_id for row in chunks if not row.piece) == Counter(
        i for i, _ in EDGE_CASE_ROWS
    )
    assert [row.length for row in chunks if row.doc_id in (9000, 9001)] == [1, 1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert run_pipeline(spark, str(tmp_path)).collect() == []
