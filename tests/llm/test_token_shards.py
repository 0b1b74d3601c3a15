import struct
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus_position,
    make_documents,
    requires_tokenizers,
    generate_text,
    token_ids,
)
from tests.support import configured
from tillhouse.llm.token_shards import (
    with_checksums,
    read_token_shards,
    write_token_shards,
)
from tillhouse.llm.tokens import get_tokenizer_path

pytestmark = requires_tokenizers

TOKENIZER = "word_bpe_49k.json"
ROWS = [
    *((n * 7919 % 8000 * 2, generate_text(n, 12)) for n in range(8000)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards")
    three_shard_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, three_shard_conf):
        docs = make_documents(spark, ROWS)
        path = get_tokenizer_path(TOKENIZER)
        write_token_shards(
            docs, str(output_dir), path, end_id=2, stripe_bytes=16 * 1024
        )
    return output_dir


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_round_trip_preserves_token_ids_and_order(spark, folder):
    shards_df = read_token_shards(spark, str(folder))
    result = sorted(shards_df.collect(), key=lambda row: row.start)
    expected = [(doc_id, *token_ids(TOKENIZER, text), 2) for doc_id, text in ROWS]
    assert Counter((row.doc_id, *row.ids) for row in result) == Counter(expected)
    assert [row.doc_id for row in result] == sorted(
        (i for i, _ in ROWS), key=corpus_position
    )
    assert [row.start for row in result] == [
        0,
        *accumulate(len(row.ids) for row in result[:-1]),
    ]
    assert sorted(with_checksums(shards_df).collect(), key=lambda row: row.start) == [
        (*row[:3], zlib.crc32(struct.pack(f"<{len(row.ids)}I", *row.ids)))
        for row in result
    ]


def test_pyarrow_reads_sorted_orc_files_with_multiple_stripes(folder):
    files = [orc.ORCFile(path) for path in sorted(folder.glob("tokens/*.orc"))]
    assert len(files) == 3 and all(file.nstripes > 1 for file in files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }
    doc_ids = [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ]
    assert doc_ids == sorted(doc_ids, key=corpus_position)


def test_stripes_are_read_in_parallel_and_pruned_by_doc_id(spark, folder):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "32k",
    }
    with configured(spark, conf):
        shards_df = read_token_shards(spark, str(folder))
        assert shards_df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert 0 < count_scanned_rows(shards_df.where("doc_id = 500")) <= 1000
        # Only the Bloom filter can rule out a missing ID that falls within the min/max range.
        assert count_scanned_rows(shards_df.where("doc_id = 501")) == 0


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = make_documents(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER), 2
    write_token_shards(*args)
    assert with_checksums(read_token_shards(spark, str(tmp_path))).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(*args)
