"""ORC storage for a tokenized corpus, supporting parallel reads and single-document lookups.

``tokens`` holds one shard per ``doc_id`` range. ORC stores token IDs as run-length encoded integers
in independently readable stripes. Its row index and a Bloom filter on ``doc_id`` let readers skip
stripes and row groups that cannot contain the requested document. ``manifest`` records each shard's
start offset in the corpus, so shards can be written without waiting for earlier ones.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.tasks import map_batches, iter_text_batches
from tillhouse.llm.tokens import ENCODING_BATCH_BYTES, Vocabulary
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ranking import with_running_totals

_ENCODED_SCHEMA = "doc_id long, offset_in_shard long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = (
    "shard int, shard_start long, n_docs long, first_doc_id long, last_doc_id long"
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 32 * 1024 * 1024,
    index_stride: int = 1000,
) -> None:
    """Write each document's token IDs and ``end_id`` to a new folder in ascending ``doc_id`` order.

    The manifest is written last, so a folder without one is incomplete and cannot be read.

    Null or empty text is encoded as just ``end_id``. Null document IDs sort last, ties are broken
    by text hash, and duplicate rows are preserved. Long texts are not truncated, other columns are
    ignored, and empty input gives an empty corpus.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shard_offset = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_batches(batch["text"], ENCODING_BATCH_BYTES):
                ids = vocabulary.encode(texts, end_id)
                yield doc_ids[: len(ids)], shard_offset + ids.offsets[
                    :-1
                ], ids.lengths, ids.to_lists()
                shard_offset = shard_offset + len(ids.values)
                doc_ids = doc_ids[len(ids) :]

    # Sort before tokenizing: texts are smaller than token IDs, and range partitioning reads twice.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select("doc_id", col("text").cast("binary"))
    texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = map_batches(texts, encode_partition, _ENCODED_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    encoded.write.options(**orc_options).orc(f"{folder}/tokens")

    shards = _stored(spark, folder).groupBy("shard")
    shards = shards.agg(
        F.sum("n_tokens").alias("n_tokens"),
        count("*").alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    shard_start = (col("running_tokens") - col("n_tokens")).alias("shard_start")
    manifest = with_running_totals(shards, ["shard"], tokens=col("n_tokens"))
    manifest = manifest.select(
        "shard", shard_start, "n_docs", "first_doc_id", "last_doc_id"
    )
    manifest.write.orc(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored ``doc_id`` with its corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).orc(f"{folder}/manifest")
    shard_starts = broadcast_if_small(manifest.select("shard", "shard_start"))
    start = (col("shard_start") + col("offset_in_shard")).alias("start")
    return (
        _stored(spark, folder)
        .join(shard_starts, "shard")
        .select("doc_id", start, "n_tokens", "ids")
    )


def with_checksums(tokenized_docs: DataFrame) -> DataFrame:
    """Replace token ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            values = batch["ids"].flatten()
            lengths = batch["ids"].value_lengths()
            ids = RaggedArray.of_lengths(
                values.to_numpy().astype("<u4"), lengths.to_numpy()
            )
            checksums = np.fromiter(map(zlib.crc32, ids), np.int64, len(ids))
            yield batch["doc_id"], batch["start"], ids.lengths, checksums

    df = tokenized_docs.select("doc_id", "start", "ids")
    return map_batches(
        df, compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(f"{folder}/tokens")
