"""Queries that run each corpus operator on a folder's full tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    equal_null,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.token_shards import (
    with_checksums,
    read_token_shards,
    write_token_shards,
)
from tillhouse.llm.tokens import get_tokenizer_path
from tillhouse.session import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Read only ``doc_id``, ``text`` and ``extra_columns``, as operators pass all columns through."""
    return read_table(spark, folder, "documents").select(
        "doc_id", "text", *extra_columns
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, quality filter result and reasons for that result."""
    return evaluate_quality(read_texts(spark, folder)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "quality", "objections"],
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component ID."""
    groups = find_near_duplicate_groups(read_texts(spark, folder))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def line_deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line-deduplicated text with its original and removed line counts."""
    docs = dedup_lines(read_texts(spark, folder))
    return docs.select("doc_id", "n_lines", "n_removed_lines", "text")


def repeat_removal_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return each document's counts and output SHA-256."""
    return remove_duplicate_substrings(read_texts(spark, folder), length=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        array_size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_texts(spark, folder, "lang")
    held_out = equal_null(crc32(col("doc_id").cast("string")) % 3, lit(1))
    docs = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum edit distance."""
    flagged = flag_contamination(
        read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "least_edits")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_layout(read_texts(spark, folder))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Split and pack the documents, replacing each piece's token IDs with a checksum."""
    pieces = split_into_pieces(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_shard_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write token shards to the shared folder and read them back with per-document checksums."""
    docs = read_texts(spark, folder)
    shards_path = new_scratch_path(spark, "token-shards")
    write_token_shards(
        docs, shards_path, get_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return with_checksums(read_token_shards(spark, shards_path))
