"""Helpers for keying documents and joining results back to them.

Every operator takes documents with an integer ``doc_id`` and a ``text``. Ids may be null or
duplicated, so the key is a hash of both columns; rows that match on both are the same document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    md5,
    struct,
    unhex,
)

from tillhouse.operators.joins import broadcast_if_small

KEY_BYTES = 16

# Annotations up to this size are broadcast. Larger ones require one shuffle of the documents.
FINDINGS_BROADCAST_BYTES = 16 * 1024 * 1024


def document_key() -> Column:
    """Return the ``key`` column, a 128-bit hash of ``doc_id`` and ``text``."""
    doc_id_str = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat_ws(":", doc_id_str, "text"))).alias("key")


def corpus_order(*tiebreakers: str) -> Column:
    """Return a sort key that orders by ``doc_id`` (nulls last), then ``key``, then ``tiebreakers``."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", *tiebreakers)


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest the original columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("doc"), document_key())


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply ``wrap_documents`` and join sparse, materialized annotations on ``key``."""
    return wrap_documents(docs).join(
        broadcast_if_small(annotations, FINDINGS_BROADCAST_BYTES), "key", how
    )


def unwrap_documents(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct into top-level columns, adding or replacing the given ``columns``."""
    doc = col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return df.select(doc.alias("doc")).select("doc.*")
