"""Corpus-wide removal of exact and near-duplicate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.characters import WHITESPACE
from tillhouse.llm.documents import (
    FINDINGS_BROADCAST_BYTES,
    corpus_order,
    document_key,
    unwrap_documents,
    wrap_documents,
)
from tillhouse.llm.jaccard import find_jaccard_edges
from tillhouse.llm.minhash import MinHash, find_candidate_buckets
from tillhouse.llm.union_find import find_roots
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.session import MaterializedSteps, materialize

# Together these columns form a 96-bit digest of a line's content.
_DIGEST_COLUMNS = ["line_hash", "line_check"]
_DOCUMENTS_PER_SHARD = 2000


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_lines: int = 512,
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping every row and the first line of each cluster.

    Text is split on line feeds. Lines belong to the same cluster if they are identical or
    transitively connected by a character-shingle Jaccard similarity of at least ``threshold``.
    MinHash generates candidate pairs, and each is verified exactly. The earliest line in the
    document with the lowest ``doc_id`` is retained. ``n_lines`` and ``n_removed_lines`` are added
    or overwritten; all other columns are preserved.

    Blank lines are neither counted nor removed, and lines shorter than a shingle only match exact
    duplicates. Null and empty texts are unchanged. Null ids sort last. Rows with the same id and
    text are treated as one document and get the same result. Long lines are compared without
    truncation, and empty input returns no rows.
    """
    df = _with_kept_lines(docs, threshold, minhash, block_lines)
    n_lines = zeroifnull(array_size("lines") - array_size("blanks")).cast("long")
    n_removed_lines = n_lines - array_size("places")
    return unwrap_documents(
        df, text=_remaining_text(), n_lines=n_lines, n_removed_lines=n_removed_lines
    )


def drop_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_lines: int = 512,
) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop documents that lose all non-blank lines."""
    df = _with_kept_lines(docs, threshold, minhash, block_lines)
    is_null_or_blank = isnull("doc.text") | _is_blank(col("doc.text"))
    return unwrap_documents(
        df.where((array_size("places") > 0) | is_null_or_blank), text=_remaining_text()
    )


def _with_kept_lines(
    docs: DataFrame, threshold: float, minhash: MinHash, block_lines: int
) -> DataFrame:
    """Return each ``doc`` with its ``lines`` and retained (``places``) and ``blanks`` indices."""
    lines_df = _explode_lines(docs)
    with MaterializedSteps() as steps:
        members_df = steps.store(
            find_candidate_buckets(
                lines_df, minhash, docs.count() // _DOCUMENTS_PER_SHARD
            )
        )
        candidates_df = steps.store(
            members_df.select("line_hash", lit(True).alias("wanted")).distinct()
        )
        candidates_df = broadcast_if_small(candidates_df, FINDINGS_BROADCAST_BYTES)
        lines_df = lines_df.join(candidates_df, "line_hash", "left")
        lines_df = steps.store(
            lines_df.withColumn("line", when(col("wanted"), col("line")))
        )

        nodes_df = (
            lines_df.where("wanted")
            .groupBy(*_DIGEST_COLUMNS, "line")
            .agg(count("*").alias("copies"))
        )
        node_columns = {
            "node": monotonically_increasing_id(),
            "bytes": octet_length("line"),
        }
        nodes_df = steps.store(nodes_df.withColumns(node_columns))
        members_df = members_df.join(nodes_df.drop("line"), "line_hash")
        members_df = members_df.withColumn("precedence", struct("copies", "line_hash"))
        edges_df = find_jaccard_edges(
            nodes_df, members_df, minhash, threshold, steps, block_lines
        )
        retained_df = materialize(
            _get_first_line_per_cluster(lines_df, nodes_df, find_roots(edges_df, steps))
        )

    # Never broadcast this table: it has a row for nearly every document and grows with the corpus.
    df = wrap_documents(docs).join(retained_df.hint("shuffle_hash"), "key", "left")
    df = df.withColumn("lines", split("doc.text", "\n"))
    blank_positions = array_compact(
        transform("lines", lambda line, pos: when(_is_blank(line), pos))
    )
    return df.withColumns(
        {"places": coalesce("places", array()), "blanks": blank_positions}
    )


def _remaining_text() -> Column:
    retained_positions = sort_array(concat("places", "blanks"))
    retained_lines = transform(retained_positions, lambda pos: col("lines")[pos])
    # Referencing "lines" twice also stops Spark from inlining the split into the transform lambda.
    is_unchanged = array_size(retained_positions) == array_size("lines")
    return when(is_unchanged, col("doc.text")).otherwise(
        array_join(retained_lines, "\n")
    )


def _is_blank(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE)) == ""


def _explode_lines(docs: DataFrame) -> DataFrame:
    # Exploding a named column would make Spark infer a size filter that runs the split twice more.
    exploded = posexplode(split("text", "\n")).alias("place", "line")
    lines_df = docs.select("doc_id", document_key(), "text").select(
        "doc_id", "key", exploded
    )
    digest = {"line_hash": xxhash64("line"), "line_check": crc32("line")}
    return lines_df.where(~_is_blank(col("line"))).withColumns(digest)


def _get_first_line_per_cluster(
    lines_df: DataFrame, nodes_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Collect the position of each cluster's first line into ``places``, by document ``key``."""
    cluster_ids_df = nodes_df.select(
        col("node").alias("root"), struct(*_DIGEST_COLUMNS).alias("family")
    )
    clusters_df = lookup_join(
        roots_df.join(nodes_df.select("node", *_DIGEST_COLUMNS), "node"),
        cluster_ids_df,
        ["root"],
    )
    first_df = lines_df.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(corpus_order("place")).alias("first")
    )
    first_df = first_df.join(clusters_df, _DIGEST_COLUMNS, "left")
    cluster_id = coalesce("family", struct(*_DIGEST_COLUMNS))
    first_df = (
        first_df.groupBy(cluster_id)
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    return first_df.groupBy("key").agg(collect_list("place").alias("places"))
