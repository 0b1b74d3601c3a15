"""SQL MERGE (upsert) implemented with joins: update matched rows and insert the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl2, struct

from tillhouse.functions.rules import all_not_null
from tillhouse.operators.joins import lookup_join


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    action_column: str | None = None,
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``. Null keys never match.

    Matched rows take the source values for ``update_columns`` (all source columns by default).
    Unmatched source rows are inserted in full and unmatched target rows are unchanged.
    ``action_column`` is set to ``updated`` or ``inserted`` on affected rows. Check
    ``find_ambiguous_keys`` first unless the source keys are known to be unique.

    Spark supports neither broadcast nor skew handling for a full outer join. An anti join supports
    both, and with a small source the unchanged rows are not shuffled at all.
    """
    unmatched, matched = (
        lookup_join(target, source.select(*keys), keys, how)
        for how in ("left_anti", "left_semi")
    )
    upserts = build_upsert_rows(matched, source, keys, update_columns, action_column)
    return unmatched.unionByName(upserts, allowMissingColumns=True)


def build_upsert_rows(
    matched: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    action_column: str | None = None,
) -> DataFrame:
    """Return the updated and inserted rows of a merge, given the matched target rows.

    Only the keys and the columns that are not updated are read from ``matched``.
    """
    updated_columns = source.columns if update_columns is None else update_columns
    if missing_columns := set(updated_columns) - set(source.columns):
        raise ValueError(
            f"the source lacks the columns to update: {sorted(missing_columns)}"
        )
    matched = matched.unionByName(source.limit(0), allowMissingColumns=True)
    source = matched.limit(0).unionByName(source, allowMissingColumns=True)

    preserved_columns = [
        name for name in matched.columns if name not in (*keys, *updated_columns)
    ]
    existing = matched.select(*keys, struct(*preserved_columns).alias("_before"))
    columns = {
        name: nvl2("_before", col("_before")[name], name) for name in preserved_columns
    }
    if action_column:
        columns[action_column] = nvl2("_before", lit("updated"), lit("inserted"))
    return (
        lookup_join(source, existing, keys, "left").withColumns(columns).drop("_before")
    )


def find_ambiguous_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target keys that match more than one source row."""
    duplicate_keys = source.groupBy(*keys).count().where(col("count") > 1).select(*keys)
    return lookup_join(
        target.select(*keys), duplicate_keys, keys, "left_semi"
    ).distinct()


def find_merge_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return each duplicate source key and the type of merge conflict it would cause.

    ``conflict`` is ``ambiguous_match`` if the key exists in the target, else ``duplicate_insert``.
    ``sequence_column`` orders the source rows and is ignored when counting distinct versions.
    """
    last_sequence_column = f"last_{sequence_column}"
    version_columns = [name for name in source.columns if name != sequence_column]
    duplicate_keys = (
        source.where(all_not_null(keys))
        .groupBy(*version_columns)
        .agg(
            count("*").alias("copies"),
            F.max(sequence_column).alias(last_sequence_column),
        )
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("source_rows"),
            count("*").alias("distinct_versions"),
            F.max(last_sequence_column).alias(last_sequence_column),
        )
        .where(col("source_rows") > 1)
    )
    ambiguous_keys = find_ambiguous_keys(target, source, keys).withColumn(
        "conflict", lit("ambiguous_match")
    )
    return lookup_join(duplicate_keys, ambiguous_keys, keys, "left").fillna(
        {"conflict": "duplicate_insert"}
    )
