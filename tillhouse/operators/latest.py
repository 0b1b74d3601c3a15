"""Select the latest record for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc_nulls_last, row_number

from tillhouse.operators.joins import lookup_join


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_column``.

    The filter directly follows the window, so Spark also applies the limit before the shuffle.
    Each input task shuffles at most ``n`` rows per key, regardless of skew.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_column) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls rank lowest."""
    latest_first = [desc_nulls_last(column) for column in order]
    return top_n_per_key(df, keys, latest_first, 1, "_place").drop("_place")


def latest_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all rows with the highest ``order`` values per key, with their count in ``tied_rows``.

    Null keys are treated as equal. Any number of rows can tie, so the latest versions are selected
    from aggregated counts and joined back; a window would send all tied rows to a single task.
    """
    version_columns = [*keys, *order]
    latest_versions = latest_per_key(
        df.groupBy(*version_columns).agg(count("*").alias("tied_rows")), keys, order
    )
    return lookup_join(df, latest_versions, version_columns, match_nulls=True)
